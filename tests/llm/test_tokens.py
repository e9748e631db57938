"""Token ids, packed sequences and token files against the tokenizer's own output."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quantlane.llm.jobs import tokenizer_definition
from quantlane.llm.packing import CAPACITY, cut_lengths, pack_documents
from quantlane.llm.token_files import token_spans, write_token_files
from quantlane.llm.token_ids import TextEncoder

ODD = [
    "", "  a   b \n c\n\n\n  d\t\te  ", "It's  don't 12 345 x,y", "日本語 テキスト　と \xa0 foo\x1cbar", "É́ é a<|endoftext|>b",
    "ΣΑΣ ς Σ.", "\r\n\r\n x", "trail ", "\n", "word" * 50, "½cup a½ ß ẞ İ",
]


def direct(name, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_by_words_are_those_of_the_whole_text(name):
    encoder = TextEncoder(tokenizer_definition(name))
    assert encoder.encode(ODD) == direct(name, ODD)
    assert encoder.encode(ODD[::-1]) == direct(name, ODD[::-1])


@pytest.mark.parametrize("tokens", [1, 2, 681, 682, 683, 1025, 2047, 2048, 2049, 9999])
def test_pieces_add_up_and_waste_little(tokens):
    lengths = cut_lengths(tokens)
    assert sum(lengths) == tokens and min(lengths) > 0
    assert all((CAPACITY // (CAPACITY // n)) - n <= max(1, 0.01 * CAPACITY) for n in lengths)


def test_packed_sequences_hold_every_id_once(texts, nothing):
    name = "byte_bpe_50k.json"
    rows = pack_documents(texts.filter("doc_id is not null"), tokenizer_definition(name), end_id=1).toPandas()
    source = {r.doc_id: r.text or "" for r in texts.collect() if r.doc_id}
    want = {i: ids + b"\1\0\0\0" for i, ids in zip(source, direct(name, list(source.values())))}
    assert {i: b"".join(g.sort_values("start")["ids"]) for i, g in rows.groupby("doc_id")} == want
    for _, g in rows.sort_values("offset").groupby("sequence_id"):
        assert list(g["offset"]) == [0, *g["length"].cumsum()[:-1]] and g["length"].sum() <= CAPACITY
    assert pack_documents(nothing, tokenizer_definition(name), end_id=1).isEmpty()


def test_token_files_give_back_what_was_written(spark, texts, tmp_path):
    name, path = "word_bpe_49k.json", str(tmp_path / "tokens")
    docs = texts.filter("doc_id is not null")
    write_token_files(docs, path, tokenizer_definition(name), end_id=2)
    source = sorted((r.doc_id, r.text or "") for r in docs.collect())
    start, want = 0, []
    for (i, _), ids in zip(source, direct(name, [t for _, t in source])):
        ids += b"\2\0\0\0"
        want.append((i, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert [tuple(r) for r in token_spans(spark, path).orderBy("doc_id").collect()] == want
