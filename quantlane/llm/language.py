"""Language identification by prediction with partial matching (PPM).

For each language, a tree of byte contexts up to three bytes long counts which byte follows. A byte
unseen in a context is predicted from the next shorter one, at the price of an escape. The
language that encodes a text in the fewest bits is its language. Statistics are frozen after
training, so every text is scored alike and on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlane.llm.frames import map_columns

ORDER = 3
UNKNOWN = "und"
# Different texts to learn from in each language, chosen by a hash of the text.
TEXTS_PER_LANGUAGE = 2000
# Three-byte contexts kept: each language has an equal share for those most frequent in it. Rarer ones are
# left to shorter contexts.
CONTEXTS = 20_000
# Bytes scored at a time, to bound memory on very long texts.
SLICE = 1 << 20


@dataclass
class LanguageModel:
    """Frozen code lengths of all languages, laid out for lookup by context and byte."""

    languages: list[str]
    symbol: np.ndarray  # byte -> symbol
    symbols: int
    context: np.ndarray  # three symbols -> row
    bits: np.ndarray  # row * symbols + symbol, language -> code length

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits each language needs for the text's bytes, A-Z lower-cased."""
        data = b" " * ORDER + text.encode("utf-8").lower()
        total = np.zeros(len(self.languages))
        for at in range(0, len(data) - ORDER, SLICE):
            s = self.symbol[np.frombuffer(data[at : at + SLICE + ORDER], np.uint8)]
            n = self.symbols
            row = self.context[(s[:-3] * n + s[1:-2]) * n + s[2:-1]]
            total += self.bits[row * n + s[3:]].sum(axis=0, dtype=np.float64)
        return total


def _count_contexts(rows: DataFrame) -> pd.DataFrame:
    """How often each four-byte string occurs in each language: ``lang``, ``gram``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pd.DataFrame({"lang": batch.column(0).to_pylist(), "text": batch.column(1).to_pylist()})
            for lang, texts in found.groupby("lang")["text"]:
                data = (b" " * ORDER).join([b"", *(t.encode("utf-8").lower() for t in texts)])
                b = np.frombuffer(data, np.uint8).astype(np.int64)
                grams, n = np.unique((b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:], return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(n)), "gram": grams, "n": n})

    counts = rows.select("lang", "text").mapInArrow(count, "lang string, gram bigint, n bigint")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()


def train(
    df: DataFrame, lang_col: str = "lang", text_col: str = "text",
    per_language: int = TEXTS_PER_LANGUAGE, contexts: int = CONTEXTS,
) -> LanguageModel:
    """Learn from the rows of ``df`` that have a language and a text.

    ``per_language`` different texts of each language are read, or all if it has fewer. Which ones
    depends on the texts alone, and copies of a text count as one.
    """
    rows = df.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("key"))
    rows = rows.filter("lang is not null and text != ''")
    sizes = rows.select("lang", "key").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("total"))
    # Somewhat more than enough are drawn where the texts are read, then the exact number is taken.
    draw = F.pmod("key", F.lit(1_000_000)) / 1_000_000
    drawn = rows.join(F.broadcast(sizes), "lang").filter(draw < (2 * per_language + 100) / F.col("total"))
    texts = drawn.groupBy("lang", "key").agg(F.first("text").alias("text"))
    order = Window.partitionBy("lang").orderBy(F.pmod("key", F.lit(1_000_000)), "key")
    return build(_count_contexts(texts.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= per_language)), contexts)


def build(counts: pd.DataFrame, contexts: int = CONTEXTS) -> LanguageModel:
    """Code lengths of every byte after every kept context, from four-byte counts."""
    languages = sorted(counts["lang"].unique())
    grams = counts["gram"].to_numpy(np.int64)
    places = [(grams >> shift) & 255 for shift in (24, 16, 8, 0)]
    seen = np.unique(np.concatenate([*places, [32]]))
    symbol = np.zeros(256, np.int64)  # symbol 0: any byte that no training text has
    symbol[seen] = np.arange(1, len(seen) + 1)
    n = len(seen) + 1
    a, b, c, d = (symbol[p] for p in places)
    times = counts["n"].to_numpy(np.int64)

    followed = pd.DataFrame({"lang": counts["lang"].to_numpy(), "triple": (a * n + b) * n + c, "n": times})
    followed = followed.groupby(["lang", "triple"], as_index=False)["n"].sum().sort_values(["n", "triple"], ascending=[False, True])
    share = contexts // max(len(languages), 1)
    kept = np.unique(followed.groupby("lang").head(share)["triple"].to_numpy(np.int64))
    # Rows: first every two-symbol context, then the kept three-symbol ones.
    context = np.tile(np.arange(n * n), n)
    context[kept] = n * n + np.arange(len(kept))

    bits = np.empty(((n * n + len(kept)) * n, len(languages)), np.float32)
    for i, lang in enumerate(languages):
        own = (counts["lang"] == lang).to_numpy()
        w, x, y, z, t = a[own], b[own], c[own], d[own], times[own]
        order0 = (np.bincount(z, t, n) + 1) / (t.sum() + n)
        order1 = _escape(np.bincount(y * n + z, t, n * n).reshape(n, n), order0[None, :])
        order2 = _escape(np.bincount((x * n + y) * n + z, t, n**3).reshape(n * n, n), np.tile(order1, (n, 1)))
        row = context[(w * n + x) * n + y]
        long = row >= n * n
        third = np.bincount((row[long] - n * n) * n + z[long], t[long], len(kept) * n).reshape(len(kept), n)
        order3 = _escape(third, order2[kept % (n * n)])
        bits[:, i] = -np.log2(np.concatenate([order2, order3]).ravel())
    return LanguageModel(languages, symbol, n, context, bits)


def _escape(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities in each context (a row), where an escape is as likely as a new byte was.

    Unseen contexts take over the shorter context's prediction unchanged.
    """
    total, kinds = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
    whole = np.maximum(total + kinds, 1)
    escape = np.where(total > 0, kinds / whole, 1.0)
    return counts / whole + escape * shorter


_ASCII_LETTER = re.compile("[A-Za-z]")


def has_letter(text: str) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(map(str.isalpha, text))


def identify(df: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (its probability among the known languages) and ``bits_per_byte``.

    Columns of those names are replaced. A text that is null or has no letter gets ``und``, score 0
    and no code length; so does every text when the model knows no language. Of languages that
    encode a text equally well, the first in the alphabet is taken.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def make():
        m = shared.value

        def predict(texts: list[str | None]):
            names, scores, rates = [], [], []
            for text in texts:
                if not text or not m.languages or not has_letter(text):
                    names.append(UNKNOWN), scores.append(0.0), rates.append(None)
                    continue
                bits = m.code_lengths(text)
                best = int(bits.argmin())
                names.append(m.languages[best])
                scores.append(float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()))
                rates.append(float(bits[best] / len(text.encode())))
            return names, scores, rates

        return predict

    return map_columns(df, [text_col], "lang_pred string, score double, bits_per_byte double", make)
