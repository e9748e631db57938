"""Chat conversations as training text, with the assistant's words marked for the loss.

A turn is written as ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line break.
A small parser reads such text back. Each turn is written plainly first; when the parser doesn't
recover exactly the role and the text that went in, the control strings inside them are escaped, and
the turn is read once more. So every formatted conversation can be turned back into its source.

Turns are formatted one by one, as their marks can't overlap, so a very long conversation is spread
over many tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quantlane.llm.frames import map_columns

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|im_line|>"
# A control string, or one with backslashes after its first character, which is an escaped one.
CONTROL = re.compile(r"<(\\*)\|(im_start|im_end|im_line)\|>")
ESCAPED = re.compile(r"<\\(\\*)\|(im_start|im_end|im_line)\|>")


def escape(content: str) -> str:
    """One more backslash in every control string, so that none is left."""
    return CONTROL.sub(r"<\\\1|\2|>", content)


def unescape(content: str) -> str:
    return ESCAPED.sub(r"<\1|\2|>", content)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation; a ValueError if it isn't well formed."""
    turns, at = [], 0
    while at < len(formatted):
        if not formatted.startswith(START, at):
            raise ValueError(f"no turn starts at character {at}")
        line, end = formatted.find("\n", at), formatted.find(END, at)
        if not at < line < end or formatted[end + len(END):end + len(END) + 1] != "\n":
            raise ValueError(f"the turn at character {at} has no end")
        role, text = formatted[at + len(START):line], formatted[line + 1:end]
        if START in role or START in text:
            raise ValueError(f"a turn starts inside the one at character {at}")
        turns.append((unescape(role.replace(LINE, "\n")), unescape(text)))
        at = end + len(END) + 1
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn that parses back to ``role`` and ``text``, and where its text begins and ends."""
    plain = (role, text)
    head, body = plain
    while True:
        begin = len(START) + len(head) + 1
        formatted = f"{START}{head}\n{body}{END}\n"
        try:
            if parse(formatted) == [plain]:
                return formatted, begin, begin + len(body)
        except ValueError:
            pass
        safe = escape(role).replace("\n", LINE), escape(text)
        if (head, body) == safe:
            raise AssertionError("an escaped turn must parse back to its source")
        head, body = safe


def format_turns(turns: DataFrame) -> DataFrame:
    """Add ``formatted``, ``loss_start`` and ``loss_end`` to every row of ``role`` and ``text``.

    A conversation's text is that of its turns, one after another. The loss covers the characters
    from ``loss_start`` up to ``loss_end`` of the turn: an assistant's text, and nothing of the others
    (both are 0). Null roles and texts count as empty. Repeated turns are all formatted. Input
    columns that are called like the new ones are replaced; all others pass through.
    """
    def start():
        def each(roles, texts):
            made = []
            for role, text in zip(roles, texts):
                formatted, begin, end = render(role or "", text or "")
                made.append((formatted, begin, end) if role == "assistant" else (formatted, 0, 0))
            return list(zip(*made)) or [[], [], []]
        return each
    return map_columns(turns, ["role", "text"], "formatted string, loss_start bigint, loss_end bigint", start)


def write_chats(turns: DataFrame, path: str, conversation: str = "conv_id", turn: str = "turn") -> None:
    """Format ``turns`` and write them as Parquet, in order, a conversation's turns beside each other.

    Turns without a number come first. Those that share a number are ordered by their formatted text.
    """
    ranges = turns.select(conversation, turn, "role", "text").repartitionByRange(conversation, turn)
    formatted = format_turns(ranges).drop("role", "text")
    formatted.sortWithinPartitions(conversation, turn, "formatted").write.parquet(path)


def read_chats(spark: SparkSession, path: str, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """What written conversations hold: one row each, with digests of the turns and the loss text.

    ``n_turns`` and ``turns_sha256`` (of role, line break, text, line break for each turn) come from
    the parser, ``loss_chars`` and ``loss_sha256`` from the characters under the loss mask, and
    ``formatted_chars`` is the length of the conversation. Rows without a conversation number are one
    conversation.

    A digest has to see its text in order. Each task streams through its conversations, sorted, and
    holds no more than a batch of turns, however long they are.
    """
    rows = spark.read.parquet(path).select(conversation, turn, "formatted", "loss_start", "loss_end")
    kind = rows.schema[conversation].dataType.simpleString()
    ordered = rows.repartition(conversation).sortWithinPartitions(conversation, turn, "formatted")
    schema = (
        f"`{conversation}` {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
    return ordered.mapInArrow(_digests, schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, done, kind = None, [], None
    for batch in batches:
        kind = batch.schema.field(0).type
        for key, _, formatted, begin, end in zip(*[c.to_pylist() for c in batch.columns]):
            if current is None or key != current.key:
                if current:
                    done.append(current.row())
                current = _Conversation(key)
            current.add(formatted, begin, end)
        if done:
            yield _rows(done, kind)
            done = []
    if current:
        yield _rows([current.row()], kind)


def _rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[str(i) for i in range(6)])


class _Conversation:
    """Running digests of one conversation."""

    def __init__(self, key):
        self.key, self.turns, self.loss_chars, self.chars = key, 0, 0, 0
        self.said, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, begin: int, end: int) -> None:
        for role, text in parse(formatted):
            self.turns += 1
            self.said.update(f"{role}\n{text}\n".encode())
        learned = unescape(formatted[begin:end])
        self.loss_chars += len(learned)
        self.loss.update(learned.encode())
        self.chars += len(formatted)

    def row(self) -> tuple:
        return self.key, self.turns, self.said.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars
