r"""Format conversations as training text, and mark what the model has to learn.

A template (see ``chat_template``) writes the turns.  Its control strings may
also stand in the turns themselves; the ``escape`` filter puts a backslash
after their first character, and one more where backslashes already stand
there, so they can be told apart and every text can be restored.

A conversation becomes one row, or several if it is long: its turns are read
in order, and text is passed on as soon as it fills a row.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from quillspark.llm.batches import pieces
from quillspark.llm.chat_template import END, FILTERS, START, compile_template

#: Marks each turn, its role and its text; the assistant's texts are to be learned.
TURNS_TEMPLATE = (
    "{% for m in messages %}<turn>{{ m.role | escape }}<says>"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}</turn>\n{% endfor %}")
_CONTROL = re.compile(r"<(\\*)(/?turn>|says>)")
_ESCAPED = re.compile(r"<\\(\\*)(/?turn>|says>)")
_TURN = re.compile(r"<turn>(.*?)<says>(.*?)</turn>\n", re.DOTALL)
#: Characters from which on a row is passed on, after the turn at hand.
PART_CHARS = 1 << 20
PARTS_SCHEMA = "conv_id long, part long, text string, loss_spans array<struct<start: bigint, stop: bigint>>"


def escape(text: str) -> str:
    return _CONTROL.sub(r"<\\\1\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1\2", text)


def parts(written: Iterable, limit: int = PART_CHARS) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """What a template writes, as texts with the spans that are to be learned; never cut inside a span."""
    texts, spans, size, start = [], [], 0, None
    for piece in written:
        if piece is START:
            start = size
        elif piece is END:
            spans.append((start, size))
            start = None
        else:
            texts.append(piece)
            size += len(piece)
            if size >= limit and start is None:
                yield "".join(texts), spans
                texts, spans, size = [], [], 0
    if texts:
        yield "".join(texts), spans


def _turns(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in pieces(batches):
        yield from zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text")))


def _in_groups(rows: Iterator[dict], schema: pa.Schema, size: int = 256) -> Iterator[pa.RecordBatch]:
    """Rows as batches of at most ``size`` rows and about 16 million characters of text."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row.get("text", ""))
        if len(held) == size or chars > 1 << 24:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def format_conversations(turns: DataFrame, template: str = TURNS_TEMPLATE) -> DataFrame:
    """``conv_id, part, text, loss_spans`` from ``turns`` (conv_id, turn, role, text; other columns are ignored).

    Turns come in ascending order, those without a number first and equal ones
    by role and text; repeated rows are turns of their own.  A null role or
    text is an empty one.  Rows without conv_id form one conversation.
    ``loss_spans`` count characters of ``text``.  A conversation's parts follow
    each other in one partition.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()),
                        ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))])

    def run(batches):
        write = compile_template(template, {**FILTERS, "escape": escape})

        def rows():
            for conv_id, group in groupby(_turns(batches), key=lambda x: x[0]):
                messages = ({"role": role or "", "text": text or ""} for _, role, text in group)
                for number, (text, spans) in enumerate(parts(write(messages=messages))):
                    yield {"conv_id": conv_id, "part": number, "text": text,
                           "loss_spans": [{"start": a, "stop": b} for a, b in spans]}
        yield from _in_groups(rows(), schema)

    ordered = (turns.selectExpr("cast(conv_id as long) conv_id", "turn", "role", "text")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(run, PARTS_SCHEMA)


def read_turns(texts: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn, read back from texts that ``TURNS_TEMPLATE`` wrote."""
    rest = ""
    for text in texts:
        rest, done = rest + text, 0
        for turn in _TURN.finditer(rest):
            if turn.start() != done:
                raise ValueError("text between turns")
            done = turn.end()
            yield unescape(turn[1]), unescape(turn[2])
        rest = rest[done:]
    if rest:
        raise ValueError("a turn does not end")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation: turns and learned text as read back from ``formatted``, the result of ``format_conversations``.

    Columns: conv_id; n_turns; turns_sha256 over role, line end, text and line
    end of each turn; loss_chars and loss_sha256 of the restored text under the
    loss spans; formatted_chars.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digest(conv_id, rows):
        turns, loss = hashlib.sha256(), hashlib.sha256()
        found = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}

        def texts():
            for _, text, spans in rows:
                found["formatted_chars"] += len(text)
                for span in spans:
                    learned = unescape(text[span["start"]:span["stop"]])
                    found["loss_chars"] += len(learned)
                    loss.update(learned.encode("utf-8", "replace"))
                yield text

        for role, text in read_turns(texts()):
            found["n_turns"] += 1
            turns.update(f"{role}\n{text}\n".encode("utf-8", "replace"))
        return {**found, "turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}

    def run(batches):
        rows = (row for batch in pieces(batches, 64)
                for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "text", "loss_spans"))))
        yield from _in_groups((digest(k, g) for k, g in groupby(rows, key=lambda x: x[0])), schema)

    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
