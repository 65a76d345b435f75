"""Conversations as training examples, one for each reply of the assistant.

An example is a conversation's text up to the end of a reply, and only that
reply is trained on. ``format_turns`` formats the turns, ``expand`` makes the
examples from them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, SHUT, END = "<|", "|>", "<|end|>\n"
TURN = re.compile(r"<\|(.*?)\|>\n(.*?)<\|end\|>\n", re.DOTALL)
#: Examples are handed on as soon as they hold so many characters.
BATCH_CHARS = 1 << 23


def escape(text: Column) -> Column:
    """Text in which no control string occurs; ``unescape`` restores it."""
    for plain, safe in (("\\", "\\\\"), (OPEN, "<\\|"), (SHUT, "|\\>")):
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text) if "\\" in text else text


def format_turns(conversations: DataFrame, reply_role: str = "assistant") -> DataFrame:
    """A row for each turn: ``conv_id``, ``turn``, its ``formatted`` text and its place among the examples.

    ``trainable`` says whether it is a reply and so ends an example.
    ``loss_start`` and ``loss_end`` bound the trained text inside ``formatted``,
    in code points.
    Null roles and texts are empty. Rows with the same turn number keep the
    order of role and text; a null turn number comes first.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(OPEN), escape(role), F.lit(SHUT + "\n"))
    turns = conversations.select(
        "conv_id",
        "turn",
        F.concat(head, escape(text), F.lit(END)).alias("formatted"),
        (role == reply_role).alias("trainable"),
        F.length(head).alias("loss_start"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "formatted")
    return turns.withColumns(
        {
            "position": F.row_number().over(order),
            "loss_end": F.length("formatted") - len(END),
        }
    )


def expand(turns: DataFrame, rest: bool = False) -> DataFrame:
    """The examples: for each reply ``context``, all text before it, and ``reply`` with its loss bounds.

    With ``rest`` every conversation ends with a row without a reply, whose
    context is the turns after the last one. Rows come in the order of the
    conversation. They are made as its turns stream by, so a task holds one
    conversation and some examples, though all examples together grow with the
    square of its length.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select("conv_id", "position", "formatted", "trainable", "loss_start", "loss_end")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    names = ["conv_id", "example", "context", "reply", "loss_start", "loss_end"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, chars, of, context, after = [], 0, None, "", None
        for batch in batches:
            kinds = [batch.schema.field("conv_id").type, pa.int32(), pa.string(), pa.string(), pa.int32(), pa.int32()]
            for conv, position, formatted, trainable, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if position == 1:
                    if rest and after is not None:
                        found.append((of, None, after, None, None, None))
                    of, context, after = conv, "", ""
                if trainable:
                    found.append((conv, position, context, formatted, start, end))
                    chars += len(context) + len(formatted)
                context, after = context + formatted, "" if trainable else after + formatted
                if chars > BATCH_CHARS:
                    yield _batch(found, names, kinds)
                    found, chars = [], 0
            yield _batch(found, names, kinds)
            found, chars = [], 0
        if rest and after is not None:
            yield _batch([(of, None, after, None, None, None)], names, kinds)

    return rows.mapInArrow(run, f"conv_id {kind}, example int, context string, reply string, loss_start int, loss_end int")


def digest_conversations(turns: DataFrame) -> DataFrame:
    """For each conversation digests of what its examples hold, to compare with the source.

    ``turns_sha256`` covers role and text of all turns, each ended by a line
    feed, as the last example and the turns after it hold them. ``loss_sha256``
    covers the trained text of all examples, ``formatted_chars`` is the length
    of all examples and of the turns after the last.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, loss, loss_chars, chars = "", hashlib.sha256(), 0, 0
        for batch in batches:
            kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            done = []
            for conv, _, context, reply, start, end in zip(*batch.columns, strict=True):
                conv, context, reply = conv.as_py(), context.as_py(), reply.as_py()
                chars += len(context)
                if reply is not None:
                    trained = unescape(reply[start.as_py() : end.as_py()])
                    loss.update(trained.encode())
                    last, loss_chars, chars = context + reply, loss_chars + len(trained), chars + len(reply)
                    continue
                held = [f"{unescape(role)}\n{unescape(text)}\n" for role, text in TURN.findall(last + context)]
                digest = hashlib.sha256("".join(held).encode()).hexdigest()
                done.append((conv, len(held), digest, loss_chars, loss.hexdigest(), chars))
                last, loss, loss_chars, chars = "", hashlib.sha256(), 0, 0
            yield _batch(done, names, kinds)

    return expand(turns, rest=True).mapInArrow(
        run,
        f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
