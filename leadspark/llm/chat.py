"""Format conversations for training: one example per assistant turn.

An example is an assistant turn with all turns before it as context, and only that reply is
trainable.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Strings with a meaning in the template. A text that holds one gets a backslash after its first character.
CONTROLS = ["[INST]", "[/INST]", "</s>", "[ROLE]", "[/ROLE]"]

TURN = re.compile(r"\[INST\] (?P<user>.*?) \[/INST\]|\[ROLE\] (?P<role>.*?) \[/ROLE\](?P<other>.*?)</s>|(?P<assistant>.*?)</s>", re.DOTALL)

#: Characters of examples that are handed on together.
HELD_CHARS = 1_000_000


def escape(text: Column) -> Column:
    """Reversibly break up control strings: every backslash is doubled first."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in CONTROLS:
        text = F.replace(text, F.lit(control), F.lit(control[0] + "\\" + control[1:]))
    return text


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL) if "\\" in text else text


def prefix_examples(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per assistant turn: conversation, number of the ``example`` (from 0),
    ``position`` of the reply among the turns (from 0), ``text`` (all turns up to the reply,
    formatted), ``new_start`` (where the turns begin that no earlier example shows), and
    ``loss_start`` and ``loss_end``, the characters of this reply. No earlier reply is trained
    on again. Turns after the last reply follow as a row with null loss columns.

    Turns stand by turn number, those without one first; equal numbers by role, then text.
    Null texts and roles count as empty. Other columns are ignored. A partition of the result
    holds whole conversations in order.

    Texts repeat their contexts, so the examples of a conversation take space that grows with
    the square of its length; a task holds the text of one conversation and about a million
    characters of examples.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    body = escape(F.col("text"))
    piece = F.when(F.col("role") == "user", F.concat(F.lit("[INST] "), body, F.lit(" [/INST]")))
    piece = piece.when(F.col("role") == "assistant", F.concat(body, F.lit("</s>")))
    piece = piece.otherwise(F.concat(F.lit("[ROLE] "), escape(F.col("role")), F.lit(" [/ROLE]"), body, F.lit("</s>")))
    rows = rows.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text")
    kind = turns.schema[conv_col].dataType.simpleString()
    pieces = rows.select("conv", (F.col("role") == "assistant").alias("reply"), piece.alias("piece"))
    exploded = pieces.mapInArrow(_exploded, f"conv {kind}, example long, position long, text string, new_start long, loss_start long, loss_end long")
    return exploded.withColumnRenamed("conv", conv_col)


def _exploded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv", "example", "position", "text", "new_start", "loss_start", "loss_end"]
    conv, kind, rows, held = None, None, [], 0
    context, shown, example, position = "", 0, 0, -1

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        whole = pa.int64()
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), [kind, whole, whole, pa.string(), whole, whole, whole])], names)

    for batch in batches:
        kind = batch.schema.field(0).type
        for next_conv, reply, piece in zip(*(c.to_pylist() for c in batch.columns)):
            if next_conv != conv or position < 0:
                if shown < len(context):
                    rows.append((conv, example, position, context, shown, None, None))
                    held += len(context)
                conv, context, shown, example, position = next_conv, "", 0, 0, -1
            start, context, position = len(context), context + piece, position + 1
            if reply:
                rows.append((conv, example, position, context, shown, start, len(context) - len("</s>")))
                shown, example, held = len(context), example + 1, held + len(context)
            if held > HELD_CHARS:
                yield batch_of(rows)
                rows, held = [], 0
    if shown < len(context):
        rows.append((conv, example, position, context, shown, None, None))
    if rows:
        yield batch_of(rows)


def write_examples(examples: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What to train on, of :func:`prefix_examples`: conversation, ``example``, ``text``,
    ``loss_start`` and ``loss_end``, without turns that no reply follows."""
    return examples.filter(F.col("loss_end").isNotNull()).select(conv_col, "example", "text", "loss_start", "loss_end")


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of formatted turns."""
    for found in TURN.finditer(text):
        if found["user"] is not None:
            yield "user", unescape(found["user"])
        elif found["role"] is not None:
            yield unescape(found["role"]), unescape(found["other"])
        else:
            yield "assistant", unescape(found["assistant"])


def digest_examples(examples: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Read examples back, one row per conversation: ``n_turns``, ``turns_sha256`` of all roles
    and texts, ``loss_chars`` and ``loss_sha256`` of the text to train on, and
    ``formatted_chars``, the length of the whole formatted conversation.

    ``examples`` must come straight from :func:`prefix_examples`. Of every example only the
    turns it adds and its reply are read, and conversations stream through in order.
    """
    kind = examples.schema[conv_col].dataType.simpleString()
    added = F.substr("text", (F.col("new_start") + 1).cast("int"))
    reply = F.substr("text", (F.col("loss_start") + 1).cast("int"), (F.col("loss_end") - F.col("loss_start")).cast("int"))
    columns = examples.select(F.col(conv_col).alias("conv"), added.alias("added"), reply.alias("reply"))
    read = columns.mapInArrow(_read_back, f"conv {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return read.withColumnRenamed("conv", conv_col)


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    open_row: list | None = None
    for batch in batches:
        done = []
        for conv, added, reply in zip(*(c.to_pylist() for c in batch.columns)):
            if open_row is None or open_row[0] != conv:
                if open_row:
                    done.append(open_row)
                open_row = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in read_turns(added):
                open_row[1] += 1
                open_row[2].update(f"{role}\n{text}\n".encode())
            if reply is not None:
                trained = unescape(reply)
                open_row[3] += len(trained)
                open_row[4].update(trained.encode())
            open_row[5] += len(added)
        if done:
            yield _closed(done, batch.schema.field(0).type, names)
    if open_row:
        yield _closed([open_row], batch.schema.field(0).type, names)


def _closed(rows: list[list], conv_type: pa.DataType, names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*([r[0], r[1], r[2].hexdigest(), r[3], r[4].hexdigest(), r[5]] for r in rows)))
    return pa.RecordBatch.from_arrays([pa.array(columns[0], conv_type), *map(pa.array, columns[1:])], names=names)
