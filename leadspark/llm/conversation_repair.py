"""Find faults in the structure of conversations and repair them with the cheapest edits.

A sound conversation is an optional system turn and then pairs of a user and an assistant
turn, or nothing at all. A repair is one edit per turn, with turns inserted between them:
``K`` keeps a turn, ``R`` gives it the role that is due (user or assistant), ``D`` deletes it
and ``I`` inserts an empty turn with the role that is due. The edits' letters in order are
the repair's audit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

#: Faults as they stand in a conversation's code; the first that applies counts.
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"

# Last role of a sequence so far, as an index: none, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
# The role due after each of them, where a turn is put in or gets a new role.
DUE = [USER, USER, ASSISTANT, USER]
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
# What may follow: (last role, initial of the next turn's role) to that role.
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}

# An audit letter takes one octal digit. Digits rise with the letters; 0 is the end's padding.
DIGITS = {"D": 1, "I": 2, "K": 3, "R": 4}
LETTERS = {digit: letter for letter, digit in DIGITS.items()}


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; of several, that with the smallest audit.

    ``turns`` has two characters per turn: the initial of its role and its fault.

    The weight of a repair is one integer: the cost in the high digits, and below it the
    audit from its first letter on, padded with zeros to a fixed width. So the smaller of two
    weights is the cheaper repair or, at equal cost, the one with the smaller audit. Weights
    are minimized from the last turn to the first, for every role that may stand before. The
    numbers are as wide as the conversation is long, so time grows with the square of its
    length: about a second for 10,000 turns.
    """
    width = 3 * (3 * (len(turns) // 2) + 2)
    padding = (1 << width) - 1
    never = 1 << (width + 64)

    def before(letter: str, cost: int, rest: int) -> int:
        return ((rest >> width) + cost << width) | DIGITS[letter] << (width - 3) | (rest & padding) >> 3

    def with_inserts(best: list[int]) -> list[int]:
        # After a system turn at the end both turns of a pair are missing; never more.
        more = best
        for _ in range(2):
            more = [min(best[last], before("I", INSERT_COST, more[DUE[last]])) for last in range(4)]
        return more

    best = with_inserts([0, never, never, 0])
    for at in range(len(turns) - 2, -1, -2):
        initial, fault = turns[at], turns[at + 1]
        here = [before("D", DELETE_COST, rest) for rest in best]
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            for last in range(4):
                here[last] = min(here[last], before("R", REROLE_COST + extra, best[DUE[last]]))
                if (last, initial) in FOLLOWS:
                    here[last] = min(here[last], before("K", extra, best[FOLLOWS[last, initial]]))
        best = with_inserts(here)
    audit = f"{best[START] & padding:0{width // 3}o}".rstrip("0")
    return best[START] >> width, "".join(LETTERS[int(digit)] for digit in audit)


def list_edits(turns: str, audit: str) -> list[dict]:
    """The edits of an audit: ``position`` of the turn (from 1; None for an inserted one),
    ``edit``, and the new ``role`` of inserted turns and those that get another role."""
    edits, position, last = [], 0, START
    for edit in audit:
        position += edit != "I"
        role = None
        if edit in "IR":
            last = DUE[last]
            role = ROLE_NAMES[last]
        elif edit == "K":
            last = FOLLOWS[last, turns[2 * position - 2]]
        edits.append({"position": None if edit == "I" else position, "edit": edit, "role": role})
    return edits


EDIT = StructType().add("position", LongType()).add("edit", StringType()).add("role", StringType())


@F.arrow_udf(StructType().add("cost", LongType()).add("audit", StringType()).add("edits", ArrayType(EDIT)))
def _repair(turns: pa.Array) -> pa.Array:
    repairs = []
    for codes in turns.to_pylist():
        cost, audit = cheapest_edits(codes)
        repairs.append({"cost": cost, "audit": audit, "edits": list_edits(codes, audit)})
    edit = pa.struct([("position", pa.int64()), ("edit", pa.string()), ("role", pa.string())])
    return pa.array(repairs, pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("edits", pa.list_(edit))]))


def _text(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def mark_faults(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """All turns with their ``position`` in the conversation ``conv`` (from 1) and ``fault``:
    blank, duplicate (role and text stand earlier in the conversation) or truncated (the text
    doesn't end with ``.``, ``!`` or ``?``), the first that applies, or none.

    Also ``initial`` of the role (``-`` for roles that no sound conversation has),
    ``illegal`` (the role can't follow that of the turn before) and ``new_turn`` (no turn
    before has the same turn number).

    Turns stand by turn number, those without one first; equal numbers by role, then text.
    Null roles and texts count as empty, a null conversation is one of its own, and repeated
    rows are duplicates. Other columns are ignored.
    """
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), _text(role_col).alias("role"), _text(text_col).alias("text"))
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    copies = Window.partitionBy("conv", "role", "text").orderBy("turn")
    initial = F.substring("role", 1, 1)
    rows = rows.withColumn("initial", F.when(initial.isin("s", "u", "a"), initial).otherwise("-"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(last == "", BLANK).when(F.row_number().over(copies) > 1, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    pair = F.concat(F.lag("initial").over(order), "initial")
    return rows.withColumn("fault", fault).select(
        "conv", F.row_number().over(order).cast("long").alias("position"), "turn", "role", "text", "initial", "fault",
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"),
    )


def plan_repairs(marked: DataFrame) -> DataFrame:
    """One row per conversation of :func:`mark_faults`: ``gaps`` (missing turn numbers between
    the smallest and the largest), the number of ``blank``, ``duplicate``, ``truncated`` and
    ``illegal`` turns, the ``cost`` and ``audit`` of the cheapest repair, and its ``edits``.

    Only a few bytes of each turn are brought together, not its text.
    """
    code = F.struct("position", F.concat("initial", "fault").alias("code"))
    count = lambda condition: F.count_if(condition).cast("long")
    found = marked.groupBy("conv").agg(
        F.coalesce((F.max("turn") - F.min("turn") + 1).cast("long") - count(F.col("new_turn")), F.lit(0)).cast("long").alias("gaps"),
        *(count(F.col("fault") == fault).alias(name) for name, fault in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))),
        count(F.col("illegal")).alias("illegal"),
        F.array_sort(F.collect_list(code)).alias("codes"),
    )
    repair = _repair(F.array_join(F.transform("codes", lambda c: c["code"]), ""))
    return found.withColumn("repair", repair).select("conv", "gaps", "blank", "duplicate", "truncated", "illegal", "repair.cost", "repair.audit", "repair.edits")


def apply_repairs(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``conv``, ``step`` (their order), ``edit``,
    ``role`` and ``text``. Deleted turns are gone; conversations without a turn have no row.

    Turns meet their edits by conversation and position, so a long conversation is spread
    over many tasks.
    """
    edits = plans.select("conv", F.posexplode("edits").alias("step", "e")).filter("e.edit <> 'D'")
    edits = edits.select("conv", "step", "e.edit", "e.position", F.col("e.role").alias("due"))
    turns = marked.select(F.col("conv").alias("__conv"), F.col("position").alias("__at"), "role", "text")
    found = edits.filter("edit <> 'I'").join(turns, F.col("conv").eqNullSafe(F.col("__conv")) & (F.col("position") == F.col("__at")))
    found = found.select("conv", "step", "edit", F.coalesce("due", "role").alias("role"), "text")
    return found.unionByName(edits.filter("edit = 'I'").select("conv", "step", "edit", F.col("due").alias("role"), F.lit("").alias("text")))


def digest_turns(repaired: DataFrame) -> DataFrame:
    """``conv`` and ``repaired_sha256`` of its turns as ``role:text``, joined by newlines.

    Conversations stream through in order, so one of any length takes constant memory.
    """
    rows = repaired.select("conv", "step", "role", "text").repartition("conv").sortWithinPartitions("conv", "step")
    kind = repaired.schema["conv"].dataType.simpleString()
    return rows.select("conv", F.concat_ws(":", "role", "text").alias("line")).mapInArrow(_digests, f"conv {kind}, repaired_sha256 string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest, kind = None, None, None
    for batch in batches:
        kind, done = batch.schema.field(0).type, []
        for key, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if digest is None or key != conv:
                if digest:
                    done.append((conv, digest.hexdigest()))
                conv, digest = key, hashlib.sha256(line.encode())
            else:
                digest.update(f"\n{line}".encode())
        if done:
            yield _batch(done, kind)
    if digest:
        yield _batch([(conv, digest.hexdigest())], kind)


def _batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    convs, digests = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(convs, kind), pa.array(digests)], ["conv", "repaired_sha256"])
