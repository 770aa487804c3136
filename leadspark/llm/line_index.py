"""Drop lines that many documents share, found through a compact index of all lines.

The index is cut into shards by the lines' hashes. A shard holds a minimal perfect hash, which
gives each of its lines a place of its own without storing the line, and two arrays over these
places: a fingerprint of the line, and in how many documents it stands. A line takes about
four and a half bytes. Documents look their lines up in the arrays, shard by shard; a shard
whose lines stand in very many places is copied, and the places are dealt out to the copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..session import cut_lineage
from .shingle_join import IS_WORD_BYTE
from .text_bytes import lower_ascii, mix, slices, span_hashes

#: Distinct lines that a shard holds on average, and places of lines that one copy of it answers for.
SHARD_LINES, COPY_PLACES = 1 << 18, 1 << 20
#: Larger document counts are stored as this one.
MOST_DOCS = 65_535


def perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A minimal perfect hash of distinct 64-bit keys: the sizes of its levels, their bits, and
    the slot of every key, from 0 without gaps.

    A key takes a bit of the first level in which it meets no other key; its slot is the
    number of bits set before that one.
    """
    slots, left, sizes, levels, taken = np.zeros(len(keys), np.int64), np.arange(len(keys)), [], [], 0
    while len(left):
        sizes.append(2 * len(left))
        at = _place(keys[left], len(sizes), sizes[-1])
        alone = np.bincount(at, minlength=sizes[-1]) == 1
        settled = alone[at]
        slots[left[settled]] = taken + np.cumsum(alone)[at[settled]] - 1
        taken += int(alone.sum())
        levels.append(alone)
        left = left[~settled]
    bits = np.concatenate(levels) if levels else np.zeros(0, bool)
    return np.array(sizes, np.int64), np.packbits(bits), slots


def find_slots(keys: np.ndarray, sizes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Slots of keys in a perfect hash. A key that it wasn't made of gets any slot, or -1."""
    slots, left, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    is_set = np.unpackbits(bits).astype(bool)
    before = np.cumsum(is_set)
    for level, size in enumerate(sizes, 1):
        at = start + _place(keys[left], level, size)
        settled = is_set[at]
        slots[left[settled]] = before[at[settled]] - 1
        left, start = left[~settled], start + size
    return slots


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(level)) % np.uint64(size)).astype(np.int64)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys) >> np.uint64(48)).astype(np.uint16)


def _read_lines(min_chars: int):
    """Texts to one row per line with a key of at least ``min_chars`` characters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column("doc").to_numpy()
            for first, end, data, offsets in slices(batch.column("text")):
                breaks = np.flatnonzero(data == 0x0A)
                counts = np.diff(np.searchsorted(breaks, offsets)) + 1
                doc = np.repeat(np.arange(first, end), counts)
                position = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
                starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
                ends = np.sort(np.concatenate([breaks, offsets[1:]]))
                # White space at both ends of a line isn't part of its key.
                solid = np.flatnonzero(IS_WORD_BYTE[data])
                low, high = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
                some = low < high
                starts, ends, doc, position = solid[low[some]], solid[high[some] - 1] + 1, doc[some], position[some]
                chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                long_enough = chars[ends] - chars[starts] >= min_chars
                starts, ends, doc, position = (a[long_enough] for a in (starts, ends, doc, position))
                lines = span_hashes(lower_ascii(data), starts, ends)
                order = np.lexsort((position, lines, doc))
                again = np.zeros(len(lines), bool)
                again[order[1:]] = (lines[order[1:]] == lines[order[:-1]]) & (doc[order[1:]] == doc[order[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[doc]), pa.array(position.astype(np.int32)), pa.array(lines.view(np.int64)), pa.array((~again).astype(np.int32))],
                    ["doc", "position", "line", "first"],
                )

    return run


def document_lines(docs: DataFrame, min_chars: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every line with a key: ``doc`` (a hash of the document's id and text), ``position`` in
    the document (from 0), ``line`` (a hash of the key) and whether it is the ``first`` of its
    document with this key."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.xxhash64(F.col(id_col), text).alias("doc"), text.alias("text"))
    return rows.mapInArrow(_read_lines(min_chars), "doc long, position int, line long, first int")


def _build(table: pa.Table) -> pa.Table:
    keys = table.column("line").to_numpy().view(np.uint64)
    sizes, bits, slots = perfect_hash(keys)
    prints, counts = np.zeros(len(keys), np.uint16), np.zeros(len(keys), np.uint16)
    prints[slots] = _fingerprints(keys)
    counts[slots] = np.minimum(table.column("docs").to_numpy(), MOST_DOCS)
    places = int(table.column("places").to_numpy().sum())
    row = {"shard": table.column("shard")[0].as_py(), "places": places, "sizes": sizes.tolist(), "bits": bits.tobytes(), "prints": prints.tobytes(), "counts": counts.tobytes()}
    kinds = pa.schema([("shard", pa.int64()), ("places", pa.int64()), ("sizes", pa.list_(pa.int64())), ("bits", pa.binary()), ("prints", pa.binary()), ("counts", pa.binary())])
    return pa.Table.from_pylist([row], kinds)


def index_lines(lines: DataFrame) -> DataFrame:
    """The index of :func:`document_lines`: one row per shard, with its perfect hash (``sizes``
    and ``bits``), ``prints`` and ``counts``, the number of ``places`` where its lines stand
    and the number of ``shards``. The number of shards follows that of distinct lines."""
    counted = cut_lineage(lines.groupBy("line").agg(F.sum("first").alias("docs"), F.count("*").alias("places")))
    shards = counted.count() // SHARD_LINES + 1
    dealt = counted.withColumn("shard", F.pmod("line", F.lit(shards)))
    built = dealt.groupBy("shard").applyInArrow(_build, "shard long, places long, sizes array<long>, bits binary, prints binary, counts binary")
    return cut_lineage(built.withColumn("shards", F.lit(shards)))


def _look_up(min_docs: int):
    """Lines of a shard that stand in at least ``min_docs`` documents."""

    def run(lines: pa.Table, index: pa.Table) -> pa.Table:
        found = np.zeros(len(lines), bool)
        if len(lines) and len(index):
            shard = index.to_pylist()[0]
            keys = lines.column("line").to_numpy().view(np.uint64)
            slots = find_slots(keys, np.array(shard["sizes"], np.int64), np.frombuffer(shard["bits"], np.uint8))
            prints, counts = (np.frombuffer(shard[name], np.uint16) for name in ("prints", "counts"))
            found = (slots >= 0) & (prints[slots] == _fingerprints(keys)) & (counts[slots] >= min_docs)
        return lines.select(["doc", "position"]).filter(pa.array(found))

    return run


def common_lines(lines: DataFrame, index: DataFrame, min_docs: int = 10) -> DataFrame:
    """``doc`` and ``position`` of all lines that stand in at least ``min_docs`` documents of
    the index. Lines of documents that the index wasn't made of may be looked up as well; one
    in 65,536 of those it doesn't know is taken for another."""
    if not 0 < min_docs <= MOST_DOCS:
        raise ValueError(f"min_docs must be between 1 and {MOST_DOCS}")
    copies = (F.col("places") / COPY_PLACES).cast("long") + 1
    shards = index.agg(F.max("shards")).first()[0] or 1
    # Few shards need copies; all others keep the only one.
    busy = index.select("shard", copies.alias("copies")).filter("copies > 1")
    asked = lines.select("doc", "position", "line", F.pmod("line", F.lit(shards)).alias("shard")).join(busy, "shard", "left")
    asked = asked.withColumn("copy", F.pmod(F.xxhash64("doc", "position"), F.coalesce("copies", F.lit(1)))).drop("copies")
    answering = index.select("shard", "sizes", "bits", "prints", "counts", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1)).alias("copy"))
    pairs = asked.groupBy("shard", "copy").cogroup(answering.groupBy("shard", "copy"))
    return pairs.applyInArrow(_look_up(min_docs), "doc long, position int")


@F.arrow_udf(StringType())
def _without(texts: pa.Array, positions: pa.Array) -> pa.Array:
    kept = []
    for text, dropped in zip(texts, positions):
        if text.is_valid:
            gone = set(dropped.as_py())
            text = "\n".join(line for i, line in enumerate(text.as_py().split("\n")) if i not in gone)
        else:
            text = None
        kept.append(text)
    return pa.array(kept, pa.string())


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` of them share, and with the number
    of lines before (``n_lines``) and of those dropped (``n_dropped``).

    Lines end at ``\\n``. They are compared by their key: without ASCII white space at both
    ends, and with A-Z in lower case. Lines whose key has under ``min_chars`` characters stay.
    A line counts once per row of ``docs``, so repeated rows count as often as they stand there.
    A null text has one empty line and stays null; a text that loses all lines is empty. Null
    ids are like any other. Columns named ``n_lines`` or ``n_dropped`` are replaced, all others
    stay. Keys are compared by 64-bit hashes.
    """
    lines = cut_lineage(document_lines(docs, min_chars, id_col, text_col))
    hits = common_lines(lines, index_lines(lines), min_docs)
    dropped = cut_lineage(hits.groupBy(F.col("doc").alias("__doc")).agg(F.collect_set("position").alias("__dropped")))
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Planned alike at every size: what is dropped grows with the corpus.
    rows = docs.withColumn("__key", F.xxhash64(F.col(id_col), text)).join(dropped.hint("merge"), F.col("__key") == F.col("__doc"), "left")
    breaks = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    # Only texts that lose a line are taken apart.
    rest = _without(F.when(F.col("__dropped").isNotNull(), F.col(text_col)), F.col("__dropped"))
    rows = rows.withColumns({"n_lines": (breaks + 1).cast("long"), "n_dropped": F.coalesce(F.array_size("__dropped"), F.lit(0)).cast("long"), "__rest": rest})
    rows = rows.withColumn(text_col, F.coalesce("__rest", text_col))
    return rows.drop("__key", "__doc", "__dropped", "__rest")
