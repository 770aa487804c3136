"""Near-duplicate documents: a grouped prefix join on sets of word shingles.

Two documents link when the Jaccard similarity of their sets reaches a threshold. With the
shingles of a set in one global order, two linked sets share a shingle among the first few
of each (the prefix). Most texts share hardly any with others, which their prefixes in the
order of hashes tell: only these few shingles of every text are moved. Texts that may have a
partner are compared by all their shingles, now with those of a single text first, as they
can't be shared. Texts still left are collapsed into groups of the same size and prefix,
groups meet on prefix shingles, and their members are verified.

Only the connected components are wanted, so not every pair of a large cluster is checked:
each group first meets the most central group of every prefix shingle, the one with the
fewest shingles of its own. After those links are merged only groups of different components
have to meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .components import connected_components
from .quality import among
from .text_bytes import lower_ascii, mix, pack, slices, span_hashes, unpack, word_spans

#: Bytes that separate words: the space and tab to carriage return.
SEPARATORS = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]

IS_WORD_BYTE = np.ones(256, bool)
IS_WORD_BYTE[SEPARATORS] = False


#: Shingles that one task holds at a time, on average.
BUCKET_SHINGLES = 1 << 20
#: Buckets told apart by a hash's upper 16 bits, which :func:`pack` leaves out.
UPPER = 1 << 16
#: Shingles that linked texts must share among their first ones, unless they are too short.
SHARED_FIRST = 8


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, in order; a text with fewer words than a
    shingle has all its words as one, a text without words has none."""
    for first, end, data, offsets in slices(texts):
        data = lower_ascii(data)
        starts, ends = word_spans(IS_WORD_BYTE, data, offsets)
        hashes = span_hashes(data, starts, ends)
        bounds = np.searchsorted(starts, offsets)
        rolled = _roll(hashes, words)
        for row in range(end - first):
            lo, hi = bounds[row], bounds[row + 1]
            if hi - lo >= words:
                yield np.unique(rolled[lo : hi - words + 1])
            else:
                yield _roll(hashes[lo:hi], hi - lo)[:1]


def _roll(hashes: np.ndarray, words: int) -> np.ndarray:
    """Hashes of every ``words`` neighbouring words."""
    n = len(hashes) - words + 1
    if n <= 0 or not words:
        return np.zeros(0, np.uint64)
    total = np.full(n, words, np.uint64)
    for k in range(words):
        total = mix(total + hashes[k : k + n])
    return total


def _whole_texts(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Keys and shingles of some texts at a time, as many as hold about a million shingles."""
    for batch in batches:
        keys, sets, first, held = batch.column("key").to_numpy(), [], 0, 0
        for end, shingles in enumerate(shingle_sets(batch.column("text"), words), 1):
            sets.append(shingles)
            held += len(shingles)
            if held >= BUCKET_SHINGLES or (held and end == len(keys)):
                yield keys[first:end], sets
                sets, held = [], 0
            if not sets:
                first = end


def _first_shingles(words: int, percent: int, buckets: int):
    """Texts to rows of (bucket, keys, shingles): of each text as many of its smallest hashes
    as must hold ``SHARED_FIRST`` of those it has in common with any linked text.

    A bucket tells shingles apart by 32 bits. Shingles taken for equal can only keep a text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sets in _whole_texts(batches, words):
            firsts = [s[: len(s) - -(-percent * len(s) // 100) + SHARED_FIRST] for s in sets]
            hashes, texts = np.concatenate(firsts), np.repeat(keys, [len(f) for f in firsts])
            bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[order])) + 1
            owns = np.split(order, cuts)
            packed = [pa.array([x[own].tobytes() for own in owns], pa.binary()) for x in (texts, hashes.astype(np.uint32))]
            yield pa.RecordBatch.from_arrays([pa.array([bucket[own[0]] for own in owns], pa.int32()), *packed], ["bucket", "keys", "shingles"])

    return run


def _met(table: pa.Table) -> pa.Table:
    """How many of each text's shingles in a bucket stand in another text, too."""
    keys, hashes = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("keys", np.int64), ("shingles", np.uint32)))
    order = np.lexsort((keys, hashes))
    keys, hashes = keys[order], hashes[order]
    new = np.append(True, hashes[1:] != hashes[:-1])
    first = new | np.append(True, keys[1:] != keys[:-1])  # copies of a text count once
    keys, new = keys[first], new[first]
    texts = np.diff(np.append(np.flatnonzero(new), len(new)))
    found, n = np.unique(keys[np.repeat(texts > 1, texts)], return_counts=True)
    return pa.table({"key": found, "met": n})


def _by_bucket(words: int, buckets: int, cuts: int):
    """Texts to rows of (bucket, keys, sizes, counts, packed shingles)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sets in _whole_texts(batches, words):
            sizes = np.array([len(s) for s in sets], np.uint32)
            hashes = np.concatenate(sets)
            bucket = (hashes >> np.uint64(48)) % np.uint64(buckets)
            bucket = (bucket * np.uint64(cuts) + hashes % np.uint64(cuts)).astype(np.int64)
            row = np.repeat(np.arange(len(sets), dtype=np.uint32), sizes)
            order = np.argsort(bucket, kind="stable")
            ends = np.append(np.flatnonzero(np.diff(bucket[order])) + 1, len(order))
            out = []
            for own in np.split(order, ends[:-1]):
                b = bucket[own[0]]
                rows, counts = np.unique(row[own], return_counts=True)
                out.append((int(b), keys[rows].tobytes(), sizes[rows].tobytes(), counts.astype(np.uint32).tobytes(), pack(hashes[own])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), [pa.int32(), *[pa.binary()] * 4])],
                ["bucket", "keys", "sizes", "counts", "shingles"],
            )

    return run


def _shared(blocks: int, cuts: int):
    """All shingles of a bucket to those found in two texts at least, with the rarity that
    orders them, dealt out by text."""

    def run(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[0].as_py() // cuts
        join = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        counts = join("counts", np.uint32)
        keys, sizes = np.repeat(join("keys", np.int64), counts), np.repeat(join("sizes", np.uint32), counts)
        hashes = unpack(b"".join(table.column("shingles").to_pylist()), bucket)
        order = np.lexsort((keys, hashes))
        keys, sizes, hashes = keys[order], sizes[order], hashes[order]
        new = np.ones(len(keys), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        first = new.copy()
        first[1:] |= keys[1:] != keys[:-1]  # copies of a text count once
        keys, sizes, hashes, new = keys[first], sizes[first], hashes[first], new[first]
        texts = np.diff(np.append(np.flatnonzero(new), len(new)))
        rarity = np.repeat(np.minimum(8 * np.log2(texts), 255).astype(np.uint8), texts)
        found = np.flatnonzero(np.repeat(texts > 1, texts))
        block = mix(keys[found].view(np.uint64)) % np.uint64(blocks)
        found = found[np.lexsort((keys[found], block))]
        block = (mix(keys[found].view(np.uint64)) % np.uint64(blocks)).astype(np.int64)
        owns = np.split(found, np.flatnonzero(np.diff(block)) + 1) if len(found) else []
        numbers = block[np.flatnonzero(np.diff(block, prepend=-1))]
        out = [(int(b), bucket, *(x[own].tobytes() for x in (keys, sizes, rarity)), pack(hashes[own])) for b, own in zip(numbers, owns)]
        kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 4]
        return pa.Table.from_arrays(
            [pa.array([r[i] for r in out], t) for i, t in enumerate(kinds)],
            ["block", "bucket", "keys", "sizes", "rarity", "shingles"],
        )

    return run


def _candidates(percent: int):
    """Shared shingles of a block of texts to the texts that can have a partner."""

    def run(table: pa.Table) -> pa.Table:
        join = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        keys, sizes, rarity = join("keys", np.int64), join("sizes", np.uint32), join("rarity", np.uint8)
        hashes = np.concatenate([unpack(s, b) for s, b in zip(table.column("shingles").to_pylist(), table.column("bucket").to_pylist())])
        order = np.lexsort((hashes, rarity, keys))
        keys, sizes, hashes = keys[order], sizes[order].astype(np.int64), hashes[order].view(np.int64)
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        ends = np.append(starts[1:], len(keys))
        size = sizes[starts]
        alone = size - (ends - starts)
        prefix = size - (percent * size + 99) // 100 + 1 - alone
        able = prefix > 0
        return pa.table({
            "key": keys[starts][able],
            "size": size[able],
            "alone": alone[able],
            "prefix": pa.array([hashes[s : min(s + p, e)] for s, e, p in zip(starts[able], ends[able], prefix[able])], pa.list_(pa.int64())),
            "shingles": pa.array([hashes[s:e] for s, e in zip(starts[able], ends[able])], pa.list_(pa.int64())),
        })

    return run


def _sizes(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.array([len(s) for s in shingle_sets(batch.column("text"), words)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("key"), sizes], ["id", "key", "n_shingles"])

    return run


def _can_link(percent: int) -> Column:
    """Sizes and positions of a prefix shingle that ``x`` and ``y`` share leave room for enough
    others: ``left`` counts shingles from that one on, ``size`` all of the set."""
    least = F.ceil(percent * (F.col("x.size") + F.col("y.size")) / (100 + percent))
    return F.least("x.left", "y.left") >= least


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of texts whose sets are similar enough."""
    left = sets.select(F.col("key").alias("a"), F.col("size").alias("sa"), F.col("shingles").alias("xa"))
    right = sets.select(F.col("key").alias("b"), F.col("size").alias("sb"), F.col("shingles").alias("xb"))
    both = F.size(F.array_intersect("xa", "xb"))
    return pairs.join(left, "a").join(right, "b").filter(100 * both >= percent * (F.col("sa") + F.col("sb") - both)).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles`` (distinct shingles of ``words``
    words) and ``component_id``, the smallest id reachable by links of at least
    ``percent`` hundredths Jaccard similarity.

    Words are separated by ASCII white space and compared with A-Z in lower case. A null,
    empty or blank text has no shingles and links with nothing, so it keeps its own id.
    Repeated rows are returned as often as they stand there. A null id takes part, and is
    the component's id only if the component has no other. Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("key"), text.alias("text"))
    sized = cut_lineage(rows.mapInArrow(_sizes(words), f"id {docs.schema[id_col].dataType.simpleString()}, key long, n_shingles long"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets_of = lambda table: max((table.agg(F.sum("n_shingles")).first()[0] or 0) // BUCKET_SHINGLES + 1, 2 * partitions)

    firsts = rows.select("key", "text").mapInArrow(_first_shingles(words, percent, buckets_of(sized)), "bucket int, keys binary, shingles binary")
    met = firsts.groupBy("bucket").applyInArrow(_met, "key long, met long").groupBy("key").agg(F.sum("met").alias("met"))
    able = met.join(sized.select("key", "n_shingles").distinct(), "key").filter(F.col("met") >= F.least(F.lit(SHARED_FIRST), F.ceil(percent * F.col("n_shingles") / 100)))
    able = cut_lineage(able.select("key", "n_shingles"))
    rows = among(rows, able, "key")

    wanted = buckets_of(able)
    # More buckets than the upper bits can name are cut once more by the lower ones.
    buckets, cuts = min(wanted, UPPER), -(-wanted // UPPER)

    dealt = rows.select("key", "text").mapInArrow(_by_bucket(words, buckets, cuts), "bucket int, keys binary, sizes binary, counts binary, shingles binary")
    shared = dealt.groupBy("bucket").applyInArrow(_shared(wanted, cuts), "block int, bucket int, keys binary, sizes binary, rarity binary, shingles binary")
    sets = cut_lineage(shared.groupBy("block").applyInArrow(_candidates(percent), "key long, size long, alone long, prefix array<long>, shingles array<long>"))
    # Both verifications join on the key; dealt out once, the sets stay where they are.
    dealt_sets = sets.select("key", "size", "shingles").repartition(partitions, "key").persist(StorageLevel.DISK_ONLY)

    # Groups of the same size and prefix, named by their smallest member.
    members = sets.select("key", "size", "alone", "prefix", F.xxhash64("size", "alone", "prefix").alias("group"))
    groups = members.groupBy("group").agg(F.min("key").alias("lead"), F.first("size").alias("size"), F.first("alone").alias("alone"), F.first("prefix").alias("prefix"))
    at = groups.select("group", "lead", "size", "alone", F.posexplode("prefix").alias("at", "shingle"))
    index = cut_lineage(at.select("shingle", "group", "lead", "size", "alone", (F.col("size") - F.col("alone") - F.col("at")).alias("left")))

    # First pass: every member meets its group's lead and the lead of each shingle's most central group.
    central = index.groupBy("shingle").agg(F.min(F.struct("alone", "lead")).alias("c")).select("shingle", F.col("c.lead").alias("b"))
    met = index.join(central, "shingle").select("group", "b").union(groups.select("group", F.col("lead").alias("b"))).distinct()
    pairs = members.select("group", F.col("key").alias("a")).join(met, "group").filter("a <> b").select("a", "b").distinct()
    links = cut_lineage(_verified(pairs, dealt_sets, percent))
    roots = connected_components(links)

    # Second pass: only members of different components can bring a new link. Components meet
    # first, judged by what is most favourable in each, then their groups, then the members.
    placed = cut_lineage(members.join(roots, F.col("key") == F.col("node"), "left").select("key", "group", F.coalesce("root", "key").alias("part")))
    parts = cut_lineage(index.join(placed.select("group", "part").distinct(), "group").select("shingle", "group", "part", "size", "left"))
    there = parts.groupBy("shingle", "part").agg(F.min("size").alias("size"), F.max("left").alias("left"))
    meet = there.alias("x").join(there.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.part") < F.col("y.part")) & _can_link(percent))
    meet = meet.select("x.shingle", F.col("x.part").alias("pa"), F.col("y.part").alias("pb"))
    x = parts.select("shingle", F.col("part").alias("pa"), F.struct("group", "size", "left").alias("x"))
    y = parts.select("shingle", F.col("part").alias("pb"), F.struct("group", "size", "left").alias("y"))
    near = meet.join(x, ["shingle", "pa"]).join(y, ["shingle", "pb"]).filter(_can_link(percent))
    near = near.select("pa", F.col("x.group").alias("ga"), "pb", F.col("y.group").alias("gb")).distinct()
    a = placed.select(F.col("key").alias("a"), F.col("group").alias("ga"), F.col("part").alias("pa"))
    b = placed.select(F.col("key").alias("b"), F.col("group").alias("gb"), F.col("part").alias("pb"))
    pairs = near.join(a, ["ga", "pa"]).join(b, ["gb", "pb"]).select("a", "b").distinct()
    roots = connected_components(links.union(_verified(pairs, dealt_sets, percent)))
    dealt_sets.unpersist()

    # The smallest id of every component, found over all copies of its texts.
    texts = sized.filter("n_shingles > 0").groupBy("key").agg(F.min("id").alias("least"))
    texts = texts.join(roots, F.col("key") == F.col("node"), "left").select("key", "least", F.coalesce("root", "key").alias("root"))
    least = texts.groupBy("root").agg(F.min("least").alias("component_id"))
    texts = texts.join(least, "root").select("key", "component_id")
    return sized.join(texts, "key", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    )
