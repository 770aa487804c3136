"""Quality of texts by an interpolated modified Kneser-Ney model of trusted text.

The model predicts each word from the one before. Words it doesn't know are spelled: a second
model of the same kind predicts characters, in 32 classes, from the three before in the word.

The logarithm of a text's probability is a sum: how its words are spelled, and for every
known word and pair of words what knowing it adds. The spelling table has a fixed size and
goes to every task. The table of words and pairs grows with the trusted text, so it is dealt
out by hash, and the words and pairs of all documents are sent to where their values are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .text_bytes import lower_ascii, mix, pack, slices, span_hashes, unpack, word_spans

#: Classes: 26 letters of either case, white space, digits, stops, other signs, and the first
#: and later bytes of characters outside ASCII.
CLASSES, ORDER = 32, 4
SPACE = 26

#: Up to so many ids or limits (a few tens of MB) go to every executor; more are joined by shuffling.
BROADCAST_ROWS = 2_000_000

#: The most frequent words and pairs, whose values every task has, so that none is a hot key.
FREQUENT = 65_536

#: One in so many trusted texts isn't learned from and tells what unseen good text is like.
HELD_OUT = 5


def _class(byte: int) -> int:
    char = chr(byte).lower()
    if byte >= 0x80:
        return 30 if byte >= 0xC0 else 31
    if char.isalpha():
        return ord(char) - ord("a")
    return SPACE if char.isspace() else 27 if char.isdigit() else 28 if char in ".,;:'" else 29


BYTE_CLASS = np.array([_class(b) for b in range(256)], np.int32)
IS_WORD_BYTE = np.array([b not in b" \t\n\r\v\f" for b in range(256)])


class Words(NamedTuple):
    """The words of a slice of texts."""

    first: int  #: row of the slice's first text
    row: np.ndarray  #: of every word, from the slice's first
    word: np.ndarray  #: hashes
    before: np.ndarray  #: hash of the word before; before a text's first word stands its last
    pair: np.ndarray  #: hash of both
    letters: np.ndarray  #: number of characters with the space behind the word
    grams: np.ndarray  #: of all characters, each with the three before it in its word


def _words(texts: pa.Array) -> Iterator[Words]:
    for first, end, data, offsets in slices(texts):
        data = lower_ascii(data)
        starts, ends = word_spans(IS_WORD_BYTE, data, offsets)
        if not len(starts):
            continue
        word = span_hashes(data, starts, ends)
        bounds = np.searchsorted(starts, offsets)
        before = np.roll(word, 1)
        some = np.diff(bounds) > 0
        before[bounds[:-1][some]] = word[bounds[1:][some] - 1]
        letters = ends - starts + 1
        begins = np.cumsum(letters) - letters
        place = (np.arange(letters.sum()) - np.repeat(begins, letters)).astype(np.int32)
        codes = np.full(len(place), SPACE, np.int32)
        inside = np.ones(len(place), bool)
        inside[begins + letters - 1] = False
        codes[inside] = BYTE_CLASS[data[IS_WORD_BYTE[data]]]
        grams = codes.copy()
        for i in range(1, ORDER):
            grams += np.where(place >= i, np.roll(codes, i), SPACE) * np.int32(CLASSES**i)
        yield Words(first, np.repeat(np.arange(end - first), np.diff(bounds)), word, before, word ^ (before << np.uint64(1) | before >> np.uint64(63)), letters, grams)


def _spelled(words: Words, table: np.ndarray) -> np.ndarray:
    """Log probability of every word by its characters."""
    return np.add.reduceat(table[words.grams].astype(np.float64), np.cumsum(words.letters) - words.letters)


def among(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """``rows`` whose id is in ``ids``, without moving the rows if the ids are few enough."""
    return rows.join(_sent_if_small(ids.select(id_col).distinct()), id_col, "left_semi")


def _sent_if_small(rows: DataFrame) -> DataFrame:
    rows = cut_lineage(rows)
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _discount(counts: DataFrame) -> Column:
    """What is taken off a count ``n`` for what was never seen, from how many are 1, 2, 3 and 4."""
    rare = counts.agg(*(F.sum(F.when(F.col("n") == i, 1).otherwise(0)).alias(f"n{i}") for i in (1, 2, 3, 4))).first()
    once, twice, thrice, more = (max(x or 0, 1) for x in rare)
    y = once / (once + 2 * twice)
    off = [1 - 2 * y * twice / once, 2 - 3 * y * thrice / twice, 3 - 4 * y * more / thrice]
    # Small or odd tables can give values out of range.
    one, two, three = (min(max(d, 0.1), i + 0.9) for i, d in enumerate(off))
    return F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(three)


def train_spelling(texts: DataFrame) -> np.ndarray:
    """Log probability of the last character of every n-gram, from a table with one text column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**ORDER, np.int64)
        for batch in batches:
            for words in _words(batch.column(0)):
                total += np.bincount(words.grams, minlength=len(total))
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["gram", "n"])

    spark = texts.sparkSession
    # Shorter n-grams count the different characters before them, not how often they occur.
    counts = {ORDER: cut_lineage(texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")))}
    for order in range(ORDER - 1, 0, -1):
        counts[order] = counts[order + 1].groupBy((F.col("gram") % CLASSES**order).alias("gram")).agg(F.count("*").alias("n"))

    lower = spark.createDataFrame([(0, 1.0 / CLASSES)], "rest long, below double")
    for order in range(1, ORDER + 1):
        grams = counts[order].withColumn("off", _discount(counts[order])).withColumn("context", F.floor(F.col("gram") / CLASSES))
        contexts = grams.groupBy("context").agg(F.sum("n").alias("seen"), F.sum("off").alias("left"))
        every = spark.range(CLASSES**order).select(F.col("id").alias("gram"), F.floor(F.col("id") / CLASSES).alias("context"), (F.col("id") % CLASSES ** (order - 1)).alias("rest"))
        joined = every.join(grams.select("gram", "n", "off"), "gram", "left").join(contexts, "context", "left").join(lower, "rest")
        chance = F.coalesce((F.coalesce(F.col("n") - F.col("off"), F.lit(0.0)) + F.col("left") * F.col("below")) / F.col("seen"), F.col("below"))
        lower = cut_lineage(joined.select(F.col("gram").alias("rest"), chance.alias("below")))
    table = lower.toArrow().to_pandas()
    out = np.empty(CLASSES**ORDER, np.float32)
    out[table["rest"]] = np.log(table["below"])
    return out


def train_words(texts: DataFrame, spelling: np.ndarray) -> tuple[DataFrame, float]:
    """What every known word and pair (``gram``, ``n``, ``value``) adds to a text's log
    probability, and what every word adds, known or not."""
    shared = texts.sparkSession.sparkContext.broadcast(spelling)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in _words(batch.column(0)):
                _, at, n = np.unique(words.pair, return_index=True, return_counts=True)
                word = words.word[at]
                # One pair of each word carries its spelling.
                again = np.ones(len(at), bool)
                again[np.unique(word, return_index=True)[1]] = False
                spelled = pa.array(_spelled(words, shared.value)[at], mask=again)
                yield pa.RecordBatch.from_arrays([pa.array(words.before[at].view(np.int64)), pa.array(word.view(np.int64)), spelled, pa.array(n)], ["before", "word", "spelled", "n"])

    found = texts.mapInArrow(count, "before long, word long, spelled double, n long")
    pairs = cut_lineage(found.groupBy("before", "word").agg(F.sum("n").alias("n"), F.min("spelled").alias("spelled")))
    # A word counts by how many different words it follows.
    words = cut_lineage(pairs.groupBy("word").agg(F.count("*").alias("n"), F.sum("n").alias("times"), F.min("spelled").alias("spelled")))
    words = words.withColumn("off", _discount(words))
    every = words.agg(F.sum("n").alias("seen"), F.sum("off").alias("left")).first()
    if not every.seen:
        return words.select(F.col("word").alias("gram"), "n", F.col("spelled").alias("value")), 0.0
    unknown = float(np.log(every.left / every.seen))
    chance = (F.col("n") - F.col("off")) / every.seen + F.exp(F.col("spelled") + unknown)
    pairs = pairs.withColumn("off", _discount(pairs))
    contexts = pairs.groupBy("before").agg(F.sum("n").alias("seen"), F.sum("off").alias("left"))
    contexts = contexts.select("before", "seen", F.log(F.col("left") / F.col("seen")).alias("open"))
    known = words.select("word", "times", "spelled", F.log(chance).alias("chance"))
    known = cut_lineage(known.join(contexts, known["word"] == contexts["before"]).drop("before"))
    # A word opens the next position to words that never followed it.
    alone = known.select(F.col("word").alias("gram"), F.col("times").alias("n"), (F.col("chance") - F.col("spelled") - unknown + F.col("open")).alias("value"))
    left = known.select(F.col("word").alias("before"), "seen", "open")
    both = pairs.drop("spelled").join(left, "before").join(known.select("word", "chance"), "word")
    below = F.col("open") + F.col("chance")
    pair = F.col("word").bitwiseXOR(F.shiftleft("before", 1).bitwiseOR(F.shiftrightunsigned("before", 63)))
    both = both.select(pair.alias("gram"), "n", (F.log((F.col("n") - F.col("off")) / F.col("seen") + F.exp(below)) - below).alias("value"))
    return cut_lineage(alone.union(both)), unknown


def _look_up(grams: np.ndarray, known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each gram is among the sorted ``known``, and its value or 0."""
    if not len(known):
        return np.zeros(len(grams), bool), np.zeros(len(grams))
    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    there = known[at] == grams
    return there, np.where(there, values[at], 0.0)


def perplexities(docs: DataFrame, spelling: np.ndarray, model: DataFrame, unknown: float, id_col: str, text_col: str, language_col: str) -> DataFrame:
    """Id, language and ``perplexity`` per character; null for texts shorter than an n-gram.

    Equal texts share one key. The sums of a key are over any number of its copies, which
    leaves the mean per character as it is.
    """
    spark = docs.sparkSession
    buckets = min(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), 65_536)
    frequent = model.orderBy(F.desc("n"), "gram").limit(FREQUENT).select("gram", "value").toArrow()
    known = frequent.column("gram").to_numpy().view(np.uint64)
    order = np.argsort(known)
    shared = spark.sparkContext.broadcast((spelling, known[order], frequent.column("value").to_numpy()[order]))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of (bucket, keys, counts, grams), and one of (bucket, keys, sizes, totals) with
        what needs no looking up."""
        spelling, known, values = shared.value
        for batch in filter(len, batches):
            keys, at = np.unique(batch.column("key").to_numpy(), return_index=True)
            total, size = np.zeros(len(keys)), np.zeros(len(keys), np.int64)
            rows, sent = [], []
            for words in _words(batch.column("text").take(pa.array(at))):
                row = words.first + words.row
                total += np.bincount(row, _spelled(words, spelling) + unknown, minlength=len(keys))
                size += np.bincount(row, words.letters, minlength=len(keys)).astype(np.int64)
                for grams in (words.word, words.pair):
                    there, value = _look_up(grams, known, values)
                    total += np.bincount(row, value, minlength=len(keys))
                    rows.append(row[~there])
                    sent.append(grams[~there])
            size[size < ORDER] = 0
            out = [(int(keys[0] % buckets), keys.tobytes(), size.tobytes(), total.tobytes(), True)]
            row, grams = (np.concatenate(x) if x else np.zeros(0, kind) for x, kind in ((rows, np.int64), (sent, np.uint64)))
            bucket = ((grams >> np.uint64(48)) % np.uint64(buckets)).astype(np.int32)
            order = np.lexsort((row, bucket))
            row, grams, bucket = row[order], grams[order], bucket[order]
            cuts = np.searchsorted(bucket, np.arange(buckets + 1))
            for b in np.flatnonzero(np.diff(cuts)):
                own = slice(cuts[b], cuts[b + 1])
                there, counts = np.unique(row[own], return_counts=True)
                out.append((int(b), keys[there].tobytes(), counts.astype(np.uint32).tobytes(), pack(grams[own]), False))
            kinds = [pa.int32(), *[pa.binary()] * 3, pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], ["bucket", "keys", "counts", "grams", "summed"])

    def meet(sent: pa.Table, model: pa.Table) -> pa.Table:
        """Sums of the values of a bucket's grams by key, dealt out by key."""
        join = lambda rows, name, kind: np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)
        summed, open_ = sent.filter(sent.column("summed")), sent.filter(pc.invert(sent.column("summed")))
        known = model.column("gram").to_numpy().view(np.uint64) & np.uint64((1 << 48) - 1)
        order = np.argsort(known)
        _, value = _look_up(unpack(b"".join(open_.column("grams").to_pylist()), 0), known[order], model.column("value").to_numpy()[order])
        keys, counts = join(open_, "keys", np.int64), join(open_, "counts", np.uint32).astype(np.int64)
        sums = np.add.reduceat(value, np.cumsum(counts) - counts) if len(keys) else np.zeros(0)
        there = sums != 0
        keys = np.concatenate([keys[there], join(summed, "keys", np.int64)])
        size = np.concatenate([np.zeros(there.sum(), np.int64), join(summed, "counts", np.int64)])
        total = np.concatenate([sums[there], join(summed, "grams", np.float64)])
        block = (mix(keys.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        cuts = np.searchsorted(block[order], np.arange(buckets + 1))
        blocks = np.flatnonzero(np.diff(cuts))
        packed = [pa.array([x[order[cuts[b] : cuts[b + 1]]].tobytes() for b in blocks], pa.binary()) for x in (keys, size.astype(np.uint32), total.astype(np.float32))]
        return pa.table([pa.array(blocks.astype(np.int32)), *packed], ["block", "keys", "sizes", "totals"])

    def add(table: pa.Table) -> pa.Table:
        keys, size, total = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("keys", np.int64), ("sizes", np.uint32), ("totals", np.float32)))
        keys, at = np.unique(keys, return_inverse=True)
        size, total = np.bincount(at, size, minlength=len(keys)), np.bincount(at, total, minlength=len(keys))
        return pa.table([pa.array(keys), pa.array(np.exp(-total / np.maximum(size, 1)), mask=size == 0)], ["key", "perplexity"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(language_col).cast("string").alias("language"), F.xxhash64(text).alias("key"), text.alias("text"))
    sent = rows.select("key", "text").mapInArrow(send, "bucket int, keys binary, counts binary, grams binary, summed boolean")
    placed = model.select("gram", "value", F.pmod(F.shiftrightunsigned("gram", 48), F.lit(buckets)).cast("int").alias("bucket"))
    sums = sent.groupBy("bucket").cogroup(placed.groupBy("bucket")).applyInArrow(meet, "block int, keys binary, sizes binary, totals binary")
    return rows.drop("text").join(sums.groupBy("block").applyInArrow(add, "key long, perplexity double"), "key", "left").drop("key")


def rate_quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.99, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang") -> DataFrame:
    """Id, language, ``perplexity``, its language's ``most`` and ``good`` for every row.

    ``trusted`` lists the ids of good texts. The model learns from most of them; the others,
    one in ``HELD_OUT`` by hash, set the limits, since a model knows the texts it learned from
    too well. A text is good if its perplexity is no higher than that of ``quantile`` of these
    in its language; languages without any are held to that of all. Texts too short to score
    aren't good. Without trusted texts to learn from and to set a limit nothing is. Other
    columns are ignored.
    """
    held = F.pmod(F.xxhash64(id_col), F.lit(HELD_OUT)) == 0
    texts = among(docs.select(id_col, text_col), trusted.filter(~held), id_col).select(text_col)
    spelling = train_spelling(texts)
    model, unknown = train_words(texts, spelling)
    scored = cut_lineage(perplexities(docs, spelling, model, unknown, id_col, text_col, language_col))
    unseen = among(scored.withColumnRenamed("id", id_col), trusted.filter(held), id_col)
    limit: Column = F.percentile_approx("perplexity", quantile, 10_000)
    limits = unseen.groupBy(F.coalesce("language", F.lit("")).alias("key")).agg(limit.alias("own"))
    overall = unseen.agg(limit.alias("all")).first()["all"]
    rated = scored.withColumn("key", F.coalesce("language", F.lit(""))).join(_sent_if_small(limits), "key", "left")
    most = F.coalesce("own", F.lit(overall).cast("double"))
    return rated.select(F.col("id").alias(id_col), F.col("language").alias(language_col), "perplexity", most.alias("most"), F.coalesce(F.col("perplexity") <= most, F.lit(False)).alias("good"))
