"""What each filter of a corpus removes, in every order in which the filters could run.

Documents are first reduced to cells: all documents of one part of the corpus that fail the
same filters. Everything after that works on the cells, whatever the corpus' size.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The filters of :func:`document_cells`; bit i of a cell's mask stands for the i-th of them.
FILTERS = ["A", "B", "C", "D", "E"]
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOLS = r"[#$%&*|]"
WORD_BREAKS = r"[\x20\x09-\x0D]+"

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]

# One cell (mask, n, good, toxic) goes through every order: ``gone`` tells whether an earlier
# filter of the order has removed it, ``steps`` takes one struct of weights per filter.
_FOLD = """
flatten(transform(orders, o -> aggregate(o,
  struct(false AS gone, CAST(array() AS array<struct<{types}>>) AS steps),
  (seen, bit) -> struct(
    seen.gone OR mask & bit > 0 AS gone,
    concat(seen.steps, array(struct(
      if(seen.gone OR mask & bit > 0, 0L, n) AS kept,
      if(NOT seen.gone AND mask & bit > 0, n, 0L) AS removed,
      if(seen.gone AND mask & bit > 0, n, 0L) AS redundant,
      if(mask = bit, n, 0L) AS unique_fails,
      if(NOT seen.gone AND mask & bit > 0, good, 0L) AS good_lost,
      if(NOT seen.gone AND mask & bit > 0, toxic, 0L) AS toxic_lost))) AS steps),
  seen -> seen.steps)))
""".format(types=", ".join(f"{c}: bigint" for c in COUNTS))


def document_cells(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Cells of a corpus: ``part``, ``mask`` (the filters that these documents fail), ``n``
    documents, and how many of them are labelled ``good`` and ``toxic``.

    A document fails A with fewer than 200 words; B if under half of its words are distinct,
    by case; C if over 3% of its characters are A-Z; D if it holds one of ``#$%&*|``; and E
    if a document with a smaller id, in any part, has the same text. Of rows that repeat id
    and text one counts as the first; a null id comes after all others. Null texts and parts
    count as empty. ``labels`` has ``doc_id``, ``quality`` and ``toxic``; a document is good
    or toxic if any of its rows there says 1. Other columns are ignored.

    Copies of a text meet as counts, so a text that a third of all documents share costs one
    row per task.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split("text", WORD_BREAKS), "")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text.alias("text"))
    rows = rows.withColumn("words", words)
    size = lambda words: F.size(words).cast("long")
    fails = [
        size("words") < MIN_WORDS,
        100 * size(F.array_distinct("words")) < MIN_DISTINCT_PERCENT * size("words"),
        100 * F.regexp_count("text", F.lit("[A-Z]")).cast("long") > MAX_CAPITALS_PERCENT * F.length("text").cast("long"),
        F.col("text").rlike(SYMBOLS),
    ]
    mask = sum(F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails))
    rows = rows.select("id", "part", F.sha2("text", 256).alias("same"), mask.alias("mask"))

    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(*(F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(m) for c, m in (("quality", "good"), ("toxic", "toxic"))))
    rows = rows.join(marks, "id", "left").fillna(0, ["good", "toxic"])
    order = F.struct(F.col("id").isNull().alias("last"), "id")
    texts = rows.groupBy("same", "part", "mask", "good", "toxic").agg(F.count("*").alias("n"), F.min(order).alias("first"))
    # One document of all that share the text is the first; the others fail E as well.
    here = F.row_number().over(Window.partitionBy("same").orderBy("first", "part", "good", "toxic")) == 1
    texts = texts.withColumn("one", here.cast("long"))
    copies = F.struct((F.col("mask") + (1 << len(fails))).alias("mask"), (F.col("n") - F.col("one")).alias("n"))
    split = texts.select("part", "good", "toxic", F.explode(F.array(F.struct("mask", F.col("one").alias("n")), copies)).alias("c"))
    n = F.col("c.n")
    cells = split.groupBy("part", F.col("c.mask").alias("mask")).agg(F.sum(n).alias("n"), F.sum(n * F.col("good")).alias("good"), F.sum(n * F.col("toxic")).alias("toxic"))
    return cells


def filter_interactions(cells: DataFrame, filters: list[str] | None = None) -> DataFrame:
    """One row per ``part``, ``filter_order`` (an array of names, every permutation of
    ``filters``) and ``step`` (from 1), with documents of the part: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (its filter fails them, but an earlier one took them),
    ``unique_fails`` (no other filter fails them), ``good_lost`` and ``toxic_lost`` by it,
    and ``shapley``: what its filter removes, summed over all orders.

    ``cells`` as from :func:`document_cells`; several cells with one part and mask add up.
    A part without documents isn't returned. The result has n! * n rows per part for n
    filters, so at most six are allowed.
    """
    filters = filters or FILTERS
    k = len(filters)
    if not 0 < k <= 6:
        raise ValueError("one to six filters can be compared in every order")
    orders = list(permutations(range(k)))
    folded = cells.groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic")))
    folded = folded.withColumn("orders", F.lit([[1 << i for i in o] for o in orders]))
    steps = folded.select("part", F.posexplode(F.expr(_FOLD)).alias("at", "w"))
    merged = steps.groupBy("part", "at").agg(*(F.sum(f"w.{c}").alias(c) for c in COUNTS))
    names = F.get(F.lit([[filters[i] for i in o] for o in orders]), F.floor(F.col("at") / k).cast("int"))
    out = merged.select("part", names.alias("filter_order"), (F.col("at") % k + 1).cast("int").alias("step"), *COUNTS)
    own = Window.partitionBy("part", F.get("filter_order", F.col("step") - 1))
    return out.withColumn("shapley", F.sum("removed").over(own))
