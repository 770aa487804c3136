"""Mix the sources of a corpus to target weights, counted in words.

Every document gets a hash-random key. Within its source, documents stand in the order of
their keys, and running sums of their sizes tell where the source's budget ends. A budget
above the source's size takes whole passes over it first. Documents are only taken whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .running_sums import running_sums

WORD = r"[^\x20\x09-\x0D]+"

#: Parts that each source's documents are split into to meet the source's budget.
SALTS = 32


def _keyed(docs: DataFrame, text_col: str, id_col: str, source_col: str, seed: int) -> dict[str, Column]:
    return {
        "__none": F.col(source_col).isNull(),
        "__source": F.coalesce(F.col(source_col).cast("string"), F.lit("")),
        "__key": F.struct(F.xxhash64(F.lit(seed), F.col(id_col)).alias("a"), F.xxhash64(F.col(text_col)).alias("b")),
    }


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows with their source's budget; a large source is spread over many tasks."""
    rows = rows.withColumn("__salt", F.pmod(F.xxhash64("__key"), F.lit(SALTS)).cast("int"))
    plan = plan.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.join(plan, ["__none", "__source", "__salt"])


def source_budgets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """``source_size`` and ``target`` of every source of ``sizes`` (``__none``, ``__source``, ``size``).

    Sources take the weights in turn, by code point, those without a name last. They share
    ``share`` times all words by weight; no target exceeds ``most`` times its source's size,
    and what that leaves over is shared again among the others.
    """
    sources = sizes.groupBy("__none", "__source").agg(F.sum("size").alias("source_size")).withColumn("one", F.lit(1))
    placed = running_sums(sources, [], ["__none", "__source"], ["one"])
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("one_before") % len(weights) + 1).cast("int"))
    limited = placed.select("__none", "__source", "source_size", weight.alias("weight"), (most * F.col("source_size")).alias("limit"))
    limited = limited.withColumn("ratio", F.col("limit") / F.col("weight"))
    filled = cut_lineage(running_sums(limited, [], ["ratio", "__none", "__source"], ["limit", "weight"]))
    every = filled.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    total = share * (every.size or 0)
    # In the order of limit by weight, a source is full if the rest can all reach its ratio.
    full = F.lit(total) - F.col("limit_before") >= F.col("ratio") * (F.lit(every.weight) - F.col("weight_before"))
    filled = filled.withColumn("full", full)
    left = filled.agg(F.sum(F.when(F.col("full"), F.col("limit"))).alias("used"), F.sum(F.when(~F.col("full"), F.col("weight"))).alias("weight")).first()
    level = (total - (left.used or 0)) / left.weight if left.weight else 0.0
    return filled.select("__none", "__source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(level * F.col("weight")).alias("target"))


def _planned(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: list[float], share: float, most: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """The sized documents, and for every source its target, whole passes, the document at
    which its budget ends, and whether that is taken once more (``extra``)."""
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sized = cut_lineage(docs.select(F.col(id_col).alias("id"), size.alias("size"), *(c.alias(n) for n, c in _keyed(docs, text_col, id_col, source_col, seed).items())))
    budgets = cut_lineage(source_budgets(sized, weights, share, most))
    summed = running_sums(sized, ["__none", "__source"], ["__key"], ["size"])
    budget = F.when(F.col("target") > 0, F.greatest(F.round("target").cast("long"), F.lit(1))).otherwise(0)
    budgets = budgets.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0))
    budgets = budgets.withColumn("rest", budget - F.col("passes") * F.col("source_size"))
    last = summed.join(budgets, ["__none", "__source"]).filter("size_before < rest and rest <= size_before + size")
    last = last.groupBy("__none", "__source").agg(F.max("__key").alias("last"))
    plan = cut_lineage(budgets.join(last, ["__none", "__source"], "left"))
    # Equal rows share a key and are taken or left together.
    upto = _with_plan(sized, plan.select("__none", "__source", "last")).filter("__key <= last").groupBy("__none", "__source")
    upto = upto.agg(F.sum(F.expr("if(__key < last, size, 0)")).alias("before"), F.sum(F.expr("if(__key = last, size, 0)")).alias("at_last"))
    extra = F.expr("2 * rest >= 2 * before + at_last or (passes = 0 and before = 0)")
    return sized, plan.join(upto, ["__none", "__source"], "left").withColumn("extra", extra).drop("before", "at_last")


#: Whether the last pass, which may end early, takes a document.
_ONCE_MORE = "coalesce(__key < last or (__key = last and extra), false)"


def mix_sizes(docs: DataFrame, weights: list[float], share: float = 1.0, most: float = 2.0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """What a mix takes of every document: id, ``size`` in words, ``source_size``, ``target``
    (words wanted of its source) and ``taken`` (words taken, repeats counted).

    The document at which a source's budget ends is taken whole or left, whichever comes
    nearer to the target, but no source with words to take is left without any. Null texts
    have no words. Documents without a source are a source
    of their own. Rows equal in id and text share one place in the order. The result depends
    only on the rows and ``seed``.
    """
    sized, plan = _planned(docs, id_col, text_col, source_col, weights, share, most, seed)
    taken = (F.col("passes") * F.col("size") + F.when(F.expr(_ONCE_MORE), F.col("size")).otherwise(0)).cast("long")
    return _with_plan(sized, plan).select(F.col("id").alias(id_col), "size", "source_size", "target", taken.alias("taken"))


def mix_documents(docs: DataFrame, weights: list[float], share: float = 1.0, most: float = 2.0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as :func:`mix_sizes` takes it."""
    _, plan = _planned(docs, id_col, text_col, source_col, weights, share, most, seed)
    keyed = _with_plan(docs.withColumns(_keyed(docs, text_col, id_col, source_col, seed)), plan.select("__none", "__source", "passes", "last", "extra"))
    copies = F.col("passes").cast("int") + F.expr(_ONCE_MORE).cast("int")
    return keyed.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), copies))).select(*docs.columns)
