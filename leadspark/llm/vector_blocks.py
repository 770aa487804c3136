"""Vectors packed into blocks of bounded size, for searches of many queries at once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts a group of equal vectors is split into before its smallest ids are taken.
SALTS = 32


def finite_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows whose vector has components, all finite."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.select(F.col(id_col).alias("id"), vector.alias("vector")).filter(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)


def nearest_copies(vectors: DataFrame, k: int) -> DataFrame:
    """``vectors`` without rows that can't be among any query's best ``k``: of equal vectors,
    those with the smallest ids win every tie, and a query may itself be one of them."""
    rank = F.row_number().over(Window.partitionBy("vector", F.pmod(F.xxhash64("id"), F.lit(SALTS))).orderBy("id"))
    return vectors.withColumn("rank", rank).filter(F.col("rank") <= k + 1).drop("rank")


def packed(vectors: DataFrame, rows: int, finish: Callable[[np.ndarray, np.ndarray], dict[str, bytes]], columns: list[str], by: tuple[str, ...] = ("vector",)) -> tuple[DataFrame, int]:
    """Blocks of about ``rows`` vectors of one length, and their number.

    ``finish`` gets a block's sorted ids and its matrix and returns the binary ``columns``
    to store beside ``dim``. Rows equal in the columns ``by`` share a block; if these may be
    many, ``by`` must tell them apart.
    """
    blocks = max(1, -(-vectors.count() // rows))

    def pack(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        order = np.argsort(ids, kind="stable")
        matrix = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table.column("vector").chunks]).reshape(len(ids), -1)
        stored = finish(ids[order], matrix[order])
        return pa.table({"block": table.column("block")[:1], "dim": pa.array([matrix.shape[1]], pa.int32()), **{c: pa.array([stored[c]], pa.binary()) for c in columns}})

    dealt = vectors.select(F.col("id").cast("long").alias("id"), "vector", F.size("vector").alias("dim"), F.pmod(F.xxhash64(*by), F.lit(blocks)).cast("int").alias("block"))
    schema = ", ".join(["block int", "dim int", *(f"{c} binary" for c in columns)])
    return dealt.groupBy("dim", "block").applyInArrow(pack, schema), blocks


def search_blocks(index: DataFrame, queries: DataFrame, counts: tuple[int, int], k: int, search: Callable[[dict, dict], tuple[np.ndarray, np.ndarray, np.ndarray]], score_type: str) -> DataFrame:
    """The best ``k`` rows of every query over all index blocks: ``query_id``, ``rank``,
    ``vec_id`` and ``score``, highest first, ties to the smaller ``vec_id``.

    Every query block meets every index block of its vector length; ``counts`` has the
    numbers of index and query blocks. A task holds one pair of blocks at a time.
    ``search`` gets both blocks and returns query ids, row ids and scores.
    """

    def run(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = search(rows.to_pylist()[0], asked.to_pylist()[0]) if len(rows) and len(asked) else [[]] * 3
        kinds = [pa.int64(), pa.int64(), pa.int64() if score_type == "long" else pa.float64()]
        return pa.table([pa.array(c, t) for c, t in zip(found, kinds)], ["query_id", "vec_id", "score"])

    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    pair = ["dim", "index_block", "query_block"]
    spread = index.withColumnRenamed("block", "index_block").withColumn("query_block", every(counts[1]))
    asked = queries.withColumnRenamed("block", "query_block").withColumn("index_block", every(counts[0]))
    found = spread.groupBy(*pair).cogroup(asked.groupBy(*pair)).applyInArrow(run, f"query_id long, vec_id long, score {score_type}")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_rows(query_ids: np.ndarray, at: np.ndarray, row_ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of candidate rows (query ``at``, id, score), the best ``k`` per query without itself."""
    other = row_ids != query_ids[at]
    at, row_ids, scores = at[other], row_ids[other], scores[other]
    order = np.lexsort((row_ids, -scores, at))
    at, row_ids, scores = at[order], row_ids[order], scores[order]
    first = np.searchsorted(at, at)
    keep = np.arange(len(at)) - first < k
    return query_ids[at[keep]], row_ids[keep], scores[keep]
