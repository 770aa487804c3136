"""Directory seed URLs from the lines of seed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.urls import strip_ws
from ..operators.ordering import global_rank


def read_seeds(seed_lines: DataFrame) -> DataFrame:
    """Ordered distinct seeds: ``seed_pos`` (0-based, dense) and ``url``.

    Lines are trimmed; empty lines and ``#`` comments are dropped. A repeated line
    keeps the position of its first occurrence by (file, line number).
    """
    lines = seed_lines.select("file_name", "line_no", strip_ws(F.col("line")).alias("url"))
    lines = lines.filter((F.col("url") != "") & ~F.col("url").startswith("#"))
    first = lines.groupBy("url").agg(F.min(F.struct("file_name", "line_no")).alias("first"))
    ranked = global_rank(first, [F.col("first.file_name"), F.col("first.line_no"), F.col("url")], "seed_pos", start=0)
    return ranked.select("seed_pos", "url")
