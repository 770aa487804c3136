"""Inputs in the file formats lead lists are exchanged in: seed text files, the
ten-column organization CSV and folders of archived lead CSVs.

Each reader returns a DataFrame shaped like the corresponding Parquet table
(``seed_lines``, ``org_records``, ``archived_leads``), so every job runs the same on
either kind of input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .. import schemas
from ..operators.ordering import global_rank
from . import files

# Header names of the two columns an archive file may give a domain in.
ARCHIVE_DOMAIN = "domain"
ARCHIVE_WEBSITE = "website"
ARCHIVE_STATUS = "status"


def read_seed_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines of seed text files: ``line_id``, ``file_name``, ``line_no`` (1-based) and
    ``line``. Each file is read whole, so line numbers are exact."""
    raw = spark.read.text(paths, wholetext=True).select(F.input_file_name().alias("file_name"), "value")
    lines = raw.select("file_name", F.posexplode(F.split("value", r"\r?\n")).alias("pos", "line"))
    lines = lines.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
    return global_rank(lines, [F.col("file_name"), F.col("line_no")], "line_id", start=0).select("line_id", "file_name", "line_no", "line")


def read_org_csv(spark: SparkSession, path: str) -> DataFrame:
    """The organization CSV (exact ten-column header) as ``org_records`` rows, with
    ``seq`` the 0-based row order across the files under ``path``.

    Quoted fields may hold newlines, so each file is one task; rows keep their order
    within a file and files are ordered by name.
    """
    df = files.read_csv(spark, path).withColumn("__file", F.input_file_name()).withColumn("__row", F.monotonically_increasing_id())
    ranked = global_rank(df, [F.col("__file"), F.col("__row")], "seq", start=0)
    return ranked.select("seq", *[F.col(h).alias(c) for h, c in zip(schemas.CSV_HEADER, schemas.ORG_TEXT_COLUMNS)])


def _header_names(header: str) -> list[str]:
    text = header.lstrip("﻿")
    sep = ";" if text.count(";") > text.count(",") else ","
    return [h.strip().strip('"').strip().lower() for h in text.split(sep)]


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the ``*.csv`` files directly in ``folder`` as ``archived_leads`` rows:
    ``row_id``, ``file_name``, ``header``, ``domain_value``, ``website_value``,
    ``status_value``.

    Files are grouped by header line; each group is read with one CSV scan whose
    columns are found by name, trimmed and in any case. A file with neither a Domain
    nor a Website column contributes nothing. A missing folder gives no rows.
    """
    schema = "row_id long, file_name string, header string, domain_value string, website_value string, status_value string"
    try:
        lines = spark.read.text(f"{folder.rstrip('/')}/*.csv").select(F.input_file_name().alias("file_name"), "value", F.monotonically_increasing_id().alias("__n"))
        # Only one row per file (its first line) reaches the driver.
        headers = lines.groupBy("file_name").agg(F.min_by("value", "__n").alias("header")).collect()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
    groups: dict[str, list[str]] = {}
    for row in headers:
        groups.setdefault(row["header"], []).append(row["file_name"])
    parts = []
    for header, paths in groups.items():
        names = _header_names(header)
        if ARCHIVE_DOMAIN not in names and ARCHIVE_WEBSITE not in names:
            continue
        sep = ";" if header.count(";") > header.count(",") else ","
        cols = [f"c{i}" for i in range(len(names))]
        read = spark.read.options(header="true", sep=sep, multiLine="true", escape='"').schema(StructType([StructField(c, StringType()) for c in cols])).csv(paths)

        def pick(name: str):
            return F.col(cols[names.index(name)]) if name in names else F.lit(None).cast("string")

        parts.append(
            read.select(
                F.input_file_name().alias("file_name"),
                F.lit(header).alias("header"),
                F.coalesce(pick(ARCHIVE_DOMAIN), F.lit("") if ARCHIVE_DOMAIN in names else F.lit(None).cast("string")).alias("domain_value"),
                F.coalesce(pick(ARCHIVE_WEBSITE), F.lit("") if ARCHIVE_WEBSITE in names else F.lit(None).cast("string")).alias("website_value"),
                pick(ARCHIVE_STATUS).alias("status_value"),
            )
        )
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    rows = rows.withColumn("__row", F.monotonically_increasing_id())
    return global_rank(rows, [F.col("file_name"), F.col("__row")], "row_id", start=0).select("row_id", "file_name", "header", "domain_value", "website_value", "status_value")
