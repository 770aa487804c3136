"""CSV export of organization tables and versioned Parquet tables.

Exported CSV files keep the ten-column header of the lead files users exchange, with
every text field guarded against spreadsheet formula injection. Working tables are
Parquet, written as numbered versions so a job never overwrites the table it reads
and a reader always sees the newest complete version.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators.ordering import global_rank

# First characters that make a spreadsheet read a cell as a formula.
FORMULA_STARTS = ["=", "+", "-", "@", "\t", "\r"]

# Options that make Spark's CSV writer and reader round-trip text exactly: RFC 4180
# quoting with doubled quotes, empty strings unquoted, no trimming, LF line ends.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def guard(c):
    """Prefix an apostrophe when a value starts like a formula; null becomes ``''``."""
    v = F.coalesce(c, F.lit(""))
    return F.when(F.substring(v, 1, 1).isin(*FORMULA_STARTS), F.concat(F.lit("'"), v)).otherwise(v)


def guard_formulas(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Guard every organization text column except ``status``."""
    columns = columns or [c for c in schemas.ORG_TEXT_COLUMNS if c != "status"]
    return df.select(*[guard(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])


def export_rows(df: DataFrame, order: str) -> DataFrame:
    """The data rows of an export: ``row_no`` (1-based by ``order``) and the ten CSV
    columns, guarded (status unguarded)."""
    ranked = global_rank(df, [F.col(order)], "row_no", start=1)
    cols = [
        (F.coalesce(F.col(src), F.lit("")) if src == "status" else guard(F.col(src))).alias(dst)
        for src, dst in zip(schemas.ORG_TEXT_COLUMNS, schemas.CSV_HEADER)
    ]
    return ranked.select("row_no", *cols)


def write_csv(rows: DataFrame, path: str, single_file: bool = True) -> int:
    """Write export rows (from ``export_rows``) as UTF-8 CSV under ``path`` with the
    fixed header and no order column; return the number of data rows.

    The sort is distributed (range partitions). A single file, as spreadsheet users
    expect, is then written by one task that streams the sorted partitions in order;
    with ``single_file=False`` every range is written by its own task as an ordered
    part file with the header, so a very large table has no single writer.
    """
    ordered = rows.orderBy("row_no").select(*schemas.CSV_HEADER)
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
    return rows.count()


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported CSV back with all columns as strings, empty fields as ``''``.

    Raises ``ValueError`` when the header is not exactly the ten expected columns.
    """
    from pyspark.sql.types import StringType, StructField, StructType

    schema = StructType([StructField(c, StringType()) for c in schemas.CSV_HEADER])
    header = spark.read.text(path).limit(1).first()
    found = [h.strip().lstrip("﻿") for h in (header[0] if header else "").split(",")]
    if found != schemas.CSV_HEADER:
        raise ValueError(f"unexpected CSV header: {found}")
    df = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in schemas.CSV_HEADER])


_VERSION = re.compile(r"^version=(\d+)\.([0-9a-f]+)$")


class VersionedTable:
    """A Parquet table kept as numbered versions under one folder.

    ``write`` adds version n+1 (or the version given, such as a stream batch id) and
    never touches earlier versions or other attempts: every write goes to a folder of
    its own, ``version=<n>.<attempt>``. ``read`` returns the newest version with a
    finished attempt (Spark writes ``_SUCCESS`` last); an attempt cut short by a failure
    is ignored. Writing a version that already has a finished attempt is a no-op, so a
    replayed stream batch changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(conf), path, jvm

    def _finished(self) -> dict[int, str]:
        """Version number to the folder of its first finished attempt."""
        fs, path, jvm = self._fs()
        if not fs.exists(path):
            return {}
        found: dict[int, str] = {}
        for status in sorted(fs.listStatus(path), key=lambda st: st.getPath().getName()):
            m = _VERSION.match(status.getPath().getName())
            if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.setdefault(int(m.group(1)), f"{self.root}/{status.getPath().getName()}")
        return found

    def versions(self) -> list[int]:
        return sorted(self._finished())

    def write(self, df: DataFrame, version: int | None = None) -> int:
        done = self.versions()
        if version is None:
            version = (done[-1] + 1) if done else 1
        elif version in done:
            return version
        df.write.mode("errorifexists").parquet(f"{self.root}/version={version:08d}.{uuid.uuid4().hex}")
        return version

    def read(self, version: int | None = None) -> DataFrame | None:
        done = self._finished()
        if not done:
            return None
        return self.spark.read.parquet(done[version if version is not None else max(done)])

    def latest_before(self, version: int) -> int | None:
        """The newest complete version below ``version``, if any."""
        older = [v for v in self.versions() if v < version]
        return older[-1] if older else None

    def read_all(self, upto: int | None = None, after: int | None = None) -> DataFrame | None:
        """Every complete version together, or those up to a number and after another."""
        done = self._finished()
        paths = [done[v] for v in sorted(done) if (upto is None or v <= upto) and (after is None or v > after)]
        return self.spark.read.parquet(*paths) if paths else None
