"""The raw organization table in its strict schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.urls import strip_ws


def read_orgs(org_records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw organization rows into valid rows and a quarantine.

    A row is valid when its status, exactly as stored, is one of the seven statuses.
    Valid rows keep ``seq`` and ``status`` as stored; every other text column is
    null-to-empty and trimmed of surrounding white space. The quarantine holds
    ``seq``, the stored ``status`` and the ``reason``.
    """
    valid = F.coalesce(F.col("status").isin(*schemas.STATUSES), F.lit(False))
    rows = org_records.filter(valid).select(
        "seq",
        *[
            (F.col(c) if c == "status" else strip_ws(F.coalesce(F.col(c), F.lit("")))).alias(c)
            for c in schemas.ORG_TEXT_COLUMNS
        ],
    )
    quarantine = org_records.filter(~valid).select(
        "seq",
        "status",
        F.when(F.col("status").isNull(), F.lit("missing status"))
        .otherwise(F.concat(F.lit("invalid status: "), F.to_json(F.array(F.col("status")))))
        .alias("reason"),
    )
    return rows, quarantine


def ledger_rows(lead_ledger: DataFrame) -> DataFrame:
    """Ledger rows with ``ledger_pos`` as their order column, text as stored."""
    return lead_ledger.select("ledger_pos", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in schemas.ORG_TEXT_COLUMNS])
