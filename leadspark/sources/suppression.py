"""The suppression list: registrable domains of archived lead rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.domains import SuffixIndex, with_value_domain
from ..functions.urls import strip_ws


def read_suppression(archived_leads: DataFrame, suffixes: SuffixIndex) -> DataFrame:
    """Distinct registrable domains (``domain``) of archived rows.

    Each row gives its Domain field when that is non-blank, else its Website field;
    the value is trimmed and loses one leading apostrophe. Files with neither column,
    empty values and values without a registrable domain give nothing.
    """
    d = strip_ws(F.coalesce(F.col("domain_value"), F.lit("")))
    w = strip_ws(F.coalesce(F.col("website_value"), F.lit("")))
    value = F.when(d != "", d).otherwise(w)
    value = F.regexp_replace(value, r"^'", "")
    rows = archived_leads.select(value.alias("value")).filter(F.col("value") != "").distinct()
    rows = with_value_domain(rows, "value", "domain", suffixes)
    return rows.filter(F.col("domain") != "").select(F.lower("domain").alias("domain")).distinct()
