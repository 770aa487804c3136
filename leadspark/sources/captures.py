"""The capture log: one chosen fetch outcome per canonical URL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import urls

CAPTURE_FIELDS = ["capture_id", "url", "http_status", "location", "html", "error", "rendered_html", "render_error"]

# Fields of a capture other than its page bodies.
INDEX_FIELDS = ["capture_id", "url", "http_status", "location", "error", "render_error"]
BODY_FIELDS = ["html", "rendered_html"]


def capture_keys(captures: DataFrame) -> DataFrame:
    """The log without page bodies: ``canonical_url``, the other fields, ``captured_at`` and
    ``priority`` of each row, repeated rows kept.

    Priority: 2 for a 2xx row, 1 for a redirect whose location resolves to another
    canonical URL, 0 otherwise.
    """
    narrow = captures.select(*INDEX_FIELDS, "captured_at")
    narrow = urls.canonicalize(narrow, "url", "canonical_url")
    narrow = urls.canonicalize(narrow, "location", "target", base="url")
    status = F.col("http_status")
    ok = status.between(200, 299)
    redirect = status.between(300, 399) & F.col("location").isNotNull() & (F.col("target") != "") & (F.col("target") != F.col("canonical_url"))
    priority = F.when(ok, 2).when(redirect, 1).otherwise(0)
    return narrow.filter(F.col("canonical_url") != "").select(
        "canonical_url", *INDEX_FIELDS, "captured_at", F.coalesce(priority, F.lit(0)).alias("priority")
    )


def distinct_captures(captures: DataFrame) -> DataFrame:
    """The log with exact repeated rows counted once (copies share ``capture_id``)."""
    return captures.dropDuplicates(["capture_id"])


def best_captures(rows: DataFrame, *by: str) -> DataFrame:
    """One row per canonical URL, or per URL and columns ``by``: the capture that counts.

    A 2xx row is chosen first, else a redirect elsewhere, else any row; the highest id wins
    within the class. The best of several results is that of all their rows.

    A partial aggregate per URL runs before the shuffle, so a URL captured very often
    costs one row per task.
    """
    best = rows.groupBy("canonical_url", *by).agg(F.max(F.struct("priority", *INDEX_FIELDS)).alias("best"))
    return best.select("canonical_url", *by, *[f"best.{c}" for c in INDEX_FIELDS], "best.priority")


def chosen_index(captures: DataFrame) -> DataFrame:
    """One row per canonical URL: the chosen capture without its page bodies. This is
    what redirect walks and page choices need, at a small fraction of the log's size."""
    return best_captures(capture_keys(captures))


def with_bodies(index: DataFrame, captures: DataFrame) -> DataFrame:
    """Index rows (from ``chosen_index``, possibly filtered) with the bodies of their
    captures attached. The URL belongs to the join key, so a filter on it, such as that
    on a directory's host, reaches the scan of the bodies before they are shuffled."""
    keys = ["capture_id", "url"]
    bodies = captures.select(*keys, *BODY_FIELDS).join(index.select(*keys), keys, "left_semi").dropDuplicates(keys)
    return index.join(bodies, keys).select("canonical_url", *CAPTURE_FIELDS)


def read_captures(captures: DataFrame) -> DataFrame:
    """One row per canonical URL: the chosen capture's fields, unchanged."""
    return with_bodies(chosen_index(captures), captures)


def recapture_census(captures: DataFrame) -> DataFrame:
    """Per canonical URL: rows, distinct captures, first and last capture time, the
    chosen capture and the number of 2xx rows."""
    keys = capture_keys(captures)
    agg = keys.groupBy("canonical_url").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("capture_id").alias("n_captures"),
        F.min("captured_at").alias("first_at"),
        F.max("captured_at").alias("last_at"),
        F.max(F.struct("priority", "capture_id"))["capture_id"].alias("chosen_id"),
        F.count_if(F.col("http_status").between(200, 299)).alias("n_ok"),
    )
    return agg.select("canonical_url", "n_rows", "n_captures", "first_at", "last_at", "chosen_id", "n_ok")

