"""Where and when the addresses of leads were published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.domains import SuffixIndex, with_url_domain
from ..functions.urls import strip_ws


def lead_evidence(leads: DataFrame, facts: DataFrame, captures: DataFrame, suffixes: SuffixIndex) -> DataFrame:
    """One row per lead: ``ledger_pos``, its ``email``, on how many ``pages`` (URLs) and
    ``own_pages`` (those of the lead's domain) some capture shows it, when the first and the
    last of these captures were made, and whether it is ``still_published``: whether the newest
    capture of some URL shows it, leaving out failed fetches and server errors.

    ``leads`` has ``ledger_pos``, ``domain`` and ``email``, ``facts`` the addresses of every
    capture and ``captures`` the log without bodies, with canonical URLs. Sightings are counted
    by address and URL, then by address and domain, before leads ask for them, so an address
    that very many pages or leads carry never gathers in one task.
    """
    answered = F.when(F.col("http_status") < 500, F.struct("captured_at", "capture_id"))
    newest = captures.groupBy("canonical_url").agg(F.max(answered)["capture_id"].alias("newest"))
    shown = facts.select("capture_id", F.explode(F.array_distinct(F.transform("addresses", lambda a: a["email"]))).alias("email"))
    wanted = leads.select("ledger_pos", "domain", F.lower(strip_ws(F.col("email"))).alias("email"))
    shown = shown.join(wanted.select("email").distinct(), "email", "left_semi")
    # Copies of a capture have one id, so that they change no count below.
    seen = shown.join(captures.select("capture_id", "canonical_url", "captured_at").distinct(), "capture_id")
    seen = seen.join(newest, "canonical_url").withColumn("current", F.col("capture_id").eqNullSafe(F.col("newest")))
    by_url = seen.groupBy("email", "canonical_url").agg(F.min("captured_at").alias("first"), F.max("captured_at").alias("last"), F.bool_or("current").alias("current"))
    by_url = with_url_domain(by_url, "canonical_url", "domain", suffixes)
    own = by_url.groupBy("email", "domain").agg(F.count("*").alias("own"), F.min("first").alias("first"), F.max("last").alias("last"), F.bool_or("current").alias("current"))
    everywhere = own.groupBy("email").agg(F.sum("own").alias("pages"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"), F.bool_or("current").alias("current"))
    found = wanted.join(everywhere, "email", "left").join(own.select("email", "domain", "own"), ["email", "domain"], "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    return found.select(
        "ledger_pos", "email", count("pages").alias("pages"), count("own").alias("own_pages"), "first_seen", "last_seen",
        F.coalesce("current", F.lit(False)).alias("still_published"),
    )
