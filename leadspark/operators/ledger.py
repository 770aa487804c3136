"""The lead ledger: valid-lead selection, upserts, appends, targets and validation.

The ledger holds one outcome per organization key and doubles as the resume state.
Every operation here is a set operation on keys plus one ordering step; positions are
assigned with the distributed dense rank of ``operators.ordering`` so no step funnels
the table through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import emails, urls
from ..functions.domains import SuffixIndex, with_value_domain
from ..functions.urls import strip_ws
from . import keys
from .ordering import first_rows, global_rank


def valid_leads(ledger: DataFrame, suffixes: SuffixIndex, limit: int | None = None, homepages: bool = True) -> DataFrame:
    """Deduplicated ledger rows with status ``Email_Found`` and a non-blank address,
    in ``ledger_pos`` order, the first ``limit`` of them; with ``homepages`` the website
    is cut to scheme, host and port."""
    deduped = keys.dedupe_orgs(ledger, suffixes, order="ledger_pos")
    found = deduped.filter((F.col("status") == schemas.EMAIL_FOUND) & (strip_ws(F.col("email")) != ""))
    if limit is not None:
        found = first_rows(found, ["ledger_pos"], int(limit))
    if homepages:
        found = urls.canonicalize(found, "website", "__canon")
        found = found.withColumn("website", urls.homepage(F.col("__canon"))).drop("__canon")
    return found.select("ledger_pos", *schemas.ORG_TEXT_COLUMNS)


def count_valid(ledger: DataFrame, suffixes: SuffixIndex, order: str = "ledger_pos") -> int:
    deduped = keys.dedupe_orgs(ledger, suffixes, order=order)
    return deduped.filter((F.col("status") == schemas.EMAIL_FOUND) & (strip_ws(F.col("email")) != "")).count()


def until_target(outcomes: DataFrame, valid_before: int, target: int) -> DataFrame:
    """The shortest prefix, in ``seq`` order, of organizations whose ``Email_Found``
    outcomes bring ``valid_before`` up to ``target``; all of them if it is never reached
    and none if it already is.

    Only the ``Email_Found`` rows are ranked; the cut-off is the ``seq`` of the one that
    reaches the target, and the prefix is a filter on it.
    """
    need = int(target) - int(valid_before)
    if need <= 0:
        return outcomes.limit(0).select("seq", "status")
    found = outcomes.filter(F.col("status") == schemas.EMAIL_FOUND).select("seq")
    # Only the cut-off reaches the driver.
    stats = first_rows(found, ["seq"], need).agg(F.count("*").alias("n"), F.max("seq").alias("cut")).first()
    kept = outcomes if stats["n"] < need else outcomes.filter(F.col("seq") <= F.lit(stats["cut"]))
    return kept.select("seq", "status")


def upsert_ledger(ledger: DataFrame, outcomes: DataFrame, suffixes: SuffixIndex) -> DataFrame:
    """New outcomes (``seq`` plus the ten text columns) replace ledger rows
    (``ledger_pos`` plus the text columns) of the same non-empty key; keyless rows are
    replaced when their identity matches. The union is deduplicated by key; retained
    ledger rows come first by ``ledger_pos``, then new rows by ``seq``; ``pos`` is the
    1-based position.

    Keys, canonical websites and ranking columns are computed once per side and reused
    by the replacement, the deduplication and the ordering.
    """
    carried = lambda rows: [c for c in keys.KEY_COLUMNS if c in rows.columns]
    old = keys.rank_inputs(ledger.select(F.lit(0).alias("__part"), F.col("ledger_pos").alias("__ord"), *schemas.ORG_TEXT_COLUMNS, *carried(ledger)), suffixes)
    new = keys.rank_inputs(outcomes.select(F.lit(1).alias("__part"), F.col("seq").alias("__ord"), *schemas.ORG_TEXT_COLUMNS, *carried(outcomes)), suffixes)
    kept = keys.anti_by_key(old, new)
    union = kept.unionByName(new.select(*kept.columns)).withColumn("__order", F.struct("__part", "__ord"))
    deduped = keys.dedupe_ranked(union, "__order")
    ranked = global_rank(deduped, [F.col("__part"), F.col("__ord")], "pos", start=1)
    return ranked.select("pos", *schemas.ORG_TEXT_COLUMNS)


def append_discoveries(orgs: DataFrame, found: DataFrame, suffixes: SuffixIndex) -> DataFrame:
    """Raw rows plus newly found rows, re-marked for duplicates over the whole table.

    ``found`` has ``new_seq``, ``name``, ``website``, ``domain``, ``country``,
    ``page_url`` and optionally ``profile_url``; new rows are ``New`` with empty
    address fields.
    """
    profile = F.col("profile_url") if "profile_url" in found.columns else F.lit("")
    new = found.select(
        F.col("new_seq").alias("seq"),
        F.coalesce(F.col("name"), F.lit("")).alias("agency"),
        F.coalesce(F.col("website"), F.lit("")).alias("website"),
        F.coalesce(F.col("domain"), F.lit("")).alias("domain"),
        F.coalesce(F.col("country"), F.lit("")).alias("country"),
        F.lit("").alias("email"),
        F.lit("").alias("email_source_page"),
        F.coalesce(F.col("page_url"), F.lit("")).alias("source_url"),
        F.coalesce(profile, F.lit("")).alias("profile_url"),
        F.lit(schemas.NEW).alias("status"),
        F.lit("").alias("notes"),
    )
    union = orgs.select(*schemas.ORG_COLUMNS).unionByName(new)
    return keys.mark_duplicates(union, suffixes)


def sequence_after(found: DataFrame, orgs: DataFrame, order: list[str]) -> DataFrame:
    """Add ``new_seq``: the largest existing ``seq`` plus the row's 1-based dense rank in
    ``order``."""
    top = orgs.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
    ranked = global_rank(found, [F.col(c) for c in order], "__rank", start=1)
    return ranked.withColumn("new_seq", (F.lit(top) + F.col("__rank")).cast("long")).drop("__rank")


def status_counts(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("status").agg(F.count("*").alias("n"))


def validate_orgs(ledger: DataFrame, suffixes: SuffixIndex, order: str = "ledger_pos") -> DataFrame:
    """One row per broken rule: ``row_number`` (2 for the first row), ``rule_no`` and
    ``message``. Rule 0 is an invalid status, 1 an empty name, 2 a website that does
    not canonicalize, 3 a domain that differs from its own registrable domain, 4 an
    address that fails the address filter. Rules 2-4 skip empty values."""
    df = global_rank(ledger, [F.col(order)], "__row", start=2)
    df = urls.canonicalize(df, "website", "__canon")
    domain = strip_ws(F.coalesce(F.col("domain"), F.lit("")))
    website = strip_ws(F.coalesce(F.col("website"), F.lit("")))
    email = strip_ws(F.coalesce(F.col("email"), F.lit("")))
    df = df.withColumn("__d", domain)
    df = with_value_domain(df, "__d", "__reg", suffixes)
    checks = F.array(
        F.when(~F.coalesce(F.col("status").isin(*schemas.STATUSES), F.lit(False)), F.struct(F.lit(0).alias("rule_no"), F.lit("invalid Status").alias("message"))),
        F.when(strip_ws(F.coalesce(F.col("agency"), F.lit(""))) == "", F.struct(F.lit(1).alias("rule_no"), F.lit("Agency is empty").alias("message"))),
        F.when((website != "") & (F.col("__canon") == ""), F.struct(F.lit(2).alias("rule_no"), F.lit("malformed Website").alias("message"))),
        F.when((F.col("__d") != "") & (F.col("__d") != F.col("__reg")), F.struct(F.lit(3).alias("rule_no"), F.lit("invalid or non-registrable Domain").alias("message"))),
        F.when((email != "") & ~emails.is_valid(F.lower(email)), F.struct(F.lit(4).alias("rule_no"), F.lit("malformed or filtered Email").alias("message"))),
    )
    out = df.select(F.col("__row").alias("row_number"), F.explode(F.array_compact(checks)).alias("v"))
    return out.select("row_number", F.col("v.rule_no").cast("int").alias("rule_no"), "v.message")
