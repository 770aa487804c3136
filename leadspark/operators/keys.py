"""Organization keys, deduplication, suppression and resume filters.

An organization's key is its stored domain when that is non-blank, else the
registrable domain of its website; ``''`` means the row has no key. Keys are the
entity identity of the whole system: duplicates collapse on them, suppression and
the ledger match on them.

Scale notes. One shared host can hold a large share of all rows under a single key,
so nothing here sorts or windows a whole key group in one task:

* the winner of a group is found with an aggregate (``min`` of a ranking struct),
  which Spark computes partially in every map task before the shuffle, so a hot key
  reaches the reducer as one row per map task;
* winners are joined back on ``seq``, a unique column, so that join is balanced;
* anti-joins against suppression lists and ledgers run on the key with adaptive
  execution, which broadcasts a small side at run time and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import urls
from ..functions.domains import SuffixIndex, with_value_domain
from ..functions.urls import strip_ws


def with_org_key(df: DataFrame, suffixes: SuffixIndex, domain: str = "domain", website: str = "website", out: str = "org_key") -> DataFrame:
    """Add ``out``: the trimmed stored domain if non-empty, else the registrable domain
    of the website (``''`` when neither gives one). The canonical website (``__canon``)
    and its registrable domain (``__wdom``) are kept, so later steps (suppression,
    identity matching, site roots) reuse them; a frame that has them is returned as is."""
    if all(c in df.columns for c in (out, "__canon", "__wdom")):
        return df
    stored = strip_ws(F.coalesce(F.col(domain), F.lit("")))
    df = with_value_domain(df, website, "__wdom", suffixes, canonical_out="__canon")
    return df.withColumn(out, F.when(stored != "", stored).otherwise(F.col("__wdom")))


def _rank_inputs(df: DataFrame, suffixes: SuffixIndex) -> DataFrame:
    """Add ``org_key`` and the ranking columns of deduplication: ``__valid`` (the website
    canonicalizes and has a registrable domain) and ``__rich`` (non-blank name and
    location fields)."""
    if all(c in df.columns for c in KEY_COLUMNS):
        return df
    df = with_org_key(df, suffixes)
    valid = (F.col("__canon") != "") & (F.col("__wdom") != "")
    rich = sum((strip_ws(F.coalesce(F.col(c), F.lit(""))) != "").cast("int") for c in ("agency", "country"))
    return df.withColumns({"__valid": valid.cast("int"), "__rich": rich})


# Columns added by ``rank_inputs``.
KEY_COLUMNS = ["org_key", "__canon", "__wdom", "__valid", "__rich"]


def _rank_struct(order: str) -> Column:
    # Smallest struct wins: valid website first, then richer rows, then earliest order.
    return F.struct((-F.col("__valid")).alias("a"), (-F.col("__rich")).alias("b"), F.col(order).alias("c"))


def rank_inputs(df: DataFrame, suffixes: SuffixIndex) -> DataFrame:
    """``df`` with ``org_key``, ``__canon`` and the ranking columns of deduplication."""
    return _rank_inputs(df, suffixes)


def dedupe_ranked(ranked: DataFrame, order: str) -> DataFrame:
    """dedupe_orgs over rows that already carry the ranking columns; ``order`` may be a
    struct column. The key is written back to ``domain``."""
    keyed = ranked.filter(F.col("org_key") != "")
    best = keyed.groupBy("org_key").agg(F.min(_rank_struct(order)).alias("__best"))
    winners = best.select(F.col("__best.c").alias(order), F.lit(True).alias("__win"))
    kept = ranked.join(winners, order, "left").filter(F.col("__win") | (F.col("org_key") == ""))
    return kept.withColumn("domain", F.col("org_key")).drop("__win")


def winner_orders(ranked: DataFrame, order: str = "seq") -> DataFrame:
    """One row per non-empty key: the ``order`` value of its winning row."""
    keyed = ranked.filter(F.col("org_key") != "")
    best = keyed.groupBy("org_key").agg(F.min(_rank_struct(order)).alias("__best"))
    return best.select(F.col("__best.c").alias(order))


def dedupe_orgs(orgs: DataFrame, suffixes: SuffixIndex, order: str = "seq") -> DataFrame:
    """One canonical row per key; rows without a key all survive. The key is written
    back to ``domain``; other columns are unchanged."""
    cols = orgs.columns
    ranked = _rank_inputs(orgs, suffixes)
    winners = winner_orders(ranked, order).withColumn("__win", F.lit(True))
    kept = ranked.join(winners, order, "left").filter(F.col("__win") | (F.col("org_key") == ""))
    return kept.withColumn("domain", F.col("org_key")).select(*cols)


def mark_duplicates(orgs: DataFrame, suffixes: SuffixIndex, order: str = "seq") -> DataFrame:
    """Every row, key written back to ``domain``. Losers of a key group become
    ``Duplicate`` with the duplicate note; a winner (or keyless row) marked
    ``Duplicate`` becomes ``New`` with no note."""
    cols = orgs.columns
    ranked = _rank_inputs(orgs, suffixes)
    winners = winner_orders(ranked, order).withColumn("__win", F.lit(True))
    joined = ranked.join(winners, order, "left")
    loser = (F.col("org_key") != "") & F.col("__win").isNull()
    status = (
        F.when(loser, F.lit(schemas.DUPLICATE))
        .when(F.col("status") == schemas.DUPLICATE, F.lit(schemas.NEW))
        .otherwise(F.col("status"))
    )
    notes = (
        F.when(loser, F.lit(schemas.DUPLICATE_NOTE))
        .when(F.col("status") == schemas.DUPLICATE, F.lit(""))
        .otherwise(F.col("notes"))
    )
    out = joined.withColumn("domain", F.col("org_key")).withColumn("notes", notes).withColumn("status", status)
    return out.select(*cols)


def suppress(orgs: DataFrame, suppression: DataFrame, suffixes: SuffixIndex) -> DataFrame:
    """Drop rows whose trimmed stored domain or whose website's registrable domain is
    on the suppression list (one ``domain`` column). Other rows are unchanged."""
    cols = orgs.columns
    df = orgs if "__wdom" in orgs.columns else with_value_domain(orgs, "website", "__wdom", suffixes)
    # Rows without a domain get keys of their own, which no domain equals, so that they
    # don't all meet in one task.
    own = F.concat(F.lit(" "), F.xxhash64(*cols).cast("string"))
    s = suppression.select(F.col("domain").alias("__sup")).distinct()
    for domain in (strip_ws(F.coalesce(F.col("domain"), F.lit(""))), F.coalesce(F.col("__wdom"), F.lit(""))):
        df = df.withColumn("__key", F.when(domain == "", own).otherwise(domain))
        df = df.join(s, F.col("__key") == F.col("__sup"), "left_anti")
    return df.select(*cols)


def suppression_audit(orgs: DataFrame, suppression: DataFrame, suffixes: SuffixIndex) -> DataFrame:
    """Per suppressed domain, how many organization rows it removes (by stored domain
    or website domain; a row matching two domains counts for each)."""
    df = with_value_domain(orgs, "website", "__wdom", suffixes)
    df = df.withColumn("__sdom", strip_ws(F.coalesce(F.col("domain"), F.lit(""))))
    hits = df.select("seq", F.explode(F.array_distinct(F.array("__sdom", "__wdom"))).alias("domain")).filter(F.col("domain") != "")
    s = suppression.select("domain").distinct()
    counts = hits.join(s, "domain").groupBy("domain").agg(F.count("*").alias("n_rows"))
    return s.join(counts, "domain", "left").select("domain", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


def identity_columns(df: DataFrame) -> DataFrame:
    """Add ``__ident``: (name, canonical website, source URL, profile URL), the
    identity of a row that has no key."""
    if "__canon" in df.columns:
        df = df.withColumn("__ident_site", F.col("__canon"))
    else:
        df = urls.canonicalize(df, "website", "__ident_site")
    ident = F.struct(
        F.coalesce(F.col("agency"), F.lit("")).alias("agency"),
        F.col("__ident_site").alias("website"),
        F.coalesce(F.col("source_url"), F.lit("")).alias("source_url"),
        F.coalesce(F.col("profile_url"), F.lit("")).alias("profile_url"),
    )
    return df.withColumn("__ident", F.to_json(ident)).drop("__ident_site")


def anti_by_key(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``left`` not matched by ``right``: on ``org_key`` when it is non-empty,
    else on the row identity. Both sides carry ``org_key``; identities are added."""
    cols = left.columns
    l_keyed = left.filter(F.col("org_key") != "")
    l_free = identity_columns(left.filter(F.col("org_key") == ""))
    r_keys = right.filter(F.col("org_key") != "").select("org_key").distinct()
    r_idents = identity_columns(right.filter(F.col("org_key") == "")).select("__ident").distinct()
    kept_keyed = l_keyed.join(r_keys, "org_key", "left_anti")
    kept_free = l_free.join(r_idents, "__ident", "left_anti").select(*cols)
    return kept_keyed.select(*cols).unionByName(kept_free)


def final_ledger(ledger: DataFrame, suffixes: SuffixIndex) -> DataFrame:
    """Ledger rows with a final outcome, with their ``org_key``."""
    return with_org_key(ledger.filter(F.col("status").isin(*schemas.FINAL_STATUSES)), suffixes)


def pending_orgs(orgs: DataFrame, ledger: DataFrame, suffixes: SuffixIndex) -> DataFrame:
    """Organizations (already without ``Duplicate`` rows) that have no final ledger
    outcome yet, with their ``org_key``. Keyed rows match the ledger on the key, keyless
    rows on their identity."""
    keyed = with_org_key(orgs, suffixes)
    return anti_by_key(keyed, final_ledger(ledger, suffixes))


def domain_groups(orgs: DataFrame, suffixes: SuffixIndex) -> DataFrame:
    """Size of every key group: rows and distinct non-empty canonical websites.
    Keyless rows form one group with key ``''``."""
    df = with_org_key(orgs, suffixes)
    site = F.when(F.col("__canon") != "", F.col("__canon"))
    return df.groupBy("org_key").agg(F.count("*").alias("n_rows"), F.count_distinct(site).alias("n_websites"))
