"""Registrable domains from a table of public-suffix rules.

The registrable domain of a host is its public suffix plus one more label. Rules come
as a table ``(suffix, kind)`` with kinds ``exact`` (``co.uk``), ``wildcard``
(``*.ck``: any one label before ``ck``) and ``exception`` (``www.ck``: registrable
itself although a wildcard covers it). Private hosting suffixes are not rules, so every
``*.github.io`` site has the registrable domain ``github.io``.

The rules are turned once into a lookup table keyed by label suffix. A host is matched
by walking its labels from the right, as a suffix trie would: for each depth ``n`` the
host's last ``n`` labels are looked up with a broadcast hash join, so the lookup never
shuffles the data it annotates. The lookup table has one row per rule label suffix and
its size is checked before it is broadcast; a list that grew past the bound would be
joined with a shuffle instead.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import urls
from .urls import pin

# Largest lookup table that is broadcast; the full public suffix list gives ~15k rows.
BROADCAST_LIMIT_ROWS = 2_000_000

_IPV4 = r"^(?:(?:25[0-5]|2[0-4][0-9]|[01]?[0-9][0-9]?)\.){3}(?:25[0-5]|2[0-4][0-9]|[01]?[0-9][0-9]?)$"
_counter = itertools.count()


class SuffixIndex:
    """Lookup table of label suffixes with trie flags, and the walk depth it needs.

    Columns: ``key`` (a label suffix such as ``co.uk``), ``path`` (some rule ends in
    it), ``end`` (an exact rule), ``wild`` (``*.key`` is a rule) and ``exc`` (``key``
    is an exception rule).
    """

    def __init__(self, rules: DataFrame):
        r = rules.select(F.lower(F.trim("suffix")).alias("suffix"), F.lower(F.trim("kind")).alias("kind"))
        r = r.withColumn(
            "body",
            F.when(F.col("kind") == "wildcard", F.regexp_replace("suffix", r"^\*\.", ""))
            .when(F.col("kind") == "exception", F.regexp_replace("suffix", r"^!", ""))
            .otherwise(F.col("suffix")),
        ).withColumn("labels", F.split("body", r"\."))
        n = F.size("labels")
        # Every proper right suffix of a rule lies on the trie path; so does a whole
        # exact rule and the base of a wildcard.
        proper = F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))), lambda k: F.array_join(F.slice("labels", -k, k), "."))
        proper = F.when(n > 1, proper).otherwise(F.array().cast("array<string>"))
        entries = F.concat(
            F.transform(proper, lambda k: F.struct(k.alias("key"), F.lit(True).alias("path"), F.lit(False).alias("end"), F.lit(False).alias("wild"), F.lit(False).alias("exc"))),
            F.array(
                F.struct(
                    F.col("body").alias("key"),
                    (F.col("kind") != "exception").alias("path"),
                    (F.col("kind") == "exact").alias("end"),
                    (F.col("kind") == "wildcard").alias("wild"),
                    (F.col("kind") == "exception").alias("exc"),
                )
            ),
        )
        table = (
            r.select(F.explode(entries).alias("e"))
            .select("e.*")
            .groupBy("key")
            .agg(F.bool_or("path").alias("path"), F.bool_or("end").alias("end"), F.bool_or("wild").alias("wild"), F.bool_or("exc").alias("exc"))
        )
        stats = table.agg(F.count("*").alias("n"), F.max(F.size(F.split("key", r"\."))).alias("depth")).first()
        self.rows = int(stats["n"] or 0)
        # One level deeper than the longest rule, where a wildcard or exception decides.
        self.depth = int(stats["depth"] or 0) + 1
        self.table = table.cache()
        self.broadcast = self.rows <= BROADCAST_LIMIT_ROWS

    def lookup(self, alias: str) -> DataFrame:
        t = self.table.select(
            F.col("key").alias(f"{alias}_key"),
            F.col("path").alias(f"{alias}_p"),
            F.col("end").alias(f"{alias}_e"),
            F.col("wild").alias(f"{alias}_w"),
            F.col("exc").alias(f"{alias}_x"),
        )
        return F.broadcast(t) if self.broadcast else t


def clean_host(host: Column) -> Column:
    """Reduce a host-like text to the labels a suffix list is matched against: drops a
    ``//`` prefix, anything from ``/``, ``?`` or ``#``, user info, a port and trailing
    dots; ideographic full stops count as dots; lowercased."""
    h = F.translate(host, "。．｡", "...")
    h = F.regexp_replace(h, r"^//", "")
    h = F.regexp_extract(h, r"^([^/?#]*)", 1)
    h = F.substring_index(h, "@", -1)
    h = F.when(h.startswith("["), F.regexp_extract(h, r"^\[([^\]]*)", 1)).otherwise(F.substring_index(h, ":", 1))
    h = F.regexp_replace(F.trim(h), r"\.+$", "")
    return F.lower(h)


def with_registrable_domain(df: DataFrame, host: str, out: str, index: SuffixIndex) -> DataFrame:
    """Add ``out``, the registrable domain of host column ``host`` (``''`` for IP
    addresses, bare suffixes and endings not in the rules)."""
    tag = f"__d{next(_counter)}"
    h = f"{tag}_h"
    depth = index.depth
    df = df.withColumn(h, clean_host(F.coalesce(F.col(host), F.lit(""))))
    labels = F.split(F.col(h), r"\.", -1)
    n = F.when(F.col(h) == "", F.lit(0)).otherwise(F.size(labels))
    cols = {f"{tag}_lab": labels, f"{tag}_n": n}
    for k in range(1, depth + 1):
        cols[f"{tag}_k{k}"] = F.when(n >= k, F.array_join(F.slice(labels, -k, k), "."))
    df = pin(df.withColumns(cols), [h, *cols])
    labels, n = F.col(f"{tag}_lab"), F.col(f"{tag}_n")
    for k in range(1, depth + 1):
        look = index.lookup(f"{tag}_{k}")
        df = df.join(look, F.col(f"{tag}_k{k}") == F.col(f"{tag}_{k}_key"), "left")

    def flag(kind: str, k: int) -> Column:
        if k < 1 or k > depth:
            return F.lit(False)
        return F.coalesce(F.col(f"{tag}_{k}_{kind}"), F.lit(False))

    # m: how far the host's labels follow the trie from the right.
    m = F.lit(depth)
    for k in range(depth, 0, -1):
        m = F.when(~flag("p", k), F.lit(k - 1)).otherwise(m)
    m = F.least(m, n)
    df = df.withColumn(f"{tag}_m", m)
    mc = F.col(f"{tag}_m")
    last_end = F.lit(0)
    for k in range(1, depth + 1):
        last_end = F.when((mc >= k) & flag("e", k), F.lit(k)).otherwise(last_end)
    suffix_len = last_end
    for k in range(depth, 0, -1):
        wild_here = (mc == k) & (n > k) & flag("w", k)
        suffix_len = F.when(wild_here, F.when(flag("x", k + 1), F.lit(k)).otherwise(F.lit(k + 1))).otherwise(suffix_len)
    df = df.withColumn(f"{tag}_L", suffix_len)
    L = F.col(f"{tag}_L")
    label_before = F.when((L > 0) & (n > L), F.element_at(labels, F.greatest(n - L, F.lit(1))))
    domain = F.when(
        (F.col(h) != "") & ~F.col(h).rlike(_IPV4) & label_before.isNotNull() & (label_before != ""),
        F.array_join(F.slice(labels, F.least(-L - 1, F.lit(-1)), L + 1), "."),
    ).otherwise(F.lit(""))
    df = df.withColumn(out, domain)
    return df.drop(*[c for c in df.columns if c.startswith(tag)])


def with_value_domain(df: DataFrame, value: str, out: str, index: SuffixIndex, canonical_out: str | None = None) -> DataFrame:
    """Add ``out``, the registrable domain of a URL or host value.

    The host is that of the value's canonical URL or, when the value does not
    canonicalize, the lowercased text before its first colon; one leading ``www.`` is
    dropped. Nulls give ``''``. With ``canonical_out`` the canonical URL is kept too,
    so callers that need both canonicalize once.
    """
    tag = f"__v{next(_counter)}"
    canon = canonical_out or f"{tag}_c"
    df = urls.canonicalize(df, value, canon, host_out=f"{tag}_h")
    raw = F.lower(F.trim(F.substring_index(F.coalesce(F.col(value), F.lit("")), ":", 1)))
    host = F.when(F.col(canon) != "", F.col(f"{tag}_h")).otherwise(raw)
    host = F.when(host.startswith("www."), F.substring(host, 5, 1 << 30)).otherwise(host)
    df = df.withColumn(f"{tag}_host", host)
    df = with_registrable_domain(df, f"{tag}_host", out, index)
    return df.drop(*[c for c in (f"{tag}_c", f"{tag}_h", f"{tag}_host") if c != canonical_out])


def with_url_domain(df: DataFrame, canonical: str, out: str, index: SuffixIndex) -> DataFrame:
    """Add ``out``, the registrable domain of an already canonical URL column."""
    tag = f"__w{next(_counter)}"
    df = df.withColumn(tag, urls.canonical_host(F.col(canonical)))
    df = with_registrable_domain(df, tag, out, index)
    return df.drop(tag)
