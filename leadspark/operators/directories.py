"""Directory walks: numbered pages, page chains, outbound links and first sightings.

A seed is the first page of a directory listing. Its chain is read page by page until
a page limit, a cycle, a missing or failed page or an access challenge, and (for card
directories) ends with an empty or repeated page. All seeds advance together: each step is one
join of the frontier (one row per live seed) with a per-page table computed once from
the captures, and each step is materialized. A walk needs at most ``max_pages`` steps,
whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import urls
from ..functions.domains import SuffixIndex, with_url_domain
from ..session import cut_lineage
from . import keys, pages, sites
from .ledger import valid_leads
from .ordering import first_rows

DEFAULT_MAX_PAGES = 10
DEFAULT_LIMIT = 500
MAX_OUTBOUND_REDIRECTS = 20


def numbered_pages(seeds: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """``seed_pos``, ``page_no`` 1..max_pages and the seed URL numbered with it."""
    df = seeds.select("seed_pos", "url", F.explode(F.sequence(F.lit(1), F.lit(max_pages))).alias("page_no"))
    return df.select("seed_pos", F.col("page_no").cast("int").alias("page_no"), urls.numbered_url(F.col("url"), F.col("page_no").cast("string")).alias("url"))


def seed_modes(seeds: DataFrame) -> DataFrame:
    """Seeds with ``start`` (canonical URL) and ``mode``: ``card`` on the card directory,
    else ``link``."""
    df = urls.canonicalize(seeds, "url", "start")
    mode = F.when(urls.canonical_host(F.col("start")) == pages.CARD_DIRECTORY_HOST, F.lit("card")).otherwise(F.lit("link"))
    return df.withColumn("mode", mode)


def card_signatures(cards: DataFrame) -> DataFrame:
    """``page_url`` and ``signature``: a hash of the page's ordered (name, profile,
    website) list; null when the page has no card."""
    sig = cards.groupBy("page_url").agg(F.sort_array(F.collect_list(F.struct("pos", "name", "profile_url", "website"))).alias("c"))
    body = F.transform("c", lambda x: F.array(x["name"], x["profile_url"], x["website"]))
    return sig.select("page_url", F.sha2(F.to_json(body), 256).alias("signature"))


def page_table(chosen: DataFrame, mode: str | None = None, parsed: DataFrame | None = None) -> DataFrame:
    """One row per captured directory page: ``page_url``, ``capture_id``, ``ok`` (fetched
    without error and with status below 400), ``blocked`` (an access challenge in card
    mode), ``signature``, ``card_next`` (pagination next link, canonical, or
    ``''``) and ``link_next`` (successor in link mode). With ``mode`` only pages of that
    kind of directory are parsed; ``parsed`` has them, or without ``mode`` those of the card
    directory, if that was done before."""
    status = F.col("http_status")
    ok = F.col("error").isNull() & status.isNotNull() & (status < 400)
    parts = []
    if mode in (None, "card"):
        # Parsed once: the cards and the next links are read from the same pages.
        card = parsed if parsed is not None else cut_lineage(pages.parsed_card_pages(chosen))
        card = card.withColumn("__href", pages.next_link("page", pagination_only=True))
        card = urls.canonicalize(card, "__href", "card_next", base="canonical_url")
        # Without a link the reference is empty and would name the page itself.
        has_next = urls.strip_ws(F.coalesce("__href", F.lit(""))) != ""
        card = card.withColumn("card_next", F.when(has_next, F.col("card_next")).otherwise(""))
        sigs = card_signatures(pages.cards_of(card))
        card_rows = card.select(
            F.col("canonical_url").alias("page_url"), "capture_id", ok.alias("ok"), (F.col("label") == "challenge").alias("blocked"), "card_next"
        ).join(sigs, "page_url", "left")
        parts.append(card_rows.withColumn("link_next", F.lit(None).cast("string")))
    if mode in (None, "link"):
        link = pages.with_next_url(parsed if mode and parsed is not None else pages.parsed_link_pages(chosen))
        link_rows = link.select(F.col("canonical_url").alias("page_url"), "capture_id", ok.alias("ok"), F.col("next_url").alias("link_next"))
        # Link-directory pages whose body is missing still end or continue a chain.
        bare = chosen.filter(urls.canonical_host(F.col("canonical_url")).isin(*pages.LINK_DIRECTORY_HOSTS) & F.col("html").isNull())
        bare_rows = bare.select(F.col("canonical_url").alias("page_url"), "capture_id", ok.alias("ok"), F.lit(None).cast("string").alias("link_next"))
        rows = link_rows.unionByName(bare_rows)
        parts.append(rows.select("*", F.lit(False).alias("blocked"), F.lit(None).cast("string").alias("signature"), F.lit("").alias("card_next")))
    cols = ["page_url", "capture_id", "ok", "blocked", "signature", "card_next", "link_next"]
    out = parts[0].select(*cols)
    for part in parts[1:]:
        out = out.unionByName(part.select(*cols))
    return out


def numbered_fallbacks(seeds: DataFrame, max_pages: int) -> DataFrame:
    """``seed_pos`` and ``fallbacks``: the canonical numbered URL of every page number
    2..max_pages of each seed (index 0 is page 2), computed once for the whole walk."""
    pages = numbered_pages(seeds.select("seed_pos", "url"), max_pages).filter(F.col("page_no") > 1)
    pages = urls.canonicalize(pages, "url", "canonical")
    grouped = pages.groupBy("seed_pos").agg(F.sort_array(F.collect_list(F.struct("page_no", "canonical"))).alias("__p"))
    return grouped.select("seed_pos", F.transform("__p", lambda x: x["canonical"]).alias("fallbacks"))


def directory_chains(seeds: DataFrame, chosen: DataFrame, max_pages: int = DEFAULT_MAX_PAGES, mode: str | None = None, parsed: DataFrame | None = None, missing: bool = False) -> DataFrame:
    """Pages read for every seed: ``seed_pos``, ``page_no`` (1-based), ``page_url``,
    ``capture_id`` and ``mode``. With ``mode`` only seeds of that mode walk; ``parsed`` has
    the parsed pages of that kind of directory, or without ``mode`` those of the card directory,
    if there are any. With ``missing`` a chain
    that ends for want of a capture has that page as well, with a null ``capture_id``.

    Each step joins the frontier (one row per live seed) with the page table; the
    per-seed fallback URLs are computed before the walk, so a step is one join, a few
    column expressions and one write.
    """
    table = cut_lineage(page_table(chosen, mode, parsed))
    seeds_m = seed_modes(seeds)
    if mode:
        seeds_m = seeds_m.filter(F.col("mode") == mode)
    state = seeds_m.join(numbered_fallbacks(seeds_m, max_pages), "seed_pos", "left").select(
        "seed_pos", "mode", F.col("start").alias("cur"), F.coalesce("fallbacks", F.array().cast("array<string>")).alias("fallbacks"),
        F.array().cast("array<string>").alias("seen"), F.array().cast("array<string>").alias("sigs"),
    )
    state = cut_lineage(state)
    out = None
    for page_no in range(1, max_pages + 1):
        step = state.join(table, F.col("cur") == F.col("page_url"), "left")
        card = F.col("mode") == "card"
        sig = F.coalesce(F.col("signature"), F.lit(""))
        stop = (
            (F.col("cur") == "")
            | F.array_contains("seen", F.col("cur"))
            | F.col("capture_id").isNull()
            | ~F.coalesce(F.col("ok"), F.lit(False))
            | (card & F.col("blocked"))
        )
        # A page without cards, or with those of an earlier page, is read but has no successor.
        last = card & ((sig == "") | F.array_contains("sigs", sig))
        fallback = F.coalesce(F.try_element_at(F.col("fallbacks"), F.lit(page_no)), F.lit(""))
        next_url = F.when(card, F.when(F.col("card_next") != "", F.col("card_next")).otherwise(fallback)).otherwise(F.coalesce(F.col("link_next"), F.lit("")))
        step = cut_lineage(step.select(
            "seed_pos", "mode", "cur", "capture_id", "fallbacks", stop.alias("__stop"), last.alias("__last"),
            ((F.col("cur") == "") | F.array_contains("seen", F.col("cur"))).alias("__again"), next_url.alias("__next"),
            F.concat("seen", F.array(F.col("cur"))).alias("__seen"), F.concat("sigs", F.array(sig)).alias("__sigs"),
        ))
        read = step.filter(~F.col("__stop"))
        absent = (F.col("capture_id").isNull() & ~F.col("__again")) if missing else F.lit(False)
        emitted = step.filter(~F.col("__stop") | absent).select("seed_pos", F.lit(page_no).alias("page_no"), F.col("cur").alias("page_url"), "capture_id", "mode")
        out = emitted if out is None else out.unionByName(emitted)
        going = read.filter(~F.col("__last"))
        if page_no == max_pages or going.isEmpty():
            break
        state = going.select(
            "seed_pos", "mode", F.col("__next").alias("cur"), "fallbacks", F.col("__seen").alias("seen"), F.col("__sigs").alias("sigs")
        )
    return out


def cut_repeated_pages(seeds: DataFrame, chosen: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Numbered pages of each card-directory seed, up to (not including) its first page
    that is missing, has no card or repeats an earlier page's cards."""
    card_seeds = seed_modes(seeds).filter(F.col("mode") == "card")
    # The unnumbered seed is page 1; numbered URLs continue from page 2.
    first = card_seeds.select("seed_pos", F.lit(1).alias("page_no"), F.col("start").alias("page_url"))
    numbered = numbered_pages(card_seeds.select("seed_pos", "url"), max_pages).filter(F.col("page_no") > 1)
    numbered = urls.canonicalize(numbered, "url", "page_url").select("seed_pos", "page_no", "page_url")
    numbered = first.unionByName(numbered)
    cards = pages.cards_of(pages.parsed_card_pages(chosen))
    sigs = card_signatures(cards)
    captured = chosen.select(F.col("canonical_url").alias("page_url"), F.lit(True).alias("__cap"))
    df = numbered.join(captured, "page_url", "left").join(sigs, "page_url", "left")
    w_sig = Window.partitionBy("seed_pos", "signature").orderBy("page_no")
    df = df.withColumn("__repeat", F.when(F.col("signature").isNotNull(), F.row_number().over(w_sig) > 1).otherwise(F.lit(False)))
    bad = F.col("__cap").isNull() | F.col("signature").isNull() | F.col("__repeat")
    w = Window.partitionBy("seed_pos").orderBy("page_no").rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("__ended", F.max(bad.cast("int")).over(w))
    return df.filter(F.col("__ended") == 0).select("seed_pos", "page_no", "page_url")


def resolve_outbound(found: DataFrame, graph: DataFrame, website: str = "website") -> DataFrame:
    """Add ``final_url``: the canonical URL reached by following redirect captures from
    the link (at most 20 hops). When a fetch on the way failed, the canonical link
    instead, or ``''`` for a link on the directory's own host. A link without captures
    keeps its canonical form; an empty link gives ``''``."""
    df = urls.canonicalize(found, website, "__link")
    # Each distinct link is walked once, however many cards carry it.
    req = df.filter(F.col("__link") != "").select(F.col("__link").alias("__start")).distinct().withColumn("start", F.col("__start"))
    walked = sites.walk_redirects(req, ["__start"], graph, sites.redirect_chains(graph, MAX_OUTBOUND_REDIRECTS))
    df = df.join(walked.select(F.col("__start").alias("__link"), "final_url", "error_on_way"), "__link", "left")
    page_host = urls.canonical_host(F.col("page_url"))
    link_host = F.lower(F.regexp_extract(F.col(website), r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^/?#:]*)", 1))
    on_directory = link_host.endswith(page_host)
    final = (
        F.when(F.col("__link") == "", F.lit(""))
        .when(F.coalesce(F.col("error_on_way"), F.lit(False)), F.when(on_directory, F.lit("")).otherwise(F.col("__link")))
        .otherwise(F.coalesce(F.col("final_url"), F.col("__link")))
    )
    return df.withColumn("final_url", final).drop("__link", "error_on_way")


def first_sightings(found: DataFrame) -> DataFrame:
    """One row per domain: the sighting with the smallest (seed_pos, page_no, pos)."""
    other = [c for c in found.columns if c not in ("domain", "seed_pos", "page_no", "pos")]
    best = found.groupBy("domain").agg(F.min(F.struct("seed_pos", "page_no", "pos", *other)).alias("b"))
    return best.select("domain", "b.*")


def quota(found: DataFrame, limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """The first ``limit`` rows by (seed_pos, page_no, pos); all rows when ``limit`` is
    None."""
    if limit is None:
        return found
    return first_rows(found, ["seed_pos", "page_no", "pos"], int(limit))


def chain_external_sites(chains: DataFrame, parsed: DataFrame, suffixes: SuffixIndex) -> DataFrame:
    """Outside links of the chains' pages, with ``seed_pos`` and ``page_no``. ``parsed`` has
    the link-directory pages as parsed with locations."""
    link_pages = chains.select("seed_pos", "page_no", "page_url", "capture_id")
    needed = parsed.join(link_pages.select("capture_id").distinct(), "capture_id", "left_semi")
    return link_pages.join(pages.external_links(needed, suffixes), "page_url").drop("capture_id")


def chain_cards(chains: DataFrame, parsed: DataFrame) -> DataFrame:
    """Cards of the chains' pages, with ``seed_pos`` and ``page_no``. ``parsed`` has the
    parsed pages of the card directory."""
    card_pages = chains.select("seed_pos", "page_no", "page_url", "capture_id")
    needed = parsed.join(card_pages.select("capture_id").distinct(), "capture_id", "left_semi")
    return card_pages.join(pages.cards_of(needed.filter(F.col("label") == "listings")), "page_url").drop("capture_id")


def page_yield(chains: DataFrame, found: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per chain page: ``found`` rows on it and ``accepted`` rows first seen on it."""
    f = found.groupBy("seed_pos", "page_no").agg(F.count("*").alias("found"))
    a = accepted.groupBy("seed_pos", "page_no").agg(F.count("*").alias("accepted"))
    out = chains.select("seed_pos", "page_no").join(f, ["seed_pos", "page_no"], "left").join(a, ["seed_pos", "page_no"], "left")
    return out.select("seed_pos", "page_no", F.coalesce("found", F.lit(0)).cast("long").alias("found"), F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"))


def card_domains(cards: DataFrame, graph: DataFrame, suffixes: SuffixIndex) -> DataFrame:
    """Cards with ``website`` replaced by its resolved destination and ``domain`` its
    registrable domain."""
    resolved = resolve_outbound(cards, graph)
    resolved = resolved.withColumn("website", F.col("final_url")).drop("final_url")
    return with_url_domain(resolved, "website", "domain", suffixes)


def directory_funnel(orgs: DataFrame, ledger: DataFrame, suppression: DataFrame, suffixes: SuffixIndex) -> DataFrame:
    """What became of the organizations that each directory listing showed.

    One row per listing (the canonical ``source_url`` without its query) and one per host with
    listing ``*``: ``sightings`` (rows), distinct ``organizations`` by key, and how many of
    these no other listing or host shows (``only_here``), are ``suppressed`` by a row of this
    group, have a final outcome in the ledger (``finalized``) or are valid ``leads``.
    Sources that aren't URLs have host and listing ``''``.

    Rows are counted by listing and key before anything else, so a key that many rows share
    costs one row per listing.
    """
    keyed = cut_lineage(keys.with_org_key(orgs.select("seq", "domain", "website", "source_url"), suffixes))
    kept = keys.suppress(keyed, suppression, suffixes).select("seq", F.lit(0).alias("suppressed"))
    rows = urls.canonicalize(keyed, "source_url", "__source").join(kept, "seq", "left")
    listing = F.substring_index("__source", "?", 1)
    shown = rows.groupBy(urls.canonical_host(F.col("__source")).alias("host"), listing.alias("listing"), F.col("org_key").alias("key"))
    shown = cut_lineage(shown.agg(F.count("*").alias("n"), F.max(F.coalesce("suppressed", F.lit(1))).alias("suppressed")))

    final = keys.final_ledger(ledger, suffixes).select(F.col("org_key").alias("key")).distinct().withColumn("final", F.lit(1))
    leads = valid_leads(ledger, suffixes, homepages=False).select(F.col("domain").alias("key")).distinct().withColumn("lead", F.lit(1))
    spread = shown.filter("key <> ''").groupBy("key").agg(F.count_distinct("listing").alias("listings"), F.count_distinct("host").alias("hosts"))
    outcomes = cut_lineage(spread.join(final, "key", "left").join(leads, "key", "left"))

    def funnel(groups: DataFrame, places: str) -> DataFrame:
        count = lambda condition: F.count_if(condition).cast("long")
        there = F.col("listings").isNotNull()
        return groups.join(outcomes, "key", "left").groupBy("host", "listing").agg(
            F.sum("n").alias("sightings"), count(there).alias("organizations"), count(F.col(places) == 1).alias("only_here"),
            count(there & (F.col("suppressed") == 1)).alias("suppressed"), count(F.col("final") == 1).alias("finalized"), count(F.col("lead") == 1).alias("leads"),
        )

    by_host = shown.groupBy("host", F.lit("*").alias("listing"), "key").agg(F.sum("n").alias("n"), F.max("suppressed").alias("suppressed"))
    return funnel(shown, "listings").unionByName(funnel(by_host, "hosts"))
