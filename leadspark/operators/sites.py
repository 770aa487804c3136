"""Site visits over captured pages: probes, redirects, page budgets and outcomes.

A live crawler visits a site page by page. Here every organization's visit is
computed at once from the capture log:

* ``probe_pages`` lists the conventional pages of every site (a generator);
* ``walk_redirects`` looks up where the redirects of every requested URL end;
* ``select_site_pages`` takes each site's first distinct on-site pages with a
  per-organization window over at most ten rows;
* candidates, best addresses and outcomes are aggregates keyed by ``seq``.

HTML is parsed once per distinct captured page, after the pages are narrowed down to
the ones some visit reaches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import emails, urls
from ..functions.domains import SuffixIndex, with_url_domain
from ..session import cut_lineage
from . import pages
from .keys import with_org_key
from .redirects import follow_all

# Conventional pages tried after a site's root, in order.
COMMON_PATHS = ["/contact", "/contact-us", "/about", "/about-us", "/impressum", "/legal", "/privacy", "/privacy-policy", "/team"]
MAX_SITE_REDIRECTS = 5
MAX_MOVES = 20
DEFAULT_MAX_PAGES = 5


def roots(pending: DataFrame, suffixes: SuffixIndex) -> DataFrame:
    """Pending organizations with ``root`` (canonical website, ``''`` if invalid) and
    ``root_domain`` (its registrable domain)."""
    if "__canon" in pending.columns:
        df = pending.withColumn("root", F.col("__canon")).drop("__canon")
    else:
        df = urls.canonicalize(pending, "website", "root")
    return with_url_domain(df, "root", "root_domain", suffixes)


def probe_pages(rooted: DataFrame) -> DataFrame:
    """``seq``, ``visit_no``, ``page_url``: the root, then the conventional paths at the
    root's origin. Repeats are listed."""
    valid = rooted.filter(F.col("root") != "")
    origin = urls.homepage(F.col("root"))
    probes = F.array(F.col("root"), *[F.concat(origin, F.lit(p)) for p in COMMON_PATHS])
    return valid.select("seq", F.posexplode(probes).alias("visit_no", "page_url")).withColumn("visit_no", F.col("visit_no").cast("int"))


def redirect_graph(chosen: DataFrame, suffixes: SuffixIndex) -> DataFrame:
    """One row per canonical URL of the chosen captures: ``canonical_url``,
    ``capture_id``, ``next_url`` (the canonical location of a redirect, else null),
    ``next_domain`` and ``fetch_error`` (the fetch itself failed)."""
    g = chosen.select("canonical_url", "capture_id", "url", "http_status", "location", "error")
    g = urls.canonicalize(g, "location", "__target", base="url")
    is_redirect = F.col("http_status").between(300, 399) & F.col("location").isNotNull() & (F.col("location") != "")
    g = g.withColumn("next_url", F.when(is_redirect, F.col("__target")))
    g = with_url_domain(g.withColumn("__t", F.coalesce(F.col("next_url"), F.lit(""))), "__t", "next_domain", suffixes)
    return g.select("canonical_url", "capture_id", "next_url", "next_domain", F.col("error").isNotNull().alias("fetch_error"))


def redirect_chains(graph: DataFrame, max_hops: int, same_site: bool = False) -> DataFrame:
    """Where each redirecting URL of the graph leads; see ``redirects.follow_all``."""
    # A redirect to the URL itself ends where it is.
    redirects = graph.filter(F.col("next_url").isNotNull() & (F.col("next_url") != F.col("canonical_url")))
    if not same_site:
        redirects = redirects.filter("next_url <> ''")
    domain = F.expr("nullif(next_domain, '')").alias("domain")
    return follow_all(redirects.select(F.col("canonical_url").alias("at"), F.col("next_url").alias("to"), domain, F.col("fetch_error").alias("error")), max_hops, same_site)


def walk_redirects(requests: DataFrame, keys: list[str], graph: DataFrame, chains: DataFrame, site_domain: str | None = None) -> DataFrame:
    """Follow redirects from ``start`` for every request.

    Output: ``keys``, ``final_url`` (last URL reached), ``capture_id`` (its capture, null
    when missing), ``refused`` (a hop left ``site_domain``; then ``capture_id`` is null)
    and ``error_on_way`` (some fetch on the way, the last included, failed).

    ``chains`` are those of :func:`redirect_chains`, only a small part of all captured URLs.
    With ``site_domain``, a column with the registrable domain of ``start``, they must be of
    the same site. The capture and fetch outcome of the URL where a request stops come from
    the whole graph.
    """
    there = F.col("at").isNotNull()
    leaves = there & ~F.col(site_domain).eqNullSafe(F.col("domain")) if site_domain else F.lit(False)
    on = there & ~leaves
    ends = requests.join(chains.withColumnRenamed("refused", "__refused"), F.col("start") == F.col("at"), "left").select(
        *keys,
        F.when(on, F.col("to")).otherwise(F.col("start")).alias("final_url"),
        (leaves | (on & F.col("__refused"))).alias("refused"),
        (on & F.col("error")).alias("__error"),
    )
    last = graph.select(F.col("canonical_url").alias("final_url"), "capture_id", "fetch_error")
    return ends.join(last, "final_url", "left").select(
        *keys,
        "final_url",
        F.when(~F.col("refused"), F.col("capture_id")).alias("capture_id"),
        "refused",
        (F.col("__error") | F.coalesce("fetch_error", F.lit(False))).alias("error_on_way"),
    )


def moved_sites(orgs: DataFrame, known: DataFrame, index: DataFrame, suffixes: SuffixIndex) -> DataFrame:
    """Websites of ``orgs`` that redirect to another registrable domain.

    One row per canonical ``website``: ``final_url`` and ``final_domain`` where its redirects
    end, their number ``hops``, the ``final_status`` of the capture there (null without one),
    whether ``final_domain`` is the key of a row of ``known``, and ``n_orgs``, the rows of
    ``orgs`` with this website. Websites whose redirects run in a circle or take more than 20
    hops are left out. ``index`` has the chosen capture of every canonical URL.
    """
    websites = urls.canonicalize(orgs.select("website"), "website", "site").filter("site <> ''")
    websites = cut_lineage(websites.groupBy("site").agg(F.count("*").alias("n_orgs")))
    edges = urls.canonicalize(index.filter(F.col("http_status").between(300, 399)), "location", "next", base="url")
    edges = edges.filter("next <> '' and next <> canonical_url").select(F.col("canonical_url").alias("at"), F.col("next").alias("to"))
    edges = cut_lineage(edges.withColumns({"domain": F.lit(None).cast("string"), "error": F.lit(False)}))
    chains = follow_all(edges, MAX_MOVES).select("at", F.col("to").alias("final_url"), "hops")
    chains = chains.join(edges.select(F.col("at").alias("final_url")), "final_url", "left_anti")
    moved = cut_lineage(websites.join(chains, F.col("site") == F.col("at")).drop("at"))
    moved = with_url_domain(moved, "final_url", "final_domain", suffixes)
    moved = with_url_domain(moved, "site", "site_domain", suffixes)
    moved = moved.filter("final_domain <> '' and site_domain <> '' and final_domain <> site_domain")
    taken = with_org_key(known, suffixes).select(F.col("org_key").alias("final_domain")).distinct().withColumn("known", F.lit(True))
    status = index.select(F.col("canonical_url").alias("final_url"), F.col("http_status").alias("final_status"))
    moved = moved.join(taken, "final_domain", "left").join(status, "final_url", "left")
    return moved.select(F.col("site").alias("website"), "final_url", "final_domain", "hops", "final_status", F.coalesce("known", F.lit(False)).alias("known"), "n_orgs")


def site_chains(graph: DataFrame) -> DataFrame:
    """Where at most five redirects within a site lead."""
    return redirect_chains(graph, MAX_SITE_REDIRECTS, same_site=True)


def follow_site_redirects(probes: DataFrame, rooted: DataFrame, graph: DataFrame, chains: DataFrame) -> DataFrame:
    """For each requested page (``seq``, ``visit_no``, ``page_url``) the capture reached
    after at most five same-site redirects. ``chains`` are those of :func:`site_chains`."""
    req = probes.join(rooted.select("seq", "root_domain"), "seq").withColumnRenamed("page_url", "start")
    walked = walk_redirects(req, ["seq", "visit_no"], graph, chains, site_domain="root_domain")
    return walked.select("seq", "visit_no", "final_url", "capture_id", "refused")


def _first_slots(candidates: DataFrame, order: list[str], limit_col: str | int, offset_col: str | None = None) -> DataFrame:
    """Distinct URLs per organization in queue order, numbered from ``offset`` (a
    per-organization column: the slots already taken)."""
    group = ["seq", "page_url", *([offset_col] if offset_col else [])]
    first = candidates.groupBy(*group).agg(F.min(F.struct(*order)).alias("__o"))
    w = Window.partitionBy("seq").orderBy("__o")
    ranked = first.withColumn("__r", F.row_number().over(w) - 1)
    offset = F.col(offset_col) if offset_col else F.lit(0)
    limit = F.col(limit_col) if isinstance(limit_col, str) else F.lit(limit_col)
    ranked = ranked.filter(F.col("__r") < limit - offset)
    return ranked.select("seq", "page_url", (F.col("__r") + offset).cast("int").alias("visit_no"))


def select_site_pages(rooted: DataFrame, graph: DataFrame, chains: DataFrame, bodies: DataFrame, suffixes: SuffixIndex, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """The pages each organization visits: ``seq``, ``visit_no`` (0-based slot),
    ``page_url`` (requested URL), ``final_url``, ``capture_id`` and ``refused``.

    The queue is the probes, then contact links of visited pages, level by level.
    Empty, repeated and off-site URLs take no slot; every other URL takes one until
    ``max_pages``. With a registrable root, the probes hold at least nine distinct
    on-site URLs, so budgets up to nine are met by the probes alone and no page needs
    parsing here.
    """
    probes = probe_pages(rooted)
    probes = with_url_domain(probes, "page_url", "__pdom", suffixes)
    probes = probes.join(rooted.select("seq", "root_domain"), "seq")
    ok = (F.col("page_url") != "") & (F.col("__pdom") != "") & (F.col("__pdom") == F.col("root_domain"))
    taken = cut_lineage(_first_slots(probes.filter(ok), ["visit_no"], max_pages))
    walked = follow_site_redirects(taken, rooted, graph, chains)
    result = taken.join(walked, ["seq", "visit_no"])
    if max_pages <= len(COMMON_PATHS):
        return result.select("seq", "visit_no", "page_url", "final_url", "capture_id", "refused")
    level = result
    for _ in range(max_pages):
        counts = result.groupBy("seq").agg(F.count("*").alias("__n"))
        open_sites = counts.filter(F.col("__n") < max_pages)
        parents = level.join(open_sites.select("seq"), "seq", "left_semi")
        with_body = parents.join(bodies.select("capture_id", "body"), "capture_id").filter(F.col("body").isNotNull())
        parsed = pages.parse(with_body.join(rooted.select("seq", "root_domain"), "seq"), "body")
        links = pages.contact_links_of(parsed, "page", "page_url", "root_domain", suffixes, ["seq", "visit_no"])
        links = links.select("seq", F.col("visit_no").alias("__parent"), F.col("link").alias("page_url"), F.col("pos").alias("__lpos"))
        links = links.join(result.select("seq", "page_url"), ["seq", "page_url"], "left_anti")
        links = links.join(counts, "seq")
        new = _first_slots(links, ["__parent", "__lpos"], max_pages, offset_col="__n")
        new = cut_lineage(new)
        if new.isEmpty():
            break
        walked = follow_site_redirects(new, rooted, graph, chains)
        level = new.join(walked, ["seq", "visit_no"])
        result = result.unionByName(level)
    return result.select("seq", "visit_no", "page_url", "final_url", "capture_id", "refused")


def visited_bodies(selected: DataFrame, bodies: DataFrame) -> DataFrame:
    """Selected pages joined to the counters of their capture."""
    b = bodies.select("capture_id", "responded", "timeouts", "failures")
    # Pages without a capture stay out of the join: they would all meet in one task.
    captured = selected.filter(F.col("capture_id").isNotNull()).join(b, "capture_id", "left")
    return captured.unionByName(selected.filter(F.col("capture_id").isNull()), allowMissingColumns=True)


def page_addresses(bodies: DataFrame, allow_personal: bool = False) -> DataFrame:
    """Addresses on each page: ``capture_id``, ``method``, ``email`` and ``email_class``.
    ``bodies`` has either the pages' ``body`` or their ``addresses``, found before."""
    if "addresses" not in bodies.columns:
        parsed = pages.parse(bodies.filter(F.col("body").isNotNull()).select("capture_id", "body"), "body", decode=True)
        return pages.page_candidates(parsed, ["capture_id"], allow_personal)
    found = bodies.select("capture_id", F.inline("addresses"))
    return found if allow_personal else found.filter(F.col("email_class") != emails.PERSONAL)


def site_candidates(selected: DataFrame, found: DataFrame, keyed: DataFrame) -> DataFrame:
    """One row per organization and address: ``seq``, ``email``, ``email_class``,
    ``score`` (against the organization key), ``source_page`` and ``method`` of the last
    sighting (highest slot, then the later method on the page).

    ``found`` has the addresses of each page, from :func:`page_addresses`.
    """
    sightings = selected.select("seq", "visit_no", "page_url", "capture_id").join(found, "capture_id")
    rank = F.create_map(*[x for k, v in pages.METHOD_RANK.items() for x in (F.lit(k), F.lit(v))])
    sightings = sightings.withColumn("__rank", F.struct("visit_no", rank[F.col("method")].alias("m")))
    per = sightings.groupBy("seq", "email").agg(
        F.max_by(F.struct(F.col("page_url").alias("source_page"), "method"), "__rank").alias("last"),
        F.first("email_class").alias("email_class"),
    )
    per = per.join(keyed.select("seq", "org_key"), "seq")
    per = per.withColumn("score", emails.score(F.col("email"), F.col("org_key")))
    return per.select("seq", "email", "email_class", "score", "last.source_page", "last.method")


def best_email(candidates: DataFrame) -> DataFrame:
    """Highest score per organization, ties to the smallest address; with the number of
    distinct addresses."""
    agg = candidates.groupBy("seq").agg(
        F.min_by(F.struct("email", "score", "source_page", "email_class"), F.struct((-F.col("score")).alias("s"), F.col("email").alias("e"))).alias("b"),
        F.count_distinct("email").alias("n_candidates"),
    )
    return agg.select("seq", "b.email", "b.score", "b.source_page", "b.email_class", "n_candidates")


def address_inventory(candidates: DataFrame) -> DataFrame:
    """All candidates of each organization as one list, best first."""
    item = F.struct((-F.col("score")).alias("s"), "email", "email_class", "score", "source_page", "method")
    agg = candidates.groupBy("seq").agg(F.array_sort(F.collect_list(item)).alias("c"))
    return agg.select(
        "seq",
        F.transform("c", lambda x: F.struct(x["email"].alias("email"), x["email_class"].alias("email_class"), x["score"].alias("score"), x["source_page"].alias("source_page"), x["method"].alias("method"))).alias("candidates"),
    )


def crawl_coverage(selected: DataFrame, bodies: DataFrame, rooted: DataFrame) -> DataFrame:
    """Per organization with a canonical root: pages taken, captured, responded,
    timeouts, failures and refused."""
    v = visited_bodies(selected, bodies)
    agg = v.groupBy("seq").agg(
        F.count("*").alias("pages"),
        F.count("capture_id").alias("captured"),
        F.count_if(F.coalesce(F.col("responded"), F.lit(False))).alias("responded"),
        F.sum(F.coalesce(F.col("timeouts"), F.lit(0))).alias("timeouts"),
        F.sum(F.coalesce(F.col("failures"), F.lit(0))).alias("failures"),
        F.count_if(F.col("refused")).alias("refused"),
    )
    base = rooted.filter(F.col("root") != "").select("seq")
    out = base.join(agg, "seq", "left")
    return out.select("seq", *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in ("pages", "captured", "responded", "timeouts", "failures", "refused")])


def site_outcomes(rooted: DataFrame, coverage: DataFrame, best: DataFrame) -> DataFrame:
    """Status and note of every pending organization, first rule that applies:
    Skipped (invalid website), Email_Found, No_Email (a page responded), Timeout (only
    timeouts), New (pages to try but nothing captured), else Website_Unreachable. Except
    for Skipped, ``website`` becomes the root and ``domain`` its registrable domain.
    Output: ``seq`` plus the ten text columns."""
    df = rooted.join(coverage, "seq", "left").join(best.select("seq", F.col("email").alias("__email"), F.col("source_page").alias("__src"), "n_candidates"), "seq", "left")
    pages_n = F.coalesce(F.col("pages"), F.lit(0))
    failures = F.coalesce(F.col("failures"), F.lit(0)) + F.coalesce(F.col("refused"), F.lit(0))
    skipped = F.col("root") == ""
    found = F.col("n_candidates").isNotNull()
    responded = F.coalesce(F.col("responded"), F.lit(0)) > 0
    timeout = (F.coalesce(F.col("timeouts"), F.lit(0)) > 0) & (failures == 0)
    untried = (pages_n > 0) & (F.coalesce(F.col("captured"), F.lit(0)) == 0) & (F.coalesce(F.col("refused"), F.lit(0)) == 0)
    status = (
        F.when(skipped, F.lit(schemas.SKIPPED))
        .when(found, F.lit(schemas.EMAIL_FOUND))
        .when(responded, F.lit(schemas.NO_EMAIL))
        .when(timeout, F.lit(schemas.TIMEOUT))
        .when(untried, F.lit(schemas.NEW))
        .otherwise(F.lit(schemas.WEBSITE_UNREACHABLE))
    )
    note = (
        F.when(skipped, F.lit("Missing or invalid website"))
        .when(found, F.format_string("Found %d valid email candidate(s)", F.col("n_candidates")))
        .when(responded, F.format_string("No valid email found across %d page(s)", pages_n))
        .when(timeout, F.lit("All website requests timed out"))
        .when(untried, F.lit(""))
        .otherwise(F.lit("Website could not be reached"))
    )
    df = df.withColumn("__status", status).withColumn("__note", note)
    is_found = F.col("__status") == schemas.EMAIL_FOUND
    return df.select(
        "seq",
        "agency",
        F.when(skipped, F.col("website")).otherwise(F.col("root")).alias("website"),
        F.when(skipped, F.col("domain")).otherwise(F.col("root_domain")).alias("domain"),
        "country",
        F.when(is_found, F.col("__email")).otherwise(F.col("email")).alias("email"),
        F.when(is_found, F.col("__src")).otherwise(F.col("email_source_page")).alias("email_source_page"),
        "source_url",
        "profile_url",
        F.col("__status").alias("status"),
        F.col("__note").alias("notes"),
    )


class SiteVisit:
    """The shared steps of one extraction run over a set of pending organizations.

    ``pending`` has ``seq``, ``org_key`` and the organization text columns; ``chosen``
    is the capture log reduced by ``read_captures``. ``facts`` (``pages.page_facts``) spares
    reading and parsing pages again; ``graph`` is the redirect graph and ``chains`` its
    :func:`site_chains`, if they were built before.
    """

    def __init__(
        self,
        pending: DataFrame,
        chosen: DataFrame,
        suffixes: SuffixIndex,
        max_pages: int = DEFAULT_MAX_PAGES,
        allow_personal: bool = False,
        index: DataFrame | None = None,
        facts: DataFrame | None = None,
        graph: DataFrame | None = None,
        chains: DataFrame | None = None,
    ):
        self.suffixes = suffixes
        self.max_pages = max_pages
        self.allow_personal = allow_personal
        self.pending = pending
        self.rooted = cut_lineage(roots(pending, suffixes))
        self.chosen = chosen
        self.bodies = pages.choose_page_body(chosen)
        self.graph = graph if graph is not None else cut_lineage(redirect_graph(index if index is not None else chosen, suffixes))
        self.chains = chains if chains is not None else site_chains(self.graph)
        self._reached = facts
        self._selected = None
        self._candidates = None

    @property
    def selected(self) -> DataFrame:
        if self._selected is None:
            self._selected = cut_lineage(select_site_pages(self.rooted, self.graph, self.chains, self.bodies, self.suffixes, self.max_pages))
        return self._selected

    @property
    def reached_bodies(self) -> DataFrame:
        """Body and counters of every capture some visit reaches, written once, or the known
        facts. Only these pages' bodies are read from the capture log."""
        if self._reached is None:
            reached = self.selected.filter(F.col("capture_id").isNotNull()).select("capture_id").distinct()
            self._reached = cut_lineage(pages.choose_page_body(self.chosen.join(reached, "capture_id", "left_semi")))
        return self._reached

    @property
    def candidates(self) -> DataFrame:
        if self._candidates is None:
            self._candidates = cut_lineage(site_candidates(self.selected, page_addresses(self.reached_bodies, self.allow_personal), self.rooted))
        return self._candidates

    def best(self) -> DataFrame:
        return best_email(self.candidates)

    def coverage(self) -> DataFrame:
        return crawl_coverage(self.selected, self.reached_bodies, self.rooted)

    def outcomes(self) -> DataFrame:
        return site_outcomes(self.rooted, self.coverage(), self.best())
