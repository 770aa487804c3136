"""Jobs over a corpus of captured pages: body choice, address mining, links and cards.

Each page is parsed at most once per job, by the Arrow-batched HTML pass of
``functions.html``; everything after the parse (matching, canonicalizing, ranking) is
column expressions. All operators here are narrow per page except the small
per-page ranking windows, which are partitioned by page URL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import emails, html, urls
from ..functions.domains import SuffixIndex, with_url_domain

# Hosts of the link directories and of the card directory.
LINK_DIRECTORY_HOSTS = ["studiodex.co.uk", "firmregister.io", "craftlist.de", "agencyhub.es"]
CARD_DIRECTORY_HOST = "listingatlas.com"
CARD_LISTING_PREFIX = "/agencies/"

# Markers of an access-challenge page, compared in lower case.
CHALLENGE_MARKERS = ["__cf_chl_", "challenge-platform", "enable javascript and cookies to continue"]
# Words in a link's text or href that suggest a contact page.
CONTACT_WORDS = ["contact", "about", "impressum", "legal", "privacy", "team"]
# Social networks never taken as an organization's own site.
SOCIAL_DOMAINS = ["facebook.com", "instagram.com", "linkedin.com", "twitter.com", "x.com", "youtube.com"]
# Host prefixes of map and search pages.
IGNORED_HOST_PREFIXES = ["maps.google.", "www.google."]
# Address sources in rank order; on one page a later source wins a tie.
METHOD_RANK = {"mailto": 0, "visible_text": 1, "json_ld": 2}


def choose_page_body(chosen: DataFrame) -> DataFrame:
    """Body used for extraction and error counts of every chosen capture.

    A fetch failed when it has an error or a status outside 200-299. Pages whose static
    body is empty or has neither ``@`` nor ``contact`` need rendering; a non-empty
    rendered body then replaces the static one and counts as a response.
    """
    status = F.col("http_status")
    failed = F.col("error").isNotNull() | status.isNull() | ~status.between(200, 299)
    fetched = F.when(failed, F.lit("")).otherwise(F.coalesce(F.col("html"), F.lit("")))
    df = chosen.withColumn("__failed", failed).withColumn("__fetched", fetched)
    f = F.col("__fetched")
    needs = (f == "") | ((F.instr(f, "@") == 0) & (F.instr(F.lower(f), "contact") == 0))
    rendered = F.coalesce(F.col("rendered_html"), F.lit(""))
    use_render = needs & (rendered != "")
    body = F.when(use_render, rendered).otherwise(f)
    timeouts = (F.col("error") == "timeout").cast("int") + (needs & (F.col("render_error") == "timeout")).cast("int")
    failures = (F.col("__failed") & F.coalesce(F.col("error") != "timeout", F.lit(True))).cast("int") + (
        needs & F.col("render_error").isNotNull() & (F.col("render_error") != "timeout")
    ).cast("int")
    return df.select(
        "canonical_url",
        "capture_id",
        needs.alias("needs_render"),
        F.when(body != "", body).alias("body"),
        (~F.col("__failed") | use_render).alias("responded"),
        F.coalesce(timeouts, F.lit(0)).cast("int").alias("timeouts"),
        F.coalesce(failures, F.lit(0)).cast("int").alias("failures"),
    )


def deobfuscate_text(bodies: DataFrame) -> DataFrame:
    """``canonical_url`` and ``text``: every non-null body with entities decoded and
    spelled-out 'at' and 'dot' replaced."""
    b = bodies.filter(F.col("body").isNotNull())
    return b.select("canonical_url", emails.deobfuscate(F.col("body")).alias("text"))


def mine_captures(captures: DataFrame, index: DataFrame, suffixes: SuffixIndex, allow_personal: bool = False) -> DataFrame:
    """``canonical_url``, its registrable ``domain``, and a scored row for each distinct
    eligible address in the whole body of the URL's chosen capture (``index``).

    Bodies are mined where they are read. Only addresses are shuffled, to drop repeated rows
    and those of captures that weren't chosen.
    """
    bodies = choose_page_body(captures.withColumn("canonical_url", F.lit(""))).filter(F.col("body").isNotNull())
    text = bodies.select("capture_id", F.lit("").alias("__site"), emails.deobfuscate(F.col("body")).alias("text"))
    found = emails.mine(text, "text", "__site", allow_personal=allow_personal, keys=["capture_id"]).drop("score")
    found = with_url_domain(found.join(index.select("capture_id", "canonical_url"), "capture_id"), "canonical_url", "domain", suffixes)
    return found.select("canonical_url", "domain", "email", "email_class", emails.score(F.col("email"), F.col("domain")).alias("score"))


def parse(df: DataFrame, body: str, cards: bool = False, locations: bool = False, decode: bool = False) -> DataFrame:
    """Add ``page``, the parsed structure of column ``body``."""
    return df.withColumn("page", html.parser(cards=cards, locations=locations, decode=decode)(F.col(body)))


def page_sources(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """Texts to mine from decoded parsed pages: ``keys``, ``method`` and ``text`` (one row
    per mailto value, per page text and per JSON-LD block)."""
    pieces = F.concat(
        F.transform(F.coalesce(F.col("page.mailto"), F.array().cast("array<string>")), lambda t: F.struct(F.lit("mailto").alias("method"), t.alias("text"))),
        F.array(F.struct(F.lit("visible_text").alias("method"), F.col("page.text").alias("text"))),
        F.transform(F.coalesce(F.col("page.json_ld"), F.array().cast("array<string>")), lambda t: F.struct(F.lit("json_ld").alias("method"), t.alias("text"))),
    )
    out = parsed.filter(F.col("page").isNotNull()).select(*keys, F.explode(pieces).alias("p"))
    return out.select(*keys, "p.method", emails.spell_out(F.col("p.text")).alias("text"))


def page_facts(captures: DataFrame) -> DataFrame:
    """What a visitor learns from each capture, whichever of a URL's captures counts:
    ``capture_id``, ``needs_render``, ``responded``, ``timeouts``, ``failures`` and
    ``addresses``, each with the ``method`` that finds it and its ``email_class``, personal
    ones included.

    The page is read and parsed where it lies; only the facts are shuffled, to drop repeated
    rows. As they depend on the capture alone, they can be kept and extended by those of new
    captures.
    """
    bodies = parse(choose_page_body(captures.withColumn("canonical_url", F.lit(""))), "body", decode=True)
    pieces = lambda method, texts: F.transform(F.coalesce(texts, F.array().cast("array<string>")), lambda t: F.struct(F.lit(method).alias("method"), emails.spell_out(t).alias("text")))
    texts = F.concat(pieces("mailto", F.col("page.mailto")), pieces("visible_text", F.array("page.text")), pieces("json_ld", F.col("page.json_ld")))
    found = F.flatten(F.transform(texts, lambda p: F.transform(emails.find_addresses(p["text"]), lambda e: F.struct(p["method"].alias("method"), e.alias("email")))))
    valid = F.filter(F.array_distinct(found), lambda a: emails.is_valid(a["email"]))
    known = F.transform(valid, lambda a: F.struct(a["method"].alias("method"), a["email"].alias("email"), emails.classify(a["email"]).alias("email_class")))
    facts = bodies.select("capture_id", "needs_render", "responded", "timeouts", "failures", known.alias("addresses"))
    return facts.groupBy("capture_id").agg(*(F.first(c).alias(c) for c in facts.columns[1:]))


def page_candidates(parsed: DataFrame, keys: list[str], allow_personal: bool = False) -> DataFrame:
    """Unscored candidates of decoded parsed pages: ``keys``, ``method``, ``email``,
    ``email_class``; one row per page, method and distinct address."""
    src = page_sources(parsed, keys)
    found = src.select(*keys, "method", F.explode(emails.find_addresses(F.col("text"))).alias("email"))
    found = found.filter(emails.is_valid(F.col("email"))).withColumn("email_class", emails.classify(F.col("email")))
    if not allow_personal:
        found = found.filter(F.col("email_class") != emails.PERSONAL)
    return found.dropDuplicates([*keys, "method", "email"])


def method_candidates(bodies: DataFrame, suffixes: SuffixIndex, method: str, allow_personal: bool = False) -> DataFrame:
    """Candidates of one source for every page, scored against the page's domain."""
    parsed = parse(bodies.filter(F.col("body").isNotNull()), "body", decode=True)
    cands = page_candidates(parsed, ["canonical_url"], allow_personal).filter(F.col("method") == method)
    cands = with_url_domain(cands, "canonical_url", "__site", suffixes)
    cands = cands.withColumn("score", emails.score(F.col("email"), F.col("__site")))
    return cands.select("canonical_url", "email", "method", "email_class", "score")


def contact_links_of(parsed: DataFrame, page: str, base: str, site_domain: str, suffixes: SuffixIndex, keys: list[str]) -> DataFrame:
    """Same-site contact-looking links of parsed pages: ``keys``, ``link`` and ``pos``
    (0-based rank of the link's first occurrence among kept links of the page)."""
    anchors = parsed.filter(F.col(page).isNotNull()).select(*keys, F.col(base).alias("__base"), F.col(site_domain).alias("__site"), F.explode(F.col(page + ".anchors")).alias("a"))
    anchors = anchors.filter(F.col("a.href").isNotNull())
    text = F.lower(F.coalesce(F.col("a.text"), F.lit("")))
    href = F.lower(F.col("a.href"))
    looks = F.lit(False)
    for word in CONTACT_WORDS:
        looks = looks | text.contains(word) | href.contains(word)
    anchors = anchors.filter(looks).select(*keys, "__base", "__site", F.col("a.pos").alias("__apos"), F.col("a.href").alias("__href"))
    anchors = urls.canonicalize(anchors, "__href", "link", base="__base")
    anchors = with_url_domain(anchors, "link", "__ldom", suffixes)
    kept = anchors.filter((F.col("link") != "") & (F.col("__ldom") != "") & (F.col("__ldom") == F.col("__site")))
    first = kept.groupBy(*keys, "link").agg(F.min("__apos").alias("__first"))
    w = Window.partitionBy(*keys).orderBy("__first")
    return first.select(*keys, "link", (F.row_number().over(w) - 1).cast("int").alias("pos"))


def contact_links(bodies: DataFrame, suffixes: SuffixIndex) -> DataFrame:
    """Ordered distinct same-site contact links of every page with a body."""
    parsed = parse(bodies.filter(F.col("body").isNotNull()), "body")
    parsed = with_url_domain(parsed, "canonical_url", "__pdom", suffixes)
    return contact_links_of(parsed, "page", "canonical_url", "__pdom", suffixes, ["canonical_url"])


def _host(canonical: str):
    return urls.canonical_host(F.col(canonical))


def _mentions(url: str, *hosts: str):
    """The URL as requested holds one of the host names: a cheap filter that reaches the
    scan of the page bodies, ahead of the exact one on the canonical host."""
    lower = F.lower(F.col(url))
    return reduce(lambda a, b: a | b, (lower.contains(host) for host in hosts))


def link_directory_pages(chosen: DataFrame) -> DataFrame:
    """Chosen captures on the link directories with a static body."""
    host = _host("canonical_url")
    return chosen.filter(_mentions("url", *LINK_DIRECTORY_HOSTS) & host.isin(*LINK_DIRECTORY_HOSTS) & F.col("html").isNotNull())


def card_directory_pages(chosen: DataFrame) -> DataFrame:
    """Chosen captures of card-directory listing pages."""
    path = F.regexp_extract(F.col("canonical_url"), r"^[a-z]+://[^/?#]*([^?#]*)", 1)
    return chosen.filter(_mentions("url", CARD_DIRECTORY_HOST) & (_host("canonical_url") == CARD_DIRECTORY_HOST) & path.startswith(CARD_LISTING_PREFIX))


def next_link(page: str, pagination_only: bool = False):
    """Raw href of the first anchor, in document order, marked as the next page:
    ``rel="next"``, an aria-label containing 'next' in any case, or class ``next``. In
    pagination mode the class only counts inside ``.pagination``. Null when that anchor
    has no href."""

    def pick(a):
        rel = F.lower(F.coalesce(a["rel"], F.lit(""))) == "next"
        aria = F.lower(F.coalesce(a["aria_label"], F.lit(""))).contains("next")
        cls = F.array_contains(F.split(F.coalesce(a["classes"], F.lit("")), " "), "next")
        if pagination_only:
            cls = cls & a["in_pagination"]
        return rel | aria | cls

    return F.try_element_at(F.filter(F.col(page + ".anchors"), pick), F.lit(1))["href"]


def with_next_url(parsed: DataFrame, page: str = "page") -> DataFrame:
    """Add ``next_url`` of link-directory pages: the next link canonicalized against the
    page URL, else the page URL with its numeric ``page`` parameter plus one (else 2)."""
    df = parsed.withColumn("__nhref", next_link(page))
    df = urls.canonicalize(df, "__nhref", "__nurl", base="canonical_url")
    current = urls.page_param(F.col("canonical_url"))
    numbered = urls.numbered_url(F.col("canonical_url"), F.coalesce(current + 1, F.lit(2)).cast("string"), keep_blank=True)
    has = F.col("__nhref").isNotNull() & (strip(F.col("__nhref")) != "")
    return df.withColumn("next_url", F.when(has, F.col("__nurl")).otherwise(numbered)).drop("__nhref", "__nurl")


def strip(c):
    return urls.strip_ws(c)


def next_page_edges(chosen: DataFrame) -> DataFrame:
    pages = parse(link_directory_pages(chosen), "html")
    return with_next_url(pages).select(F.col("canonical_url").alias("page_url"), "next_url")


def triage(parsed: DataFrame, page: str = "page") -> DataFrame:
    """Add ``cards`` (number of cards) and ``label``: listings, challenge or empty."""
    n = F.coalesce(F.size(F.col(page + ".cards")), F.lit(0))
    n = F.when(n < 0, F.lit(0)).otherwise(n)
    low = F.lower(F.coalesce(F.col("html"), F.lit("")))
    challenge = F.lit(False)
    for marker in CHALLENGE_MARKERS:
        challenge = challenge | low.contains(marker)
    label = F.when(n > 0, F.lit("listings")).when(challenge, F.lit("challenge")).otherwise(F.lit("empty"))
    return parsed.withColumn("cards", n.cast("int")).withColumn("label", label)


def parsed_card_pages(chosen: DataFrame) -> DataFrame:
    pages = card_directory_pages(chosen)
    return triage(parse(pages.withColumn("__body", F.coalesce(F.col("html"), F.lit(""))), "__body", cards=True))


def triage_directory_pages(chosen: DataFrame) -> DataFrame:
    return parsed_card_pages(chosen).select(F.col("canonical_url").alias("page_url"), "label", "cards")


def cards_of(parsed: DataFrame, page_url: str = "canonical_url", page: str = "page") -> DataFrame:
    """One row per card of parsed card pages: ``page_url``, ``pos``, ``name``,
    ``location``, ``profile_url``, ``website``. Links prefer a non-empty trimmed
    ``data-link`` to ``href`` and are resolved against the page URL, not canonicalized.
    Cards with no name, website and profile are dropped."""
    cards = parsed.select(F.col(page_url).alias("page_url"), F.explode(F.col(page + ".cards")).alias("c"))
    links = cards.select("page_url", "c.pos", "c.name", "c.location", F.posexplode_outer(F.col("c.links")).alias("lpos", "l"))
    dl = F.col("l.data_link")
    raw = strip(F.coalesce(F.when(dl.isNotNull() & (dl != ""), dl).otherwise(F.col("l.href")), F.lit("")))
    links = links.withColumn("__raw", raw)
    links = urls.resolve(links, "__raw", "page_url", "__res")
    page_host = F.regexp_extract(F.col("page_url"), r"^[a-z]+://([^/?#:]*)", 1)
    res_host = F.lower(F.regexp_extract(F.col("__res"), r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^/?#:]*)", 1))
    raw_l = F.lower(F.col("__raw"))
    is_profile = F.col("__res").contains("/profile/") | (F.col("__res").contains("profile") & res_host.endswith(page_host))
    is_site = (F.col("__raw").startswith("http") & ~res_host.endswith(page_host)) | raw_l.contains("redirect") | raw_l.contains("visit-website") | raw_l.contains("data-link")
    # A card without links has one row here, whose ``lpos`` is null and so is never picked.
    picked = links.groupBy("page_url", "pos").agg(
        F.first("name").alias("name"),
        F.first("location").alias("location"),
        F.min_by(F.col("__res"), F.when(is_profile, F.col("lpos"))).alias("profile_url"),
        F.min_by(F.col("__res"), F.when(is_site, F.col("lpos"))).alias("website"),
    )
    out = picked.select(
        "page_url",
        "pos",
        strip(F.coalesce(F.col("name"), F.lit(""))).alias("name"),
        strip(F.coalesce(F.col("location"), F.lit(""))).alias("location"),
        F.coalesce(F.col("profile_url"), F.lit("")).alias("profile_url"),
        F.coalesce(F.col("website"), F.lit("")).alias("website"),
    )
    return out.filter((F.col("name") != "") | (F.col("website") != "") | (F.col("profile_url") != ""))


def listing_cards(chosen: DataFrame) -> DataFrame:
    listed = parsed_card_pages(chosen).filter(F.col("label") == "listings")
    return cards_of(listed)


def parsed_directory_pages(chosen: DataFrame, mode: str) -> DataFrame:
    """Pages of the card directory or, with mode ``link``, of the link directories, parsed for
    all that a discovery reads from them and without their bodies."""
    parsed = parsed_card_pages(chosen) if mode == "card" else parsed_link_pages(chosen, locations=True)
    return parsed.drop("html", "rendered_html", "__body")


def external_links(parsed: DataFrame, suffixes: SuffixIndex, page_url: str = "canonical_url", page: str = "page", by: list[str] | None = None) -> DataFrame:
    """First link to each outside domain of parsed link-directory pages: ``page_url``,
    ``domain``, ``pos`` (among all anchors of the page), ``name``, ``website`` and, of
    pages parsed with locations, ``location``. Columns ``by`` tell apart pages of one URL."""
    by = by or []
    anchors = parsed.select(*by, F.col(page_url).alias("page_url"), F.explode(F.col(page + ".anchors")).alias("a")).filter(F.col("a.href").isNotNull())
    anchors = with_url_domain(anchors, "page_url", "__pdom", suffixes)
    anchors = anchors.withColumn("__href", F.col("a.href"))
    anchors = urls.canonicalize(anchors, "__href", "website", base="page_url")
    anchors = with_url_domain(anchors, "website", "domain", suffixes)
    host = urls.canonical_host(F.col("website"))
    ignored = F.lit(False)
    for prefix in IGNORED_HOST_PREFIXES:
        ignored = ignored | host.startswith(prefix)
    eligible = (F.col("domain") != "") & (F.col("domain") != F.col("__pdom")) & ~F.col("domain").isin(*SOCIAL_DOMAINS)
    # An anchor on an ignored host does not claim its domain; a later anchor still can.
    kept = anchors.filter(eligible & ~ignored)
    text = strip(F.coalesce(F.col("a.text"), F.lit("")))
    kept = kept.withColumn("name", F.when(text != "", text).otherwise(F.col("domain"))).withColumn("pos", F.col("a.pos"))
    best = kept.groupBy(*by, "page_url", "domain").agg(F.min_by(F.struct("pos", "name", "website", "a.location"), F.col("pos")).alias("b"))
    return best.select(*by, "page_url", "domain", "b.*")


def parsed_link_pages(chosen: DataFrame, locations: bool = False) -> DataFrame:
    return parse(link_directory_pages(chosen), "html", locations=locations)


def external_sites(chosen: DataFrame, suffixes: SuffixIndex) -> DataFrame:
    return external_links(parsed_link_pages(chosen), suffixes).drop("location")


def located_external_sites(chosen: DataFrame, suffixes: SuffixIndex) -> DataFrame:
    """external_sites plus the ``location`` of each link: what the nearest element around
    it that names a country says, ``''`` when none does. That is the text of an element
    marked as a location, if it lists several parts, else the country."""
    return external_links(parsed_link_pages(chosen, locations=True), suffixes)


def locate_links(chosen: DataFrame, suffixes: SuffixIndex) -> DataFrame:
    return located_external_sites(chosen, suffixes).select("page_url", "domain", "pos", "location")
