"""Rules of single operators on rows written by hand. All names, pages and addresses are made up."""

import pytest

from leadspark import schemas
from leadspark.functions.domains import SuffixIndex
from leadspark.operators import directories, keys, ledger, ordering, pages, sites
from leadspark.sources.suppression import read_suppression

TEXTS = ", ".join(f"{c} string" for c in schemas.ORG_TEXT_COLUMNS)


@pytest.fixture(scope="module")
def suffixes(spark):
    return SuffixIndex(spark.createDataFrame([("com", "exact"), ("co.uk", "exact"), ("de", "exact")], "suffix string, kind string"))


def _org(order, site="", name="", email="", status="New", domain="", source=""):
    return (order, name, site, domain, "", email, "", source, "", status, "")


def _pages(spark, *rows):
    """Chosen captures: URL and body."""
    full = [(url, url, i, 200, None, html, None, None, None) for i, (url, html) in enumerate(rows, 1)]
    return spark.createDataFrame(full, "canonical_url string, url string, capture_id long, http_status int, location string, html string, error string, rendered_html string, render_error string")


def test_suppression_takes_the_domain_field_before_the_website(spark, suffixes):
    rows = [("'www.Oak.com", "https://elm.com"), (" ", "'https://shop.elm.co.uk/x"), (None, None), ("", ""), ("co.uk", "https://fir.com"), (None, "OAK.com")]
    archived = spark.createDataFrame(rows, "domain_value string, website_value string")
    assert sorted(r.domain for r in read_suppression(archived, suffixes).collect()) == ["elm.co.uk", "oak.com"]


def test_unfinished_and_unseen_organizations(spark, suffixes):
    orgs = spark.createDataFrame([_org(1, "https://oak.com"), _org(2, "https://elm.com"), _org(3, "https://fir.com"), _org(4, "", "Nameless"), _org(5, "", "Other")], f"seq long, {TEXTS}")
    rows = [_org(1, "www.oak.com/x", status=schemas.NO_EMAIL), _org(2, "https://elm.com"), _org(3, "", "Nameless", status=schemas.SKIPPED)]
    earlier = spark.createDataFrame(rows, f"ledger_pos long, {TEXTS}")
    assert sorted(r.seq for r in keys.pending_orgs(orgs, earlier, suffixes).collect()) == [2, 3, 5]
    unseen = keys.anti_by_key(keys.with_org_key(orgs, suffixes), keys.with_org_key(earlier, suffixes))
    assert sorted(r.seq for r in unseen.collect()) == [3, 5]


def test_cards_tell_profiles_from_websites(spark):
    card = lambda name, links: f"<li class='provider-row'><h3>{name}</h3>{links}</li>"
    html = (
        card("Oak", "<a href='/about'>x</a><a href='/profile/oak'>p</a><a href='/profile/two'>p</a><a href='https://oak.com'>w</a>")
        + card("Elm", "<a data-link=' https://elm.com/a ' href='#'>w</a>")
        + card("Fir", "<a data-link='' href='/redirect?to=fir'>w</a>")
        + card("", "<a href='/terms'>x</a>")
    )
    base = "https://listingatlas.com"
    got = {r.name: (r.profile_url, r.website) for r in pages.listing_cards(_pages(spark, (f"{base}/agencies/a", html))).collect()}
    assert got == {"Oak": (f"{base}/profile/oak", "https://oak.com"), "Elm": ("", "https://elm.com/a"), "Fir": ("", f"{base}/redirect?to=fir")}


def test_directory_pages_are_labelled(spark):
    base = "https://listingatlas.com/agencies"
    chosen = _pages(spark, (f"{base}/a", "<li class='provider-row'><h3>Oak</h3></li> challenge-platform"), (f"{base}/b", "<h1>Enable JavaScript and cookies to continue</h1>"), (f"{base}/c", None), ("https://oak.com", "x"))
    got = {r.page_url[-1]: (r.label, r.cards) for r in pages.triage_directory_pages(chosen).collect()}
    assert got == {"a": ("listings", 1), "b": ("challenge", 0), "c": ("empty", 0)}


def test_addresses_by_where_they_stand_on_the_page(spark, suffixes):
    html = (
        "<a href='mailto:Sales@oak.com?subject=x'>write</a><p>info&#64;oak.com</p><script>var a = 'js@oak.com'</script>"
        "<script type='application/ld+json'>{\"email\": \"office@oak.com\"}</script><!-- note@oak.com -->"
    )
    bodies = pages.choose_page_body(_pages(spark, ("https://oak.com", html)))
    found = {m: sorted(r.email for r in pages.method_candidates(bodies, suffixes, m).collect()) for m in ("mailto", "visible_text", "json_ld")}
    assert found == {"mailto": ["sales@oak.com"], "visible_text": ["info@oak.com"], "json_ld": ["office@oak.com"]}


def test_contact_links_stay_on_the_site(spark, suffixes):
    html = "<a href='/Contact'>x</a><a href='/team'>Contact us</a><a href='https://elm.com/contact'>x</a><a href='/news'>News</a><a href='https://www.oak.com/Contact#top'>again</a>"
    bodies = pages.choose_page_body(_pages(spark, ("https://oak.com/a", html)))
    assert [(r.link, r.pos) for r in pages.contact_links(bodies, suffixes).orderBy("pos").collect()] == [("https://oak.com/Contact", 0), ("https://oak.com/team", 1)]


def test_outbound_links_end_where_redirects_lead(spark):
    graph = [("https://listingatlas.com/out/1", 1, "https://oak.com", "oak.com", False), ("https://oak.com", 2, None, "", False),
             ("https://elm.com", 3, "https://elm.com/new", "elm.com", False), ("https://elm.com/new", 4, None, "", True),
             ("https://listingatlas.com/out/2", 5, None, "", True)]
    graph = spark.createDataFrame(graph, "canonical_url string, capture_id long, next_url string, next_domain string, fetch_error boolean")
    links = ["https://listingatlas.com/out/1", "https://elm.com", "https://listingatlas.com/out/2", "https://fir.com/", ""]
    found = spark.createDataFrame([("https://listingatlas.com/agencies/a", link) for link in links], "page_url string, website string")
    got = {r.website: r.final_url for r in directories.resolve_outbound(found, graph).collect()}
    assert got == dict(zip(links, ["https://oak.com", "https://elm.com", "", "https://fir.com", ""]))


def test_first_sightings_quota_and_yield(spark, monkeypatch):
    rows = [("oak.com", 2, 1, 0), ("oak.com", 1, 2, 5), ("oak.com", 1, 2, 3), ("elm.com", 1, 1, 9), ("fir.com", 3, 1, 1)]
    found = spark.createDataFrame(rows, "domain string, seed_pos int, page_no int, pos int")
    first = directories.first_sightings(found)
    assert {tuple(r) for r in first.select(*found.columns).collect()} == {("oak.com", 1, 2, 3), ("elm.com", 1, 1, 9), ("fir.com", 3, 1, 1)}
    for most in (ordering.TOP_ROWS, 1):  # by a top-k, and by position
        monkeypatch.setattr(ordering, "TOP_ROWS", most)
        assert sorted(r.domain for r in directories.quota(first, 2).collect()) == ["elm.com", "oak.com"]
    chains = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (4, 1)], "seed_pos int, page_no int")
    counted = directories.page_yield(chains, found, directories.quota(first, 2))
    assert {tuple(r) for r in counted.collect()} == {(1, 1, 1, 1), (1, 2, 2, 1), (2, 1, 1, 0), (4, 1, 0, 0)}


def test_probes_take_the_root_then_known_paths(spark):
    rooted = spark.createDataFrame([(1, "https://oak.com:8080/shop"), (2, "")], "seq long, root string")
    got = [(r.visit_no, r.page_url) for r in sites.probe_pages(rooted).orderBy("visit_no").collect()]
    assert got[:2] == [(0, "https://oak.com:8080/shop"), (1, "https://oak.com:8080/contact")] and len(got) == 1 + len(sites.COMMON_PATHS)


def test_last_sighting_and_best_address(spark):
    selected = spark.createDataFrame([(1, 0, "root", 10), (1, 1, "contact", 11)], "seq long, visit_no int, page_url string, capture_id long")
    rows = [(10, "json_ld", "info@oak.com"), (11, "mailto", "info@oak.com"), (11, "visible_text", "info@oak.com"), (10, "mailto", "office@oak.com"), (10, "mailto", "info@elm.com")]
    found = spark.createDataFrame([(*r, "role") for r in rows], "capture_id long, method string, email string, email_class string")
    candidates = sites.site_candidates(selected, found, spark.createDataFrame([(1, "oak.com")], "seq long, org_key string"))
    by_email = {r.email: r for r in candidates.collect()}
    later = max(("mailto", "visible_text"), key=pages.METHOD_RANK.get)
    assert (by_email["info@oak.com"].source_page, by_email["info@oak.com"].method) == ("contact", later)
    best = sites.best_email(candidates).first()
    top = min(by_email.values(), key=lambda r: (-r.score, r.email))
    assert (best.email, best.n_candidates) == (top.email, 3) and by_email["info@elm.com"].score < top.score


def test_every_outcome(spark):
    # Counts of pages, captured, responded, timeouts, failures and refused; then the outcome.
    cases = [
        ("", None, None, schemas.SKIPPED), ("r", (2, 2, 1, 1, 0, 0), "info@oak.com", schemas.EMAIL_FOUND), ("r", (2, 2, 1, 1, 0, 0), None, schemas.NO_EMAIL),
        ("r", (2, 2, 0, 2, 0, 0), None, schemas.TIMEOUT), ("r", (2, 2, 0, 1, 1, 0), None, schemas.WEBSITE_UNREACHABLE), ("r", (2, 1, 0, 1, 0, 1), None, schemas.WEBSITE_UNREACHABLE),
        ("r", (2, 0, 0, 0, 0, 0), None, schemas.NEW), ("r", (2, 0, 0, 0, 0, 1), None, schemas.WEBSITE_UNREACHABLE), ("r", (0, 0, 0, 0, 0, 0), None, schemas.WEBSITE_UNREACHABLE),
    ]
    rooted = spark.createDataFrame([(*_org(i, "w"), root, "d") for i, (root, *_) in enumerate(cases)], f"seq long, {TEXTS}, root string, root_domain string")
    coverage = spark.createDataFrame([(i, *c[1]) for i, c in enumerate(cases) if c[1]], "seq long, pages int, captured int, responded int, timeouts int, failures int, refused int")
    best = spark.createDataFrame([(i, c[2], "p", 1) for i, c in enumerate(cases) if c[2]], "seq long, email string, source_page string, n_candidates long")
    got = {r.seq: r for r in sites.site_outcomes(rooted, coverage, best).collect()}
    assert [got[i].status for i in range(len(cases))] == [c[3] for c in cases]
    assert (got[0].website, got[1].website, got[1].email, got[1].domain) == ("w", "r", "info@oak.com", "d")


def test_valid_leads_and_upserts(spark, suffixes):
    found = schemas.EMAIL_FOUND
    rows = [_org(1, "https://oak.com/x?y=1", "Oak", "info@oak.com", found), _org(2, "oak.com", "", "b@oak.com", found), _org(3, "https://elm.com", "", " ", found), _org(4, "https://fir.com", "", "a@fir.com", found), _org(5, "", "Nameless")]
    table = spark.createDataFrame(rows, f"ledger_pos long, {TEXTS}")
    leads = ledger.valid_leads(table, suffixes).orderBy("ledger_pos").collect()
    assert [(r.ledger_pos, r.website) for r in leads] == [(1, "https://oak.com"), (4, "https://fir.com")]
    assert [r.ledger_pos for r in ledger.valid_leads(table, suffixes, limit=1).collect()] == [1]
    new = spark.createDataFrame([_org(8, "https://ash.com"), _org(7, "https://www.fir.com", status=schemas.TIMEOUT), _org(9, "", "Nameless", status=schemas.SKIPPED)], f"seq long, {TEXTS}")
    merged = ledger.upsert_ledger(table, new, suffixes).orderBy("pos").collect()
    assert [(r.pos, r.domain, r.status) for r in merged] == [
        (1, "oak.com", found), (2, "elm.com", found), (3, "fir.com", schemas.TIMEOUT), (4, "ash.com", "New"), (5, "", schemas.SKIPPED),
    ]


def test_each_broken_rule_is_reported(spark, suffixes):
    good = _org(10, "https://oak.com", "Oak", "info@oak.com", domain="oak.com")
    bad = _org(20, "http://", " ", "no address", "new", domain="www.oak.com")
    table = spark.createDataFrame([good, bad, _org(30, name="Empty fields")], f"ledger_pos long, {TEXTS}")
    got = sorted((r.row_number, r.rule_no) for r in ledger.validate_orgs(table, suffixes).collect())
    assert got == [(3, n) for n in range(5)]
