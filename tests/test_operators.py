"""Operators on small hand-made tables, including odd rows."""

import os
from types import SimpleNamespace

from pyspark.sql import functions as F

from leadspark import schemas
from leadspark.functions.domains import SuffixIndex
from leadspark.functions.html import parse_page
from leadspark.operators import directories, keys, ledger, pages, sites
from leadspark.operators.ordering import global_rank
from leadspark.plans.refresh import Refresh
from leadspark.sources import captures, files, orgs

RULES = [("com", "exact"), ("co.uk", "exact"), ("net", "exact"), ("agency", "exact")]
ORG_SCHEMA = "seq long, " + ", ".join(f"{c} string" for c in schemas.ORG_TEXT_COLUMNS)


def _index(spark):
    return SuffixIndex(spark.createDataFrame(RULES, "suffix string, kind string"))


def _org(seq, agency="", website="", domain="", country="", status="New", notes="", email=""):
    return (seq, agency, website, domain, country, email, "", "", "", status, notes)


def test_dedupe_prefers_valid_website_then_richer_rows_then_order(spark):
    rows = [
        # A full row loses to a valid website, and that to one with a location as well.
        _org(10, agency="Reef Harbour", country="Norway", website="tel:555-0199", domain="reef.com"),
        _org(11, agency="Reef", website="http://reef.com/en"),
        _org(12, agency="Reef", country="Norway", website="shop.reef.com"),
        _org(13, agency="Reef", country="Norway", website="https://reef.com"),
        # Rows without a domain have no key and all stay.
        _org(14, agency="Kelp"),
        _org(15, agency="Kelp"),
    ]
    df = spark.createDataFrame(rows, ORG_SCHEMA).repartition(3)
    got = {r["seq"]: r["domain"] for r in keys.dedupe_orgs(df, _index(spark)).collect()}
    assert got == {12: "reef.com", 14: "", 15: ""}


def test_mark_duplicates_restores_marked_winners(spark):
    rows = [
        _org(0, agency="A", website="https://a.com", status="Duplicate", notes="old"),
        _org(1, agency="A", website="https://www.a.com/x", status="Email_Found"),
        _org(2, agency="", status="Duplicate"),
    ]
    df = spark.createDataFrame(rows, ORG_SCHEMA)
    got = {r["seq"]: (r["status"], r["notes"]) for r in keys.mark_duplicates(df, _index(spark)).collect()}
    assert got == {0: ("New", ""), 1: ("Duplicate", schemas.DUPLICATE_NOTE), 2: ("New", "")}


def test_suppression_matches_stored_domain_or_website_domain(spark):
    rows = [_org(0, domain="a.com"), _org(1, website="https://shop.b.com"), _org(2, website="c.com"), _org(3)]
    df = spark.createDataFrame(rows, ORG_SCHEMA)
    sup = spark.createDataFrame([("a.com",), ("b.com",)], "domain string")
    assert sorted(r["seq"] for r in keys.suppress(df, sup, _index(spark)).collect()) == [2, 3]


def test_read_orgs_quarantines_bad_status_and_trims(spark):
    rows = [_org(0, agency="  Padded\t", status="New"), _org(1, status=" new"), _org(2, status=""), _org(3, status=None)]
    df = spark.createDataFrame(rows, ORG_SCHEMA)
    good, bad = orgs.read_orgs(df)
    assert [(r["seq"], r["agency"]) for r in good.collect()] == [(0, "Padded")]
    assert sorted(r["seq"] for r in bad.collect()) == [1, 2, 3]


def test_read_captures_prefers_success_then_redirect_then_highest_id(spark):
    rows = [
        (1, "https://www.a.com/", 500, None, "x", None, None, None),
        (2, "https://a.com", 200, None, "ok", None, None, None),
        (3, "https://a.com/", 404, None, "nf", None, None, None),
        (4, "https://b.com", 301, "https://www.b.com/", None, None, None, None),
        (5, "https://b.com/", 301, "/new", None, None, None, None),
        (6, "https://b.com", None, None, None, "timeout", None, None),
        (6, "https://b.com", None, None, None, "timeout", None, None),
        (7, "mailto:x@y.com", 200, None, "", None, None, None),
    ]
    schema = "capture_id long, url string, http_status int, location string, html string, error string, rendered_html string, render_error string"
    log = spark.createDataFrame(rows, schema).withColumn("captured_at", F.current_timestamp())
    got = {r["canonical_url"]: r["capture_id"] for r in captures.read_captures(log).collect()}
    assert got == {"https://a.com": 2, "https://b.com": 5}
    census = {r["canonical_url"]: (r["n_rows"], r["n_captures"]) for r in captures.recapture_census(log).collect()}
    assert census["https://b.com"] == (4, 3)


def test_page_body_choice_and_counters(spark):
    rows = [
        ("u1", 1, 200, "<p>mail us: a@b.com</p>", None, None, None),
        ("u2", 2, 200, "<p>nothing here</p>", None, "<p>contact: c@d.com</p>", None),
        ("u3", 3, 404, "gone", None, "<p>rendered</p>", None),
        ("u4", 4, None, None, "timeout", None, "timeout"),
        ("u5", 5, None, None, "failed", None, "failed"),
    ]
    df = spark.createDataFrame(rows, "canonical_url string, capture_id long, http_status int, html string, error string, rendered_html string, render_error string")
    got = {r["canonical_url"]: r for r in pages.choose_page_body(df).collect()}
    assert got["u1"]["body"] == "<p>mail us: a@b.com</p>" and not got["u1"]["needs_render"]
    assert got["u2"]["body"] == "<p>contact: c@d.com</p>" and got["u2"]["responded"]
    assert got["u3"]["body"] == "<p>rendered</p>" and got["u3"]["responded"] and got["u3"]["failures"] == 1
    assert (got["u4"]["timeouts"], got["u4"]["failures"], got["u4"]["body"]) == (2, 0, None)
    assert (got["u5"]["timeouts"], got["u5"]["failures"], got["u5"]["responded"]) == (0, 2, False)


def test_html_pass_reports_structure():
    # A made-up page: addresses in a link, in text, in JSON-LD, in a script and a comment.
    page = (
        "<html><head><script>var x='hidden@a.com'</script><style>p{}</style></head><body>"
        "<!-- comment@a.com --><p>Write <b>hello@a.com</b></p>"
        "<a href='mailto:info@a.com?subject=x'>Mail</a><a href='MAILTO:upper@a.com'>M</a>"
        "<a href='/contact'>Contact us</a><a>no href</a>"
        '<script type="application/ld+json">{"email":"sales@a.com"}</script></body></html>'
    )
    p = parse_page(page)
    assert p["mailto"] == ["info@a.com"]
    assert "hello@a.com" in p["text"] and "hidden@a.com" not in p["text"] and "comment@a.com" not in p["text"]
    assert p["json_ld"] == ['{"email":"sales@a.com"}']
    assert [a["pos"] for a in p["anchors"]] == [0, 1, 2, 3]


def test_links_take_the_location_of_the_nearest_element_naming_a_country():
    far = "word " * 2000
    page = (
        f"<body><div><ul><li><a href='/1'>A</a><span class='address'>{'Long Street 1 ' * 20}, Oslo, Norway</span></li>"
        "<li><a href='/2'>B</a> in <b>United</b> States or Spain</li>"
        "<li><div><a href='/3'>C</a></div><p class='country'>made in india</p></li></ul></div>"
        f"<div><p><a href='/4'>D</a></p>{far}<p>Poland</p></div></body>"
    )
    told = [a["location"] for a in parse_page(page, locations=True)["anchors"]]
    assert told[0].endswith(", Oslo, Norway") and len(told[0]) > 120
    assert told[1:] == ["United States", "India", "Poland"]
    assert parse_page("<a href='/1'>Ruritania</a>", locations=True)["anchors"][0]["location"] == ""


def test_malformed_sections_do_not_end_the_page():
    p = parse_page("<p>one</p><![ odd><p>two</p><![[x]]><a href='/z'>three</a>")
    assert all(word in p["text"] for word in ("one", "two", "three")) and p["anchors"][0]["href"] == "/z"


def test_listing_cards_use_first_matching_selector():
    page = (
        "<div class='provider-row'><h3>Row card</h3></div>"
        "<div class='profile-card'><h2>Other</h2></div>"
        "<li class='provider-row'><span class='locality'>Oslo, Norway</span>"
        "<a href='/profile/x'>p</a><a data-link='https://site.no' href='#'>w</a></li>"
    )
    p = parse_page(page, cards=True)
    assert [c["name"] for c in p["cards"]] == ["Row card", ""]
    assert p["cards"][1]["location"] == "Oslo, Norway"


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"))
    ranked = global_rank(df, [F.col("k")], "r", start=1, partitions=7)
    got = sorted((r["k"], r["r"]) for r in ranked.collect())
    assert [r for _, r in got] == list(range(1, 1001))


def test_until_target_cuts_at_the_target(spark):
    rows = [(1, "Email_Found"), (2, "No_Email"), (3, "Email_Found"), (4, "Email_Found"), (5, "Timeout")]
    out = spark.createDataFrame(rows, "seq long, status string")
    assert [r["seq"] for r in ledger.until_target(out, 1, 3).orderBy("seq").collect()] == [1, 2, 3]
    assert [r["seq"] for r in ledger.until_target(out, 0, 10).orderBy("seq").collect()] == [1, 2, 3, 4, 5]
    assert ledger.until_target(out, 5, 3).count() == 0


def test_guarded_csv_round_trip(spark, scratch):
    rows = [
        (1, "=SUM(A1)", "https://a.com", "a.com", "Oslo, Norway", "", "", "", "", "New", 'say "hi"\nnext line'),
        (2, "  padded ", "", "", "", "'=x", "", "", "", "Email_Found", "-dash"),
    ]
    df = spark.createDataFrame(rows, "ledger_pos long, " + ", ".join(f"{c} string" for c in schemas.ORG_TEXT_COLUMNS))
    export = files.export_rows(df, "ledger_pos")
    path = os.path.join(scratch, "out")
    assert files.write_csv(export, path) == 2
    back = files.read_csv(spark, path).collect()
    assert back[0]["Agency"] == "'=SUM(A1)" and back[0]["Notes"] == 'say "hi"\nnext line'
    assert back[1]["Agency"] == "  padded " and back[1]["Email"] == "'=x" and back[1]["Notes"] == "'-dash"
    again = files.guard_formulas(spark.createDataFrame(back), list(schemas.CSV_HEADER))
    assert again.collect() == back

    from leadspark.sources import csv_inputs

    as_orgs = csv_inputs.read_org_csv(spark, path).orderBy("seq").collect()
    assert [r["seq"] for r in as_orgs] == [0, 1]
    assert as_orgs[0]["agency"] == "'=SUM(A1)" and as_orgs[1]["status"] == "Email_Found"


def test_csv_inputs_read_like_the_tables(spark, scratch):
    from leadspark.sources import csv_inputs

    # Made-up archive files: mixed case and padding in headers, a semicolon file, a
    # byte-order mark, and a file with neither a Domain nor a Website column.
    folder = os.path.join(scratch, "archive")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write(" DOMAIN ,Status\n'www.a.com,Email_Found\n,No_Email\n")
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8") as f:
        f.write("﻿Agency;Website\nB;https://b.com/x\n")
    with open(os.path.join(folder, "c.csv"), "w", encoding="utf-8") as f:
        f.write("Name,Email\nC,c@c.com\n")
    rows = csv_inputs.read_archive_folder(spark, folder).collect()
    got = sorted(((r["domain_value"], r["website_value"], r["status_value"]) for r in rows), key=repr)
    assert got == sorted([("", None, "No_Email"), ("'www.a.com", None, "Email_Found"), (None, "https://b.com/x", None)], key=repr)
    assert csv_inputs.read_archive_folder(spark, os.path.join(scratch, "missing")).count() == 0

    seeds = os.path.join(scratch, "seeds.txt")
    with open(seeds, "w", encoding="utf-8") as f:
        f.write("# comment\nhttps://d.com/l\n\n  https://e.com \n")
    lines = csv_inputs.read_seed_files(spark, [seeds]).orderBy("line_no").collect()
    assert [(r["line_no"], r["line"]) for r in lines][:2] == [(1, "# comment"), (2, "https://d.com/l")]


def test_moved_sites_follow_redirects_to_their_end(spark):
    hops = [(f"https://h{i}.com", 301, f"https://h{i + 1}.com") for i in range(22)]
    captures = hops + [
        ("https://old.com", 301, "/home"),
        ("https://old.com/home", 302, "https://new.com"),
        ("https://new.com", 200, None),
        ("https://round.com", 301, "https://about.com"),
        ("https://about.com", 301, "https://round.com"),
        ("https://same.com", 301, "https://shop.same.com"),
    ]
    index = spark.createDataFrame([(u, u, s, to) for u, s, to in captures], "canonical_url string, url string, http_status int, location string")
    websites = ["https://old.com", "old.com/", "https://round.com", "https://same.com", "https://h1.com", "https://h2.com", "", None, "https://h21.com", "https://new.com"]
    orgs = spark.createDataFrame([(w, "") for w in websites], "website string, domain string")
    got = {r.website: tuple(r)[1:] for r in sites.moved_sites(orgs, orgs, index, _index(spark)).collect()}
    assert got == {
        "https://old.com": ("https://new.com", "new.com", 2, 200, True, 2),
        "https://h2.com": ("https://h22.com", "h22.com", 20, None, False, 1),
        "https://h21.com": ("https://h22.com", "h22.com", 1, None, False, 1),
    }


def test_directory_funnel_counts_each_organization_once_per_listing(spark):
    listed = [
        ("https://dir.com/a?page=1", "one.com"), ("https://dir.com/a?page=2", "one.com"), ("https://dir.com/b", "one.com"),
        ("https://dir.com/a", "two.com"), ("https://other.com/x", "three.com"), ("https://dir.com/b", "three.com"), ("https://dir.com/b", ""), ("", "four.com"),
    ]
    rows = [(i, "n", "", domain, "", "", "", source, "", "New", "") for i, (source, domain) in enumerate(listed)]
    outcomes = [_org(0, "n", domain="one.com", status="Email_Found", email="info@one.com"), _org(1, "n", domain="two.com", status="No_Email")]
    found = directories.directory_funnel(
        spark.createDataFrame(rows, ORG_SCHEMA), spark.createDataFrame(outcomes, ORG_SCHEMA).withColumnRenamed("seq", "ledger_pos"),
        spark.createDataFrame([("three.com",)], "domain string"), _index(spark),
    )
    # sightings, organizations, only here, suppressed, finalized, leads
    assert {(r.host, r.listing): tuple(r)[2:] for r in found.collect()} == {
        ("dir.com", "https://dir.com/a"): (3, 2, 1, 0, 2, 1),
        ("dir.com", "https://dir.com/b"): (3, 2, 0, 1, 1, 1),
        ("dir.com", "*"): (6, 3, 2, 1, 2, 1),
        ("other.com", "https://other.com/x"): (1, 1, 0, 1, 0, 0),
        ("other.com", "*"): (1, 1, 0, 1, 0, 0),
        ("", ""): (1, 1, 1, 0, 0, 0),
        ("", "*"): (1, 1, 1, 0, 0, 0),
    }


def test_refresh_renews_answering_sites_and_keeps_those_that_are_down(spark):
    # Made-up ledger rows and captures.
    row = lambda pos, site, status, email: (pos, site, f"https://{site}", site, "", email, "", "", "", status, "old")
    ledger = spark.createDataFrame(
        [row(1, "up.com", "Timeout", ""), row(2, "down.com", "Email_Found", "info@down.com"), row(3, "bare.com", "Email_Found", "info@bare.com"), row(4, "open.com", "New", "")],
        "ledger_pos long, " + ", ".join(f"{c} string" for c in schemas.ORG_TEXT_COLUMNS),
    )
    page = lambda i, site, html: (i, f"https://{site}", f"https://{site}/", 200 if html else 503, None, html, None, None, None)
    captures = spark.createDataFrame(
        [page(1, "up.com", "<p>info@up.com</p>"), page(2, "down.com", None), page(3, "bare.com", "<p>hello</p>")],
        "capture_id long, canonical_url string, url string, http_status int, location string, html string, error string, rendered_html string, render_error string",
    )
    tables = SimpleNamespace(suffixes=_index(spark), suppression=spark.createDataFrame([], "domain string"), chosen=captures, chosen_index=captures)
    job = Refresh(tables, ledger)
    got = {r.ledger_pos: (r.new_status, r.new_email, r.changed) for r in job.outcomes.collect()}
    assert got == {1: ("Email_Found", "info@up.com", True), 2: ("Email_Found", "info@down.com", False), 3: ("No_Email", "", True)}
    kept = {r.ledger_pos: (r.status, r.email) for r in job.new_ledger().collect()}
    assert kept == {1: ("Email_Found", "info@up.com"), 2: ("Email_Found", "info@down.com"), 3: ("No_Email", ""), 4: ("New", "")}


def test_next_page_keeps_other_parameters_and_positions_count_all_anchors(spark):
    # A made-up directory page.
    html = "<a name='top'>top</a><a href='/about'>About</a><a href='https://oak.com'>Oak</a>"
    df = spark.createDataFrame([("https://craftlist.de/list?q=&page=3&sort=a", html)], "canonical_url string, html string")
    parsed = pages.with_next_url(pages.parse(df, "html"))
    row = parsed.select("next_url", F.col("page.anchors")[2]["pos"].alias("pos")).first()
    assert tuple(row) == ("https://craftlist.de/list?q=&sort=a&page=4", 2)


def test_pages_are_parsed_once(spark, capsys):
    # A made-up listing with two cards, of which one has no links.
    html = "<div class='provider-row'><h3>Kelp</h3></div><div class='provider-row'><h3>Reef</h3><a href='https://reef.net/'>visit</a></div> mail: tides@reef.net"
    url = "https://listingatlas.com/agencies/seo/p1"
    page = spark.createDataFrame([(1, url, url, html, html)], "capture_id long, url string, canonical_url string, html string, body string")
    cards, found = pages.listing_cards(page), sites.page_addresses(page)
    for df in (cards, found):
        df.explain()
        assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sorted((r["pos"], r["name"], r["website"], r["profile_url"]) for r in cards.collect()) == [(0, "Kelp", "", ""), (1, "Reef", "https://reef.net/", "")]
    assert [(r["method"], r["email"]) for r in found.collect()] == [("visible_text", "tides@reef.net")]
