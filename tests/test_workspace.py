"""Runs that continue from one another and survive a stop, on a small made-up web."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadspark import schemas
from leadspark.operators import pages, sites
from leadspark.plans import reports
from leadspark.plans.fetching import fetch_queue
from leadspark.sources.tables import Tables

FOUND, NEW, NO_EMAIL = schemas.EMAIL_FOUND, schemas.NEW, schemas.NO_EMAIL


def _count_calls(monkeypatch, module, name):
    """A list that grows by the last argument of each call of a function."""
    calls, function = [], getattr(module, name)

    def counted(*args, **more):
        calls.append(args[-1])
        return function(*args, **more)

    monkeypatch.setattr(module, name, counted)
    return calls


def _capture(number, url, day, html="", status=200, **more):
    row = {"capture_id": number, "url": url, "http_status": status, "location": None, "html": html, "error": None, "rendered_html": None, "render_error": None}
    return (*(row | more).values(), dt.datetime(2026, *day))


@pytest.fixture()
def folder(spark, scratch):
    """Three organizations and an archived one; all names and addresses are made up."""
    texts = ["agency", "website", "domain", "country", "email", "email_source_page", "source_url", "profile_url", "status", "notes"]

    def org(order, name, site, status=NEW, email=""):
        return (order, name, f"https://{site}", site, "Leeds", email, "", "", "", status, "")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")

    captures = [
        _capture(1, "https://alder.com", (1, 5), "<p>info@alder.com</p>"),
        _capture(1, "https://alder.com", (1, 5), "<p>info@alder.com</p>"),
        _capture(2, "https://alder.com", (2, 5), "<p>Write to us by contact form</p>"),
        _capture(3, "https://www.birch.com/", (2, 9), "<a href='mailto:Jane.Doe@birch.com'>contact</a> sales@birch.com"),
        _capture(4, "https://birch.com/about", (2, 9), None, 404),
        _capture(5, "https://cedar.com", (2, 20), "<p>Thin</p>"),
        _capture(6, "https://alder.com", (2, 25), None, 503),
    ]
    stamp = "discovered_at timestamp"
    when = dt.datetime(2026, 1, 1)
    write("captures", captures, "capture_id long, url string, http_status int, location string, html string, error string, rendered_html string, render_error string, captured_at timestamp")
    orgs = [org(1, "Alder", "alder.com"), org(2, "Birch", "birch.com"), org(3, "Cedar", "cedar.com"), org(4, "Old", "old.com"), org(5, "Odd", "odd.com", " new")]
    write("org_records", [(*o, when) for o in orgs], "seq long, " + ", ".join(f"{c} string" for c in texts) + ", " + stamp)
    write("lead_ledger", [(*org(9, "Old", "old.com", FOUND, "info@old.com"), when)], "ledger_pos long, " + ", ".join(f"{c} string" for c in texts) + ", updated_at timestamp")
    write("archived_leads", [(1, "archive/a.csv", "Domain", "old.com", None, None)], "row_id long, file_name string, header string, domain_value string, website_value string, status_value string")
    write("seed_lines", [(1, "seeds.txt", 1, "https://listingatlas.com/agencies/design")], "line_id long, file_name string, line_no int, line string")
    write("suffix_rules", [("com", "exact")], "suffix string, kind string")
    return scratch


def test_page_yield_parses_each_directory_once(spark, folder, monkeypatch):
    parsed = _count_calls(monkeypatch, pages, "parsed_directory_pages")
    assert reports.page_yield(spark, folder).count() == 0
    assert sorted(parsed) == ["card", "link"]


def test_fetch_queue_asks_for_what_is_missing(spark, folder, monkeypatch):
    parsed = _count_calls(monkeypatch, pages, "parsed_card_pages")
    found = {r.url: (r.reason, r.n_orgs) for r in fetch_queue(Tables(spark, folder)).collect()}
    assert len(parsed) == 1
    assert found.pop("https://listingatlas.com/agencies/design") == ("directory", 0)
    thin = {"https://cedar.com", "https://birch.com/about"}
    assert {url for url, why in found.items() if why == ("render", 1)} == thin
    paths = ["/contact", "/contact-us", "/about", "/about-us"]
    missing = {f"https://{site}.com{path}" for site in ("alder", "birch", "cedar") for path in paths} - thin
    assert {url for url, why in found.items() if why == ("site", 1)} == missing
    assert len(found) == len(thin) + len(missing)


def test_lead_evidence_follows_captures_over_time(spark, folder):
    from leadspark.operators import pages
    from leadspark.operators.evidence import lead_evidence
    from leadspark.sources.captures import capture_keys

    t = Tables(spark, folder)
    leads = spark.createDataFrame([(1, "alder.com", " Info@alder.com"), (2, "cedar.com", "jane.doe@birch.com"), (3, "elm.com", "x@elm.com")], "ledger_pos long, domain string, email string")
    found = {r.ledger_pos: r[2:] for r in lead_evidence(leads, pages.page_facts(t.captures), capture_keys(t.captures), t.suffixes).collect()}
    january, february = dt.datetime(2026, 1, 5), dt.datetime(2026, 2, 9)
    assert found == {1: (1, 1, january, january, False), 2: (1, 0, february, february, True), 3: (0, 0, None, None, False)}


def test_stream_writes_changes_once_and_compacts_them(spark, folder, monkeypatch):
    from leadspark.streaming.ledger import LedgerStream

    rows = spark.read.parquet(f"{folder}/org_records.parquet")
    # Birch comes twice, the second time under another number.
    again = rows.filter("seq = 2").withColumn("seq", F.lit(7).cast("long"))
    for n, part in enumerate([rows.filter("seq in (1, 4)"), rows.filter("seq in (2, 5)"), again.unionByName(rows.filter("seq = 3"))]):
        part.coalesce(1).write.mode("append").parquet(f"{folder}/arrivals")
        source, checkpoint, out = f"{folder}/arrivals", f"{folder}/stream", f"{folder}/out"
        # Every part meets a restarted stream.
        stream = LedgerStream(Tables(spark, folder), out, compact_after=2)
        stream.start(source, checkpoint).awaitTermination()
        assert stream.changes.versions() == list(range(1, n + 2))
    expected = {("alder.com", NO_EMAIL, ""), ("birch.com", FOUND, "sales@birch.com"), ("cedar.com", NO_EMAIL, "")}
    standing = lambda: sorted((r.domain, r.status, r.email) for r in stream.ledger().collect())
    assert standing() == sorted(expected)
    assert [[r.seq for r in stream.changes.read(v).collect()] for v in (1, 2, 3)] == [[1], [2], [3]]
    assert stream.compacted.versions() == [0, 2]
    # A replayed batch visits no site and changes nothing.
    monkeypatch.setattr(sites, "SiteVisit", None)
    stream._process(rows, 1)
    stream.compact()
    assert stream.compacted.versions() == [0, 2, 3]
    assert standing() == sorted(expected)
