"""Column expressions on small hand-made rows: URLs, domains, addresses, locations."""

import time

import pyarrow as pa
from pyspark.sql import functions as F

from leadspark.functions import html, places, urls
from leadspark.functions.domains import SuffixIndex, with_value_domain

RULES = [("com", "exact"), ("co.uk", "exact"), ("uk", "exact"), ("net", "exact"), ("ck", "wildcard"), ("www.ck", "exception"), ("agency", "exact"), ("io", "exact")]


def _canon(spark, values, base=None):
    rows = [(i, v, base) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "i int, v string, b string")
    out = urls.canonicalize(df, "v", "c", base="b" if base else None)
    return [r["c"] for r in out.orderBy("i").collect()]


def test_canonical_form_drops_www_tracking_fragment_and_slash(spark):
    got = _canon(spark, ["Http://www.Kelp-Works.IO/en/Jobs/?q=tide&utm_campaign=june&lang=en#apply", "https://www.kelp-works.io/#", "https://kelp-works.io/?fbclid=9"])
    assert got == ["http://kelp-works.io/en/Jobs?q=tide&lang=en", "https://kelp-works.io", "https://kelp-works.io"]


def test_canonical_form_rejects_unsupported_values(spark):
    got = _canon(spark, [None, " \t", "mailto:desk@kelp-works.io?subject=tide", "tel:555-0199", "javascript:history.back()", "ftp://files.kelp-works.io/", "http://kelp-works.io:70000/"])
    assert got == [""] * 7


def test_canonical_form_ports_schemes_and_queries(spark):
    got = _canon(
        spark,
        ["example.com", "http://a.com:80/x/", "https://a.com:443", "https://a.com:8443/p", "https://a.com/?ref=x&gclid=1&b=&c=a b~*", "https://user:pw@A.com/Path"],
    )
    assert got == ["https://example.com", "http://a.com/x", "https://a.com", "https://a.com:8443/p", "https://a.com?b=&c=a+b~%2A", "https://a.com/Path"]


def test_relative_links_resolve_against_the_page(spark):
    got = _canon(spark, ["/contact", "../about/", "team", "//b.com/x", "?page=2"], base="https://www.a.com/dir/page")
    assert got == ["https://a.com/contact", "https://a.com/about", "https://a.com/dir/team", "https://b.com/x", "https://a.com/dir/page?page=2"]


def test_homepage_keeps_scheme_host_and_port(spark):
    df = spark.createDataFrame([("https://www.kelp-works.io:8443/shop/item;v=2?size=xl",), ("HTTP://Reef.net",)], "v string")
    out = urls.canonicalize(df, "v", "c").select(urls.homepage(F.col("c")).alias("h"))
    assert sorted(r["h"] for r in out.collect()) == ["http://reef.net", "https://kelp-works.io:8443"]


def test_numbered_url_replaces_page_and_keeps_other_parameters(spark):
    df = spark.createDataFrame([("https://d.com/l?page=7&sort=a#f",)], "u string")
    got = df.select(urls.numbered_url(F.col("u"), F.lit("3")).alias("n")).first()["n"]
    assert got == "https://d.com/l?sort=a&page=3"


def test_registrable_domains_follow_the_rules(spark):
    index = SuffixIndex(spark.createDataFrame(RULES, "suffix string, kind string"))
    values = [
        "http://shop.north.reef.co.uk:8080/a?b=c",
        "kelp-works.io",
        "WWW.Reef.Net",
        "a.b.foo.ck",
        "a.www.ck",
        "co.uk",
        "10.0.0.1",
        "site.test",
        "",
        None,
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r["d"] for r in with_value_domain(df, "v", "d", index).orderBy("i").collect()]
    assert got == ["reef.co.uk", "kelp-works.io", "reef.net", "b.foo.ck", "www.ck", "", "", "", "", ""]


def test_european_locations(spark):
    rows = [("Porto / Portugal",), ("Tbilisi, Georgia",), ("Hull, U.K.",), ("Hull, UK",), ("Bosnia and Herzegovina",), ("Peru, Norway +4",), ("Reno, NV",), ("  ",), (None,), ("Malmö, SWEDEN",)]
    df = spark.createDataFrame(rows, "c string")
    kept = [r["c"] for r in df.filter(places.is_european(F.col("c"))).collect()]
    assert kept == ["Porto / Portugal", "Tbilisi, Georgia", "Hull, UK", "Peru, Norway +4", "Malmö, SWEDEN"]


def test_country_tag_prefers_the_longest_name(spark):
    rows = [("Offices in Spain and South Africa",), ("Lagos, NIGERIA",), ("nowhere",), ("Indiana",)]
    df = spark.createDataFrame(rows, "c string")
    got = [r["t"] for r in df.select(places.country_tag(F.col("c")).alias("t")).collect()]
    assert got == ["South Africa", "Nigeria", "", ""]


def test_pages_are_handed_on_while_a_batch_is_parsed(monkeypatch):
    parsed = []
    monkeypatch.setattr(html, "parse_page", lambda *args: parsed.append(args[0]))
    page = "x" * (html.PARSED_CHARS // 10)
    out = html.parser().func(iter([pa.array([page] * 105), pa.array([None], pa.string())]))
    assert len(next(out)) == len(parsed) == 10
    assert 10 + sum(map(len, out)) == len(parsed) == 106
