"""Positions, directory chains, folding, address mining and the discovery stream on
hand-written rows. All pages, names and addresses are made up for the tests."""

from pyspark.sql import functions as F

from leadspark.functions import places
from leadspark.functions.domains import SuffixIndex
from leadspark.operators import directories
from leadspark.operators.ordering import global_rank
from leadspark.sources import captures
from leadspark.streaming.discovery import batch_discoveries

RULES = [("com", "exact"), ("co.uk", "exact"), ("net", "exact")]
CAPTURES = "capture_id long, url string, http_status int, location string, html string, error string, rendered_html string, render_error string, captured_at timestamp"


def _captures(spark, pages):
    rows = [(i, url, status, None, html, None, None, None, None) for i, (url, status, html) in enumerate(pages, 1)]
    return spark.createDataFrame(rows, CAPTURES)


def test_positions_are_dense_with_payload_columns(spark):
    df = spark.range(100_000).select((F.col("id") * 7919 % 100_003).alias("k"), F.repeat(F.lit("x"), 40).alias("payload"), "id")
    ranked = global_rank(df, [F.col("k")], "pos").cache()
    low, high, n, sums = ranked.agg(F.min("pos"), F.max("pos"), F.count_distinct("pos"), F.sum("pos")).first()
    assert (low, high, n, sums) == (1, 100_000, 100_000, 100_000 * 100_001 // 2)
    assert ranked.alias("a").join(ranked.alias("b"), F.col("a.pos") + 1 == F.col("b.pos")).filter("a.k >= b.k").count() == 0


def _card(name):
    return f'<div class="profile-card"><h3><a href="/profile/{name}">{name}</a></h3><a class="website-link" href="https://{name}.com">Visit</a></div>'


def test_card_chains_end_with_repeated_and_empty_pages(spark):
    seeds = spark.createDataFrame([(0, "https://listingatlas.com/agencies/a"), (1, "https://listingatlas.com/agencies/b"), (2, "https://listingatlas.com/agencies/c")], "seed_pos long, url string")
    page = lambda seed, n: f"https://listingatlas.com/agencies/{seed}" + (f"?page={n}" if n > 1 else "")
    pages = [(page("a", 1), 200, _card("one")), (page("a", 2), 200, _card("one")), (page("a", 3), 200, _card("two"))]
    pages += [(page("b", 1), 200, _card("one")), (page("b", 2), 200, "<p>nothing</p>"), (page("b", 3), 200, _card("two"))]
    pages += [(page("c", 1), 200, _card("one")), (page("c", 2), 200, "<script>window.__cf_chl_opt</script>"), (page("c", 3), 200, _card("two"))]
    chosen = captures.read_captures(_captures(spark, pages))
    chains = directories.directory_chains(seeds, chosen)
    assert sorted((r.seed_pos, r.page_no) for r in chains.collect()) == [(0, 1), (0, 2), (1, 1), (1, 2), (2, 1)]


def test_folding_covers_all_of_unicode(spark):
    names = ["Czech　Republic", "\U0001d405rance", "España, ﬁn", "Leeds; U.K.", None, "日本"]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, name string")
    parts = [r.p for r in df.select("i", places.location_parts(F.col("name")).alias("p")).orderBy("i").collect()]
    assert parts == [["czech republic"], ["france"], ["espana", "fin"], ["leeds", "u.k"], [""], [""]]


def test_stream_batch_counts_every_capture_of_a_page(spark):
    suffixes = SuffixIndex(spark.createDataFrame(RULES, "suffix string, kind string"))
    url = "https://studiodex.co.uk/list"
    pages = [(url, 200, '<a href="https://one.com">One</a>'), (url, 200, '<a href="https://two.com">Two</a><a href="https://old.com">Old</a>'), (url, 404, '<a href="https://three.com">3</a>')]
    batch = _captures(spark, pages)
    known = spark.createDataFrame([("old.com",)], "domain string")
    rows = batch_discoveries(batch.union(batch), known, known.limit(0), suffixes, 10).collect()
    assert sorted((r.seq, r.domain) for r in rows) == [(11, "one.com"), (12, "two.com")]
