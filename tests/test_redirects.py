"""Redirect chains against a plain walk, one redirect after another."""

import random

import pytest

from leadspark.operators import sites


def _walk(edges, errors, start, limit, site=None):
    at, refused, error = start, False, start in errors
    for _ in range(limit):
        target, domain = edges.get(at, (at, ""))
        if target == at or (site is None and target == ""):
            break
        if site is not None and (domain == "" or domain != site):
            refused = True
            break
        at = target
        error |= at in errors
    return at, refused, error


@pytest.mark.parametrize("limit", [1, 5, 6, 20])
@pytest.mark.parametrize("same_site", [False, True])
def test_chains_equal_a_plain_walk(spark, limit, same_site):
    rng = random.Random(limit)
    # Made-up pages p0 to p59 of three sites: long chains, circles, self-redirects, dead ends.
    domain = lambda page: "" if page in ("", "p7") else f"site{int(page[1:]) // 25}.com"
    edges = {f"p{i}": f"p{i + 1}" for i in range(24)} | {f"p{i}": f"p{rng.randrange(60)}" for i in range(26, 52)}
    edges |= {"p30": "p31", "p31": "p30", "p33": "p33", "p34": ""}
    edges = {page: (target, domain(target)) for page, target in edges.items()}
    errors = {"p3", "p40", "p55"}
    pages = [f"p{i}" for i in range(58)]
    rows = [(p, i, *edges.get(p, (None, "")), p in errors) for i, p in enumerate(pages)]
    graph = spark.createDataFrame(rows, "canonical_url string, capture_id long, next_url string, next_domain string, fetch_error boolean")
    starts = spark.createDataFrame([(p, p, domain(p)) for p in pages + ["p59"]], "id string, start string, site string")
    chains = sites.redirect_chains(graph, limit, same_site)
    found = {r.id: r for r in sites.walk_redirects(starts, ["id"], graph, chains, "site" if same_site else None).collect()}
    assert len(found) == 59
    for page, row in found.items():
        at, refused, error = _walk(edges, errors & set(pages), page, limit, domain(page) if same_site else None)
        capture = None if refused or at not in pages else pages.index(at)
        assert (row.final_url, row.refused, row.error_on_way, row.capture_id) == (at, refused, error, capture), page
