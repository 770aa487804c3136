"""End-to-end jobs on the smallest data folder: properties every result must have."""

import os

import pytest
from pyspark.sql import functions as F

from leadspark import schemas
from leadspark.operators import keys, sites
from leadspark.plans import reports
from leadspark.sources.tables import Tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def ledger(spark, folder):
    return reports.enrich_contacts(spark, folder).cache()


def test_ledger_has_one_row_per_key_and_dense_positions(ledger):
    keyed = ledger.filter(F.col("domain") != "")
    assert keyed.count() == keyed.select("domain").distinct().count()
    n = ledger.count()
    assert sorted(r["pos"] for r in ledger.select("pos").collect()) == list(range(1, n + 1))


def test_best_email_is_the_first_inventory_entry(spark, folder):
    best = reports.best_email(spark, folder)
    inventory = reports.address_inventory(spark, folder)
    first = inventory.select("seq", F.col("candidates")[0]["email"].alias("email"))
    assert best.select("seq", "email").exceptAll(first).count() == 0
    assert best.count() == inventory.count()


def test_discovery_adds_only_unseen_unsuppressed_domains(spark, folder):
    t = Tables(spark, folder)
    raw = reports.discover_sites(spark, folder)
    top = t.org_records.agg(F.max("seq")).first()[0]
    new = raw.filter(F.col("seq") > top)
    assert new.filter(F.col("status") != schemas.NEW).count() == 0
    assert new.count() == new.select("domain").distinct().count()
    known = keys.with_org_key(t.org_records, t.suffixes).select(F.col("org_key").alias("domain"))
    assert new.join(known, "domain").count() == 0
    assert new.join(t.suppression, "domain").count() == 0
    assert raw.count() == t.orgs.count() + new.count()


def test_dedupe_is_stable_under_repartition(spark, folder):
    t = Tables(spark, folder)
    a = keys.dedupe_orgs(t.orgs, t.suffixes)
    b = keys.dedupe_orgs(t.orgs.repartition(5, "agency"), t.suffixes)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_card_chains_end_at_repeats_or_missing_pages(spark, folder):
    chains = reports.directory_chains(spark, folder)
    per_seed = chains.groupBy("seed_pos").agg(F.count("*").alias("n"), F.max("page_no").alias("last"), F.count_distinct("page_url").alias("urls"))
    for row in per_seed.collect():
        assert row["n"] == row["last"] == row["urls"] and row["n"] <= 10


def test_page_budgets_beyond_the_probes_follow_contact_links(spark, folder):
    t = Tables(spark, folder)
    live = t.orgs.filter(F.col("status") != schemas.DUPLICATE)
    pending = keys.pending_orgs(live, t.ledger, t.suffixes)
    visit = sites.SiteVisit(pending, t.chosen, t.suffixes, max_pages=12, index=t.chosen_index)
    selected = visit.selected
    per_site = selected.groupBy("seq").agg(
        F.count("*").alias("n"), F.count_distinct("page_url").alias("urls"), F.max("visit_no").alias("last")
    )
    for row in per_site.collect():
        assert row["n"] == row["urls"] == row["last"] + 1 <= 12
