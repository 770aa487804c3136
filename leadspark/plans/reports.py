"""One entry point per report and job, each reading a folder of Parquet tables.

Every function takes a ``SparkSession`` and the folder holding the raw tables
(``captures``, ``org_records``, ``lead_ledger``, ``archived_leads``, ``seed_lines``,
``suffix_rules``) and returns a DataFrame. Jobs that write (exports, new table
versions) write under the shared folder named by ``spark.checkpoint.dir`` and return
what they wrote, read back.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import emails, places, urls
from ..functions.domains import with_value_domain
from ..functions.urls import strip_ws
from ..operators import directories, keys, ledger, pages, sites
from ..operators.evidence import lead_evidence as _evidence
from ..session import scratch_dir
from ..sources import captures as capture_log
from ..sources import files
from ..sources.tables import Tables
from ..sources.workspace import Run, Workspace
from .discovery import Discovery
from .discovery import first_seen_domains as _first_seen
from .extraction import Extraction
from .fetching import fetch_queue as _fetch_queue
from .monthly import replay
from .refresh import Refresh

# Valid-lead target used by the target report when none is given.
DEFAULT_TARGET = 1000


def _tables(spark: SparkSession, sf_dir: str) -> Tables:
    return Tables(spark, sf_dir)


def _written(spark: SparkSession, job: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as a new version of a table under the run's shared folder and read
    it back."""
    table = files.VersionedTable(spark, scratch_dir(spark, job))
    version = table.write(df)
    return table.read(version)


def _live_orgs(t: Tables) -> DataFrame:
    return t.orgs.filter(F.col("status") != schemas.DUPLICATE)


def _visit(t: Tables, allow_personal: bool = False) -> sites.SiteVisit:
    pending = keys.pending_orgs(_live_orgs(t), t.ledger, t.suffixes)
    return sites.SiteVisit(pending, t.chosen, t.suffixes, allow_personal=allow_personal, index=t.chosen_index)


# Sources -----------------------------------------------------------------------------


def read_seeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _tables(spark, sf_dir).seeds


def read_orgs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _tables(spark, sf_dir).orgs


def quarantined_orgs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Organization rows left out of the strict table because their status is not one
    of the seven statuses: ``seq``, the stored ``status`` and the ``reason``."""
    return _tables(spark, sf_dir).quarantine


def read_suppression(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _tables(spark, sf_dir).suppression


def read_captures(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _tables(spark, sf_dir).chosen


def recapture_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    return capture_log.recapture_census(_tables(spark, sf_dir).captures)


def guard_formulas(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = _tables(spark, sf_dir).org_records.select(*schemas.ORG_COLUMNS)
    return files.guard_formulas(raw)


def write_orgs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ledger as a guarded CSV export; return the file's data rows."""
    t = _tables(spark, sf_dir)
    rows = files.export_rows(t.ledger, "ledger_pos")
    rows = _written(spark, "ledger_rows", rows)
    files.write_csv(rows, scratch_dir(spark, "ledger_csv"))
    return rows.select("row_no", *schemas.CSV_HEADER)


# URLs and domains -------------------------------------------------------------------


def canonicalize_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    pairs = _tables(spark, sf_dir).captures.select("url", F.coalesce(F.col("location"), F.lit("")).alias("location")).distinct()
    pairs = urls.canonicalize(pairs, "url", "canonical_url")
    pairs = urls.canonicalize(pairs, "location", "canonical_location", base="url")
    return pairs.select("url", "location", "canonical_url", "canonical_location")


def assign_domains(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    df = t.org_records.select("seq", "website", "domain")
    df = with_value_domain(df, "website", "website_domain", t.suffixes)
    df = with_value_domain(df, "domain", "stored_domain", t.suffixes)
    return df.select("seq", "website_domain", "stored_domain")


def to_homepages(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = urls.canonicalize(_tables(spark, sf_dir).org_records.select("seq", "website"), "website", "__c")
    return df.select("seq", urls.homepage(F.col("__c")).alias("homepage"))


def same_site_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    edges = t.captures.filter(F.col("location").isNotNull() & (F.col("location") != "")).select("url", "location").distinct()
    edges = urls.resolve(edges.withColumn("__ref", strip_ws(F.col("location"))), "__ref", "url", "__target")
    edges = with_value_domain(edges, "url", "__from", t.suffixes)
    edges = with_value_domain(edges, "__target", "domain", t.suffixes)
    return edges.filter((F.col("domain") != "") & (F.col("domain") == F.col("__from"))).select("url", "location", "domain")


# Organizations, keys and suppression ------------------------------------------------


def suppress(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return keys.suppress(t.org_records, t.suppression, t.suffixes).select("seq")


def suppression_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return keys.suppression_audit(t.org_records, t.suppression, t.suffixes)


def domain_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return keys.domain_groups(t.org_records, t.suffixes)


def dedupe_orgs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The dedupe command: one row per key, written as a new table version."""
    t = _tables(spark, sf_dir)
    deduped = keys.dedupe_orgs(t.orgs, t.suffixes)
    out = _written(spark, "deduped_orgs", deduped)
    return out.select("seq", "agency", "website", "domain", "country", "email", "status", "notes")


def mark_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return keys.mark_duplicates(t.orgs, t.suffixes).select("seq", "domain", "status", "notes")


def pending_orgs(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return keys.pending_orgs(_live_orgs(t), t.ledger, t.suffixes).select("seq", "org_key")


def unseen_orgs(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    found = pages.external_sites(t.chosen, t.suffixes)
    known = keys.with_org_key(t.org_records, t.suffixes).filter(F.col("org_key") != "").select(F.col("org_key").alias("domain")).distinct()
    return found.join(known, "domain", "left_anti").select("page_url", "domain", "pos", "name", "website")


# Locations --------------------------------------------------------------------------


def location_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = _tables(spark, sf_dir).org_records.select("seq", "country")
    raw = raw.filter(~places.is_blank(F.col("country")))
    out = raw.select("seq", F.posexplode(places.location_parts(F.col("country"))).alias("pos", "part"))
    return out.select("seq", F.col("pos").cast("int").alias("pos"), "part")


def filter_europe(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = _tables(spark, sf_dir).org_records.select("seq", "country")
    return raw.filter(places.is_european(F.col("country")))


def tag_countries(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = _tables(spark, sf_dir).org_records.select("seq", "country")
    return raw.select("seq", places.country_tag(F.col("country")).alias("country_tag"))


# Stored addresses -------------------------------------------------------------------


def _stored_addresses(t: Tables) -> DataFrame:
    df = t.lead_ledger.select("ledger_pos", "email", "domain")
    return df.filter(strip_ws(F.coalesce(F.col("email"), F.lit(""))) != "")


def filter_valid_emails(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = _stored_addresses(_tables(spark, sf_dir)).select("ledger_pos", F.lower(strip_ws(F.col("email"))).alias("email"))
    return df.filter(emails.is_valid(F.col("email")))


def classify_emails(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = _stored_addresses(_tables(spark, sf_dir)).select("ledger_pos", F.lower(F.col("email")).alias("email"))
    return df.select("ledger_pos", "email", emails.classify(F.col("email")).alias("email_class"))


def score_emails(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = _stored_addresses(_tables(spark, sf_dir))
    df = df.select("ledger_pos", F.lower(F.col("email")).alias("email"), F.lower(strip_ws(F.col("domain"))).alias("__d"))
    return df.select("ledger_pos", "email", emails.score(F.col("email"), F.col("__d")).alias("score"))


# Page corpus ------------------------------------------------------------------------


def _bodies(t: Tables) -> DataFrame:
    return pages.choose_page_body(t.chosen)


def choose_page_body(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _bodies(_tables(spark, sf_dir)).drop("capture_id")


def deobfuscate_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pages.deobfuscate_text(_bodies(_tables(spark, sf_dir)))


def mine_emails(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return pages.mine_captures(t.captures, t.chosen_index, t.suffixes).drop("domain")


def drop_personal(spark: SparkSession, sf_dir: str, allow_personal: bool = False) -> DataFrame:
    t = _tables(spark, sf_dir)
    mined = pages.mine_captures(t.captures, t.chosen_index, t.suffixes, allow_personal=True).drop("domain")
    return mined if allow_personal else mined.filter(F.col("email_class") != emails.PERSONAL)


def mailto_emails(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return pages.method_candidates(_bodies(t), t.suffixes, "mailto")


def visible_text_emails(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return pages.method_candidates(_bodies(t), t.suffixes, "visible_text")


def json_ld_emails(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return pages.method_candidates(_bodies(t), t.suffixes, "json_ld")


def contact_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return pages.contact_links(_bodies(t), t.suffixes)


def best_inbox_per_org(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each distinct unsuppressed organization, the best address over every
    captured page of its registrable domain.

    Pages are matched to organizations by domain with one equi-join. A shared host
    makes one domain hold many organizations and many pages, so candidates are first
    reduced per (domain, address) and only then joined to the organizations.
    """
    t = _tables(spark, sf_dir)
    live = _live_orgs(t)
    orgs = keys.suppress(keys.dedupe_orgs(live, t.suffixes), t.suppression, t.suffixes)
    orgs = orgs.filter(F.col("domain") != "").select(F.col("domain").alias("org_key"), "agency")
    # Pages are scored against their own registrable domain, which is the key they
    # are matched to, so the page score is the organization score.
    mined = pages.mine_captures(t.captures, t.chosen_index, t.suffixes).withColumnRenamed("domain", "__pdom")
    per_domain = mined.groupBy("__pdom", "email").agg(F.max("score").alias("score"))
    cands = per_domain.join(orgs, F.col("__pdom") == F.col("org_key"))
    best = cands.groupBy("org_key").agg(
        F.min_by(F.struct("agency", "email", "score"), F.struct((-F.col("score")).alias("s"), F.col("email").alias("e"))).alias("b")
    )
    return best.select("org_key", "b.agency", "b.email", F.col("b.score").cast("int").alias("score"))


# Directories ------------------------------------------------------------------------


def numbered_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return directories.numbered_pages(_tables(spark, sf_dir).seeds)


def next_page_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pages.next_page_edges(_tables(spark, sf_dir).chosen)


def triage_directory_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pages.triage_directory_pages(_tables(spark, sf_dir).chosen)


def listing_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pages.listing_cards(_tables(spark, sf_dir).chosen)


def external_sites(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return pages.external_sites(t.chosen, t.suffixes)


def locate_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return pages.locate_links(t.chosen, t.suffixes)


def resolve_outbound(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    cards = pages.listing_cards(t.chosen).filter(F.col("website") != "")
    graph = sites.redirect_graph(t.chosen_index, t.suffixes)
    return directories.resolve_outbound(cards, graph).select("page_url", "pos", "final_url")


def directory_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return directories.directory_chains(t.seeds, t.chosen).select("seed_pos", "page_no", "page_url", "capture_id")


def cut_repeated_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return directories.cut_repeated_pages(t.seeds, t.chosen)


def first_seen_domains(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _first_seen(_tables(spark, sf_dir))


def sequence_orgs(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    first = _first_seen(t)
    return ledger.sequence_after(first, t.org_records, ["seed_pos", "page_no", "pos"]).select("domain", "new_seq")


def discovery_quota(spark: SparkSession, sf_dir: str, limit: int | None = directories.DEFAULT_LIMIT) -> DataFrame:
    first = _first_seen(_tables(spark, sf_dir))
    return directories.quota(first, limit)


def page_yield(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    link, card = Discovery(t, "link"), Discovery(t, "card")
    chains = link.chains.unionByName(card.chains)
    found = link.found.select("seed_pos", "page_no").unionByName(card.found.select("seed_pos", "page_no"))
    return directories.page_yield(chains, found, directories.quota(link.first_seen_domains()))


def append_discoveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link-directory discoveries appended to the raw table, written as a new version."""
    return Discovery(_tables(spark, sf_dir), "link").raw_table()


def _run(t: Tables, workspace: str | None, job: str, **parameters) -> Run:
    """The run that does a job: in a workspace it goes on from the organizations of the last
    run, and takes up again the same job if that was stopped."""
    if workspace is None:
        return Run(Workspace(t.spark))
    run = Workspace(t.spark, workspace).next_run(f"{job} {json.dumps(parameters)}")
    raw = run.before("raw_orgs")
    if raw is not None:
        t.replace_orgs(raw)
    return run


def _earlier_ledger(t: Tables, run: Run) -> DataFrame:
    written = run.before("ledger")
    return t.ledger if written is None else written.select(F.col("pos").alias("ledger_pos"), *schemas.ORG_TEXT_COLUMNS)


def _discover(spark: SparkSession, folder: str, mode: str, max_pages: int, limit: int | None, europe_only: bool, workspace: str | None) -> DataFrame:
    t = _tables(spark, folder)
    run = _run(t, workspace, f"discover {mode}", max_pages=max_pages, limit=limit, europe_only=europe_only)
    raw = Discovery(t, mode, max_pages, limit, europe_only, run).raw_table()
    run.finish()
    return raw


def discover_sites(spark: SparkSession, sf_dir: str, max_pages: int = directories.DEFAULT_MAX_PAGES, limit: int | None = directories.DEFAULT_LIMIT, europe_only: bool = False, workspace: str | None = None) -> DataFrame:
    """New organizations of the link directories, added to the raw table. That and the yield
    of each page (``link_page_yield``) are written to the ``workspace``."""
    return _discover(spark, sf_dir, "link", max_pages, limit, europe_only, workspace)


def discover_listings(spark: SparkSession, sf_dir: str, max_pages: int = directories.DEFAULT_MAX_PAGES, limit: int | None = directories.DEFAULT_LIMIT, europe_only: bool = False, workspace: str | None = None) -> DataFrame:
    """New organizations of the card directory, added to the raw table. That and the yield of
    each page (``card_page_yield``) are written to the ``workspace``."""
    return _discover(spark, sf_dir, "card", max_pages, limit, europe_only, workspace)


# Site visits ------------------------------------------------------------------------


def probe_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sites.probe_pages(_visit(_tables(spark, sf_dir)).rooted)


def follow_site_redirects(spark: SparkSession, sf_dir: str) -> DataFrame:
    v = _visit(_tables(spark, sf_dir))
    return sites.follow_site_redirects(sites.probe_pages(v.rooted), v.rooted, v.graph, v.chains)


def select_site_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _visit(_tables(spark, sf_dir)).selected.select("seq", "visit_no", "page_url", "capture_id")


def site_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _visit(_tables(spark, sf_dir)).candidates


def best_email(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _visit(_tables(spark, sf_dir)).best().select("seq", "email", "score", "source_page", "n_candidates")


def personal_opt_in_best_email(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _visit(_tables(spark, sf_dir), allow_personal=True).best().select("seq", "email", "email_class", "score")


def address_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sites.address_inventory(_visit(_tables(spark, sf_dir)).candidates)


def crawl_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _visit(_tables(spark, sf_dir)).coverage()


def site_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = _visit(_tables(spark, sf_dir)).outcomes()
    return out.select("seq", "website", "domain", "email", "email_source_page", "status", "notes")


def until_target(spark: SparkSession, sf_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    t = _tables(spark, sf_dir)
    outcomes = _visit(t).outcomes()
    return ledger.until_target(outcomes, ledger.count_valid(t.ledger, t.suffixes), target)


# Ledger -----------------------------------------------------------------------------


def valid_leads(spark: SparkSession, sf_dir: str, limit: int | None = None, homepages: bool = True) -> DataFrame:
    t = _tables(spark, sf_dir)
    return ledger.valid_leads(t.ledger, t.suffixes, limit=limit, homepages=homepages)


def moved_sites(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Organization websites that now redirect to another domain, and whether it is known."""
    t = _tables(spark, sf_dir)
    return sites.moved_sites(t.orgs, t.org_records.select("domain", "website"), t.chosen_index, t.suffixes)


def directory_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per directory listing and per directory, how many organizations it showed and how many
    became leads: which ones are worth reading again."""
    t = _tables(spark, sf_dir)
    return directories.directory_funnel(t.orgs, t.ledger, t.suppression, t.suffixes)


def _export(t: Tables, leads: DataFrame, path: str) -> DataFrame:
    """Write valid leads as a CSV export under ``path``; return its data rows."""
    rows = _written(t.spark, "valid_lead_rows", files.export_rows(leads, "ledger_pos"))
    files.write_csv(rows, path)
    return rows.select("row_no", *schemas.CSV_HEADER)


def export_valid_leads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the valid-lead CSV export; return its data rows."""
    t = _tables(spark, sf_dir)
    return _export(t, ledger.valid_leads(t.ledger, t.suffixes), scratch_dir(spark, "valid_leads_csv"))


def ledger_status_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ledger.status_counts(_tables(spark, sf_dir).lead_ledger)


def validate_orgs(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return ledger.validate_orgs(t.lead_ledger, t.suffixes)


def upsert_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Outcomes of every pending organization upserted into the ledger, written as a
    new version."""
    t = _tables(spark, sf_dir)
    outcomes = _visit(t).outcomes()
    return _written(spark, "ledger", ledger.upsert_ledger(t.ledger, outcomes, t.suffixes))


def _extract(t: Tables, run: Run, job: Extraction, export_to: str | None) -> DataFrame:
    """Do an extraction; write its counts, the rows it couldn't read and, if asked, the valid
    leads as CSV. Returns the new ledger."""
    written = job.new_ledger()
    job.summary()
    run.step("quarantine", lambda: t.quarantine)
    if export_to is not None:
        _export(t, ledger.valid_leads(written.withColumnRenamed("pos", "ledger_pos"), t.suffixes), export_to)
    run.finish()
    return written


def enrich_contacts(spark: SparkSession, sf_dir: str, max_pages: int = sites.DEFAULT_MAX_PAGES, allow_personal: bool = False, europe_only: bool = False, target: int | None = None, export_to: str | None = None, workspace: str | None = None) -> DataFrame:
    """Contact extraction for all pending organizations; returns the new ledger. With
    ``export_to``, its valid leads are also written as CSV under that new folder.

    In a ``workspace``, a shared folder, the job goes on from the organizations and the ledger
    of the last run there, and one that was stopped is taken up where it was.
    """
    t = _tables(spark, sf_dir)
    run = _run(t, workspace, "enrich", max_pages=max_pages, allow_personal=allow_personal, europe_only=europe_only, target=target)
    return _extract(t, run, Extraction(t, max_pages, allow_personal, europe_only, target, earlier=_earlier_ledger(t, run), run=run), export_to)


def enrich_contacts_europe(spark: SparkSession, sf_dir: str) -> DataFrame:
    return enrich_contacts(spark, sf_dir, europe_only=True)


def run_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Extraction(_tables(spark, sf_dir)).summary()


def build_leads(spark: SparkSession, sf_dir: str, max_pages: int = directories.DEFAULT_MAX_PAGES, limit: int | None = directories.DEFAULT_LIMIT, europe_only: bool = False, target: int | None = None, site_pages: int = sites.DEFAULT_MAX_PAGES, allow_personal: bool = False, export_to: str | None = None, workspace: str | None = None) -> DataFrame:
    """Card-directory discovery, then contact extraction on the new raw table.
    ``max_pages`` bounds a directory listing, ``site_pages`` an organization's site."""
    t = _tables(spark, sf_dir)
    run = _run(t, workspace, "build", max_pages=max_pages, limit=limit, europe_only=europe_only, target=target, site_pages=site_pages, allow_personal=allow_personal)
    raw = Discovery(t, "card", max_pages, limit, europe_only, run).raw_table()
    return _extract(t, run, Extraction(t, site_pages, allow_personal, europe_only, target, orgs=raw, earlier=_earlier_ledger(t, run), run=run), export_to)


def seeds_to_leads(spark: SparkSession, sf_dir: str, workspace: str | None = None) -> DataFrame:
    """From the seeds to valid leads: card directories, then link directories, then contact
    extraction over all that was found, then the CSV export.

    The yield of each directory page and the counts of the run are written beside the
    ledger.
    """
    t = _tables(spark, sf_dir)
    run = _run(t, workspace, "seeds to leads")
    for mode, out in (("card", "card_orgs"), ("link", "raw_orgs")):
        t.replace_orgs(Discovery(t, mode, limit=None, run=run, out=out).raw_table())
    written = _extract(t, run, Extraction(t, earlier=_earlier_ledger(t, run), run=run), scratch_dir(spark, "valid_leads_csv"))
    leads = ledger.valid_leads(written.withColumnRenamed("pos", "ledger_pos"), t.suffixes)
    return leads.select("agency", "website", "domain", "country", "email", "email_source_page", "source_url", "profile_url")


def monthly_runs(spark: SparkSession, sf_dir: str, workspace: str | None = None) -> DataFrame:
    """The first half of 2026 as monthly runs, each over the captures so far and on top of the
    last run's tables: what every run changed in the ledger."""
    ends = [f"2026-{month:02}-01 00:00:00 UTC" for month in range(2, 7)]
    return replay(Workspace(spark, workspace), _tables(spark, sf_dir), [*ends, None])


def fetch_queue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """URLs that the next discovery or extraction needs and the capture log lacks."""
    return _fetch_queue(_tables(spark, sf_dir))


def lead_evidence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where and when the address of every valid lead was published, and whether it still is."""
    t = _tables(spark, sf_dir)
    leads = ledger.valid_leads(t.ledger, t.suffixes, homepages=False)
    return _evidence(leads, pages.page_facts(t.captures), capture_log.capture_keys(t.captures), t.suffixes)


def refresh_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Visit finished organizations again and write the ledger with today's outcomes;
    returns what became of each."""
    job = Refresh(_tables(spark, sf_dir))
    _written(spark, "ledger", job.new_ledger())
    return job.outcomes


# Reference SQL (DuckDB, over the raw tables registered as views) for reports whose
# result can be stated in plain SQL; tests compare the reports with it.

# White space trimmed from both ends of text fields: space, tab, LF, VT, FF, CR.
_TRIM = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

LEDGER_STATUS_COUNTS_SQL = "SELECT status, count(*) AS n FROM lead_ledger GROUP BY status"

READ_SEEDS_SQL = f"""
WITH l AS (SELECT file_name, line_no, trim(line, {_TRIM}) AS url FROM seed_lines),
f AS (
  SELECT url, file_name, line_no, row_number() OVER (PARTITION BY url ORDER BY file_name, line_no) AS r
  FROM l WHERE url <> '' AND NOT starts_with(url, '#')
)
SELECT row_number() OVER (ORDER BY file_name, line_no, url) - 1 AS seed_pos, url FROM f WHERE r = 1
"""


def _guarded(c: str) -> str:
    starts = "('=', '+', '-', '@', chr(9), chr(13))"
    return f"CASE WHEN left(coalesce({c}, ''), 1) IN {starts} THEN chr(39) || {c} ELSE coalesce({c}, '') END AS {c}"


GUARD_FORMULAS_SQL = "SELECT seq, " + ", ".join(c if c == "status" else _guarded(c) for c in schemas.ORG_TEXT_COLUMNS) + " FROM org_records"

READ_ORGS_SQL = (
    "SELECT seq, "
    + ", ".join(c if c == "status" else f"trim(coalesce({c}, ''), {_TRIM}) AS {c}" for c in schemas.ORG_TEXT_COLUMNS)
    + " FROM org_records WHERE status IN ('New', 'Email_Found', 'No_Email', 'Website_Unreachable', 'Timeout', 'Duplicate', 'Skipped')"
)

_LOCAL = "split_part(split_part(email, '@', 1), '+', 1)"
_OTHER_ROLES = "('accounts', 'admin', 'billing', 'careers', 'enquiries', 'help', 'jobs', 'marketing', 'media', 'partnerships', 'press', 'reception')"

CLASSIFY_EMAILS_SQL = f"""
WITH e AS (SELECT ledger_pos, lower(email) AS email FROM lead_ledger WHERE trim(email, {_TRIM}) <> '')
SELECT ledger_pos, email,
  CASE WHEN {_LOCAL} IN ('hello', 'info', 'contact', 'sales', 'support', 'office', 'team', 'business') OR {_LOCAL} IN {_OTHER_ROLES} THEN 'ROLE'
       WHEN regexp_full_match({_LOCAL}, '[A-Za-z]{{2,}}([._-][A-Za-z]{{2,}})+') THEN 'PERSONAL'
       ELSE 'UNKNOWN' END AS email_class
FROM e
"""

SCORE_EMAILS_SQL = f"""
WITH e AS (SELECT ledger_pos, lower(email) AS email, lower(trim(domain, {_TRIM})) AS d FROM lead_ledger WHERE trim(email, {_TRIM}) <> '')
SELECT ledger_pos, email,
  CAST(CASE {_LOCAL} WHEN 'hello' THEN 100 WHEN 'info' THEN 95 WHEN 'contact' THEN 90 WHEN 'sales' THEN 85
       WHEN 'support' THEN 80 WHEN 'office' THEN 75 WHEN 'team' THEN 70 WHEN 'business' THEN 65
       ELSE CASE WHEN {_LOCAL} IN {_OTHER_ROLES} THEN 50 ELSE 10 END END
   + CASE WHEN d <> '' AND split_part(email, '@', -1) = d THEN 25 ELSE 0 END AS INTEGER) AS score
FROM e
"""

FILTER_VALID_EMAILS_SQL = f"""
WITH e AS (SELECT ledger_pos, lower(trim(email, {_TRIM})) AS email FROM lead_ledger WHERE trim(email, {_TRIM}) <> '')
SELECT ledger_pos, email FROM e
WHERE regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{{2,63}}')
  AND length(email) <= 254
  AND split_part(email, '@', 1) NOT IN ('noreply', 'no-reply', 'do-not-reply')
  AND NOT starts_with(email, 'noreply+') AND NOT starts_with(email, 'no-reply+')
  AND split_part(email, '@', -1) NOT IN ('example.com', 'example.org', 'example.net', 'test.com', 'domain.com', 'email.com')
  AND NOT regexp_matches(email, '[.](png|jpg|jpeg|gif|svg|webp|ico)$')
  AND strpos(email, '..') = 0
  AND NOT starts_with(split_part(email, '@', -1), '.')
"""

QUARANTINED_ORGS_SQL = """
SELECT seq, status,
  CASE WHEN status IS NULL THEN 'missing status' ELSE 'invalid status: ' || CAST(to_json([status]) AS VARCHAR) END AS reason
FROM org_records
WHERE status IS NULL OR status NOT IN ('New', 'Email_Found', 'No_Email', 'Website_Unreachable', 'Timeout', 'Duplicate', 'Skipped')
"""

REFERENCE_SQL: dict[str, str] = {
    "quarantined_orgs": QUARANTINED_ORGS_SQL,
    "ledger_status_counts": LEDGER_STATUS_COUNTS_SQL,
    "read_seeds": READ_SEEDS_SQL,
    "guard_formulas": GUARD_FORMULAS_SQL,
    "read_orgs": READ_ORGS_SQL,
    "classify_emails": CLASSIFY_EMAILS_SQL,
    "score_emails": SCORE_EMAILS_SQL,
    "filter_valid_emails": FILTER_VALID_EMAILS_SQL,
}
