"""The work list of the page fetcher: what the next run needs and the capture log lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import urls
from ..operators import directories, pages, sites
from ..sources.tables import Tables
from .extraction import Extraction

#: Why a page is wanted; the first reason that applies is given.
REASONS = ["directory", "outbound", "site", "render"]


def fetch_queue(t: Tables) -> DataFrame:
    """One row per ``url`` to fetch, with the ``reason`` and the number of organizations whose
    visit needs it (``n_orgs``).

    ``directory``: a listing's chain of pages ends there for want of a capture. ``outbound``:
    the links of listed organizations lead there. ``site``: a page that the visit of a pending
    organization takes. ``render``: such a page was fetched, but is too thin to be read without
    a browser, and none has tried. URLs that were tried in vain aren't listed again.
    """
    job = Extraction(t)
    cards = job.run.step("card_pages", lambda: pages.parsed_directory_pages(t.chosen, "card"))
    chains = job.run.step("chains", lambda: directories.directory_chains(t.seeds, t.chosen, parsed=cards, missing=True))
    wanted = chains.filter(F.col("capture_id").isNull()).select(F.col("page_url").alias("url"), F.lit(0).alias("why"), F.lit(None).cast("long").alias("seq"))

    read = chains.filter((F.col("mode") == "card") & F.col("capture_id").isNotNull()).select("capture_id").distinct()
    listed = pages.cards_of(cards.filter("label = 'listings'").join(read, "capture_id", "left_semi")).select("website").distinct()
    links = urls.canonicalize(listed, "website", "start").filter("start <> ''").select("start").distinct()
    ends = sites.walk_redirects(links.withColumn("link", F.col("start")), ["link"], job.graph, sites.redirect_chains(job.graph, directories.MAX_OUTBOUND_REDIRECTS))
    wanted = wanted.unionByName(ends.filter("capture_id is null").select(F.col("final_url").alias("url"), F.lit(1).alias("why"), F.lit(None).cast("long").alias("seq")))

    visited = job.visit(job.pending).selected.filter(~F.col("refused")).select("seq", "final_url", "capture_id")
    wanted = wanted.unionByName(visited.filter("capture_id is null").select(F.col("final_url").alias("url"), F.lit(2).alias("why"), "seq"))
    reached = visited.filter("capture_id is not null")
    # Whether a page is thin is told where it lies, so no page body is shuffled.
    unrendered = t.captures.filter("rendered_html is null and render_error is null").withColumn("canonical_url", F.lit(""))
    thin = pages.choose_page_body(unrendered).filter("needs_render").select("capture_id").distinct()
    wanted = wanted.unionByName(reached.join(thin, "capture_id").select(F.col("final_url").alias("url"), F.lit(3).alias("why"), "seq"))

    # An organization counts once per URL, however many of its pages lead there.
    once = wanted.filter("url <> ''").groupBy("url", "seq").agg(F.min("why").alias("why"))
    queue = once.groupBy("url").agg(F.min("why").alias("why"), F.count("seq").alias("n_orgs"))
    return queue.select("url", F.element_at(F.lit(REASONS), F.col("why") + 1).alias("reason"), "n_orgs")
