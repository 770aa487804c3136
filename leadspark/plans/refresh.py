"""Visiting finished organizations again, to keep their outcomes and addresses current."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..operators import keys, sites
from ..session import cut_lineage
from ..sources.tables import Tables


class Refresh:
    """One refresh run. ``earlier`` is the ledger to bring up to date: ``ledger_pos`` plus
    the text columns; by default that of ``tables``.

    A site of which no page responds keeps its stored outcome, so one that is down for a
    day loses no lead.
    """

    def __init__(self, tables: Tables, earlier: DataFrame | None = None, max_pages: int = sites.DEFAULT_MAX_PAGES):
        self.t = tables
        self.max_pages = max_pages
        self._earlier = earlier if earlier is not None else tables.ledger

    @cached_property
    def current(self) -> DataFrame:
        """One row per organization that isn't suppressed."""
        deduped = keys.dedupe_orgs(self._earlier, self.t.suffixes, order="ledger_pos")
        return cut_lineage(keys.suppress(deduped, self.t.suppression, self.t.suffixes))

    @cached_property
    def outcomes(self) -> DataFrame:
        """Every finished organization: ``ledger_pos``, its old and new status and address,
        the new address's ``source_page`` and whether anything ``changed``."""
        final = self.current.filter(F.col("status").isin(*schemas.FINAL_STATUSES)).withColumnRenamed("ledger_pos", "seq")
        keyed = keys.with_org_key(final, self.t.suffixes)
        # Addresses are scored against the domain of the website that is visited.
        visited = keyed.withColumn("org_key", F.col("__wdom"))
        visit = sites.SiteVisit(visited, self.t.chosen, self.t.suffixes, self.max_pages, index=self.t.chosen_index)
        fresh = visit.outcomes().select("seq", F.col("status").alias("__status"), F.col("email").alias("__email"), F.col("email_source_page").alias("__page"))
        answered = visit.coverage().filter("responded > 0").select("seq")
        fresh = final.join(fresh.join(answered, "seq"), "seq", "left")
        found = F.col("__status") == schemas.EMAIL_FOUND

        def renewed(new: str, old: str):
            return F.when(F.col("__status").isNull(), F.col(old)).when(found, F.col(new)).otherwise(F.lit(""))

        out = fresh.select(
            F.col("seq").alias("ledger_pos"),
            F.col("status").alias("old_status"),
            F.coalesce("__status", "status").alias("new_status"),
            F.col("email").alias("old_email"),
            renewed("__email", "email").alias("new_email"),
            renewed("__page", "email_source_page").alias("source_page"),
        )
        changed = (F.col("new_status") != F.col("old_status")) | (F.col("new_email") != F.col("old_email"))
        return cut_lineage(out.withColumn("changed", changed))

    def new_ledger(self) -> DataFrame:
        """The ledger with the new outcomes: ``ledger_pos`` plus the text columns."""
        fresh = self.outcomes.select("ledger_pos", "new_status", "new_email", "source_page", "changed")
        df = self.current.join(fresh, "ledger_pos", "left")
        return df.select(
            "ledger_pos", "agency", "website", "domain", "country",
            F.coalesce("new_email", "email").alias("email"),
            F.coalesce("source_page", "email_source_page").alias("email_source_page"),
            "source_url", "profile_url",
            F.coalesce("new_status", "status").alias("status"),
            F.when(F.col("changed"), F.lit("Refreshed")).otherwise(F.col("notes")).alias("notes"),
        )
