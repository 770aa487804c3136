"""Access to the raw tables of one data folder and the views every job starts from."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.domains import SuffixIndex
from ..session import cut_lineage
from . import captures, orgs, seeds, suppression


class Tables:
    """The Parquet tables under one folder, read lazily, plus the suffix index built
    from its ``suffix_rules`` table once per run.

    The derived views (strict organization rows, the chosen capture per URL, the
    suppression list, the seeds) are built once per instance so that one job reuses
    the same logical plan wherever it needs them.
    """

    def __init__(self, spark: SparkSession, root: str, captured_before: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.captured_before = captured_before

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    @property
    def captures(self) -> DataFrame:
        """The capture log, up to ``captured_before`` where one is given."""
        log = self.read("captures")
        if self.captured_before is None:
            return log
        return log.filter(F.col("captured_at") < F.lit(self.captured_before).cast("timestamp"))

    @cached_property
    def org_records(self) -> DataFrame:
        return self.read("org_records")

    def replace_orgs(self, orgs: DataFrame) -> None:
        """Go on with a newer version of the organization table."""
        self.org_records = orgs
        self.__dict__.pop("_orgs", None)

    @property
    def lead_ledger(self) -> DataFrame:
        return self.read("lead_ledger")

    @property
    def archived_leads(self) -> DataFrame:
        return self.read("archived_leads")

    @property
    def seed_lines(self) -> DataFrame:
        return self.read("seed_lines")

    @cached_property
    def suffixes(self) -> SuffixIndex:
        return SuffixIndex(self.read("suffix_rules"))

    @cached_property
    def _orgs(self) -> tuple[DataFrame, DataFrame]:
        return orgs.read_orgs(self.org_records)

    @property
    def orgs(self) -> DataFrame:
        """Valid organization rows in the strict schema."""
        return self._orgs[0]

    @property
    def quarantine(self) -> DataFrame:
        """Organization rows with an invalid status, with the reason."""
        return self._orgs[1]

    @cached_property
    def ledger(self) -> DataFrame:
        return orgs.ledger_rows(self.lead_ledger)

    @cached_property
    def chosen_index(self) -> DataFrame:
        """One chosen capture per canonical URL, without page bodies.

        Written once to the shared folder: every job reads it several times (redirect
        graph, page choices, directory pages), and the deduplicating shuffle over the
        whole capture log should run once. Bodies are not copied.
        """
        return cut_lineage(captures.chosen_index(self.captures))

    @cached_property
    def chosen(self) -> DataFrame:
        """The chosen captures with their bodies, attached from the log only for the
        rows a job keeps (filters on the index side run before the attach)."""
        return captures.with_bodies(self.chosen_index, self.captures)

    @cached_property
    def suppression(self) -> DataFrame:
        """Suppressed domains, written once: every job probes them several times."""
        return cut_lineage(suppression.read_suppression(self.archived_leads, self.suffixes))

    @cached_property
    def seeds(self) -> DataFrame:
        return seeds.read_seeds(self.seed_lines)
