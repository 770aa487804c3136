"""Streaming extraction: organizations are enriched as they arrive and each domain is
finalized once.

Each micro-batch of arriving organization rows runs the extraction job against the ledger
as it stands and writes only its own outcomes, as a version of the table of changes named by
the batch id. The ledger is its last compacted version with all later changes. It is
compacted after every few batches, so a batch's writes don't grow with the ledger.

The ledger is the stream's only state and never expires: a domain with a final outcome is
not pending in later batches, so the first final outcome wins. A replayed batch finds its
version written and changes nothing; ``availableNow`` processes what has arrived and stops.

The chosen capture per URL is computed once, written to the shared folder, and read
by every batch, so a batch costs the site visits of its own organizations only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..operators import keys
from ..operators.ledger import upsert_ledger
from ..plans.extraction import Extraction
from ..sources import files, orgs
from ..sources.tables import Tables

#: Batches whose changes are read beside the compacted ledger before it is compacted again.
COMPACT_AFTER = 20


class LedgerStream:
    """Runs the ledger stream over the tables of one folder into ``out_root``, which has the
    tables ``changes`` and ``compacted``."""

    def __init__(self, tables: Tables, out_root: str, max_pages: int = 5, allow_personal: bool = False, compact_after: int = COMPACT_AFTER):
        self.t = tables
        self.spark = tables.spark
        self.max_pages = max_pages
        self.allow_personal = allow_personal
        self.compact_after = compact_after
        self.changes = files.VersionedTable(self.spark, f"{out_root}/changes")
        self.compacted = files.VersionedTable(self.spark, f"{out_root}/compacted")
        if not self.compacted.versions():
            # The ledger before the first batch, with its keys and without suppressed domains.
            self.compacted.write(Extraction(tables).earlier, 0)

    def _open_changes(self) -> list[int]:
        """Batches that the compacted ledger doesn't have yet."""
        return [v for v in self.changes.versions() if v > self.compacted.versions()[-1]]

    def _latest_changes(self) -> DataFrame | None:
        """Outcomes since the last compaction; of an organization with several, those of
        the latest batch."""
        added = self._open_changes()
        if not added:
            return None
        rows = keys.identity_columns(self.changes.read_all(after=added[0] - 1))
        # An organization without a key is told by its identity.
        own = F.when(F.col("org_key") != "", F.col("org_key")).otherwise(F.col("__ident"))
        newest = F.max("batch").over(Window.partitionBy(own, F.col("org_key") != ""))
        return rows.withColumn("__newest", newest).filter("batch = __newest").drop("__newest", "__ident", "batch")

    def _standing(self) -> DataFrame:
        """Rows of the ledger as it stands, with their keys; outcomes that later ones replaced
        may still be among them, as only final ones are asked for."""
        columns = [*schemas.ORG_TEXT_COLUMNS, *keys.KEY_COLUMNS]
        rows = self.compacted.read().select("ledger_pos", *columns)
        if not self._open_changes():
            return rows
        changed = self.changes.read_all(after=self._open_changes()[0] - 1)
        return rows.unionByName(changed.select(F.col("seq").alias("ledger_pos"), *columns))

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if version in self.changes.versions():
            return
        if len(self._open_changes()) >= self.compact_after:
            self.compact()
        rows, _ = orgs.read_orgs(batch)
        job = Extraction(self.t, self.max_pages, self.allow_personal, orgs=rows, standing=self._standing())
        self.changes.write(keys.rank_inputs(job.outcomes, self.t.suffixes).withColumn("batch", F.lit(version)), version)

    def compact(self) -> None:
        """Write the whole ledger, so that later batches don't read the changes before it."""
        added = self._open_changes()
        if added:
            rows = self.ledger().withColumnRenamed("pos", "ledger_pos")
            self.compacted.write(keys.rank_inputs(rows, self.t.suffixes), added[-1])

    def start(self, org_dir: str, checkpoint: str, files_per_batch: int = 1) -> StreamingQuery:
        schema = self.spark.read.parquet(org_dir).schema
        stream = self.spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(org_dir)
        return (
            stream.writeStream.foreachBatch(self._process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def ledger(self) -> DataFrame:
        """The ledger as it stands: ``pos`` plus the ten text columns."""
        rows, changes = self.compacted.read(), self._latest_changes()
        if changes is None:
            return rows.select(F.col("ledger_pos").alias("pos"), *schemas.ORG_TEXT_COLUMNS)
        return upsert_ledger(rows, changes, self.t.suffixes)
