"""Streaming discovery: outside domains found on link-directory pages as their
captures arrive are added to the raw organization table.

Each micro-batch reads only the captures that arrived in it. Its link-directory pages
(2xx, with a body) are parsed, their outside links are reduced to one first sighting
per domain, and domains that are suppressed, already in the raw table or added by an
earlier batch are dropped. The new rows are written as their own table version named
by the batch id; the raw table is the original rows plus every batch version, so a
batch writes its delta only and never rewrites the table. A replayed batch finds its
version already written and adds nothing, and a restart resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..functions import urls
from ..functions.domains import SuffixIndex
from ..operators import keys, pages
from ..operators.ordering import global_rank
from ..session import cut_lineage
from ..sources import files
from ..sources.captures import distinct_captures


def batch_discoveries(batch: DataFrame, known: DataFrame, suppression: DataFrame, suffixes: SuffixIndex, top_seq: int) -> DataFrame:
    """New raw rows from one batch of captures.

    ``known`` holds the ``domain`` values already in the raw table; ``top_seq`` is the
    largest ``seq`` so far. Output: ``seq``, ``agency``, ``website``, ``domain``,
    ``source_url``, ``status`` (New), ``capture_id``.
    """
    # Every capture counts, also several of one URL: each may show other sites.
    captured = distinct_captures(batch.filter(F.col("http_status").between(200, 299)))
    parsed = pages.parsed_link_pages(urls.canonicalize(captured, "url", "canonical_url"))
    found = pages.external_links(parsed, suffixes, by=["capture_id"])
    found = found.join(suppression.select("domain"), "domain", "left_anti").join(known.select("domain"), "domain", "left_anti")
    first = found.groupBy("domain").agg(F.min(F.struct("capture_id", "pos", "page_url", "name", "website")).alias("b"))
    first = first.select("domain", "b.*")
    ranked = global_rank(first, [F.col("capture_id"), F.col("pos"), F.col("domain")], "__r", start=1)
    return ranked.select(
        (F.lit(top_seq) + F.col("__r")).cast("long").alias("seq"),
        F.col("name").alias("agency"),
        "website",
        "domain",
        F.col("page_url").alias("source_url"),
        F.lit(schemas.NEW).alias("status"),
        "capture_id",
    )


class DiscoveryStream:
    """Runs the discovery stream from a folder of capture files into ``out_root``."""

    def __init__(self, spark: SparkSession, org_records: DataFrame, suppression: DataFrame, suffixes: SuffixIndex, out_root: str):
        self.spark = spark
        self.org_records = org_records
        self.suppression = suppression
        self.suffixes = suffixes
        self.table = files.VersionedTable(spark, out_root)
        # Worked out once; every batch looks its domains up in it.
        known = keys.with_org_key(org_records, suffixes).filter(F.col("org_key") != "")
        self._base_keys = cut_lineage(known.select(F.col("org_key").alias("domain")).distinct())
        self._base_top = org_records.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if version in self.table.versions():
            return
        added = self.table.read_all()
        known = self._base_keys
        top = self._base_top
        if added is not None:
            known = known.unionByName(added.select("domain"))
            top = max(top, added.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0])
        new_rows = batch_discoveries(batch, known, self.suppression, self.suffixes, top)
        self.table.write(new_rows.drop("capture_id"), version)

    def start(self, capture_dir: str, checkpoint: str, files_per_batch: int = 1) -> StreamingQuery:
        schema = self.spark.read.parquet(capture_dir).schema
        stream = self.spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(capture_dir)
        link_pages = stream.filter(F.col("html").isNotNull())
        return (
            link_pages.writeStream.foreachBatch(self._process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def added(self) -> DataFrame | None:
        """Rows added by all finished batches."""
        return self.table.read_all()

    def raw_table(self) -> DataFrame:
        """The raw table as it stands: original rows as stored and every added row."""
        columns = ["seq", "agency", "website", "domain", "source_url", "status"]
        base, added = self.org_records.select(*columns), self.added()
        return base if added is None else base.unionByName(added.select(*columns))
