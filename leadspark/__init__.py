"""Spark jobs that turn captured web pages into a deduplicated table of organizations
and their best published contact address.

Sub-packages:

* ``functions``  column expressions: URL canonicalization, registrable domains,
  address mining and scoring, location matching, and the Arrow-batched HTML pass.
* ``sources``    scans of the raw tables (organizations, seeds, archives, captures)
  and the CSV sink.
* ``operators``  DataFrame-to-DataFrame steps: keys and deduplication, the ledger,
  page extraction, site visits and directory walks.
* ``plans``      end-to-end jobs (discovery, contact extraction) and one entry point
  per report that reads a folder of Parquet tables.
* ``streaming``  Structured Streaming versions of discovery and extraction.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
