"""Language identification by Bayesian fusion of evidence.

Three kinds of evidence meet: how likely each language makes the text, which language the
document's markup declares, and which languages its host usually has. How far declarations
can be trusted is measured on the corpus. A host with few documents leans on the hosts of
its address suffix, and these on the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .text_bytes import lower_ascii, slices

#: Three neighbouring bytes fall into so many buckets; a language has one row of them.
BUCKETS = 1 << 14

#: Documents that a prior from the level above counts as.
PRIOR_DOCUMENTS = 10.0

#: A byte is part of three neighbouring triples, so a text counts for a third of its triples.
OVERLAP = 3.0

#: White space, digits and signs count as one separator.
LETTER = np.array([(0x61 <= b <= 0x7A or b >= 0x80) * b for b in range(256)], np.uint32)


def _triples(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice: its first row, the bucket of every triple of bytes with a letter, and the row of each."""
    for first, end, data, offsets in slices(texts):
        if len(data) < 3:
            continue
        codes = LETTER[lower_ascii(data)]
        triple = (codes[:-2] * np.uint32(65_536)) + (codes[1:-1] * np.uint32(256)) + codes[2:]
        row = np.repeat(np.arange(end - first), np.diff(offsets))
        inside = (triple > 0) & (row[:-2] == row[2:])
        yield first, ((triple[inside] * np.uint32(2654435761)) >> np.uint32(18)).astype(np.int64), row[:-2][inside]


def _declared(column: Column) -> Column:
    """The language part of a declaration such as ``en-GB``; null if there is none."""
    code = F.regexp_extract(F.lower(F.trim(column)), "^([a-z]{2,3})([_-].*)?$", 1)
    return F.when(code != "", code)


def train(docs: DataFrame, declared_col: str, text_col: str) -> tuple[list[str], np.ndarray]:
    """The declared languages, and for each the log probability of every bucket, counted over
    all texts that declare it. As large as the number of languages, whatever the corpus."""
    rows = docs.select(_declared(F.col(declared_col)).alias("language"), F.col(text_col).alias("text")).filter("language is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            codes = batch.column(0).dictionary_encode()
            names, code = codes.dictionary.to_pylist(), codes.indices.to_numpy()
            for first, bucket, row in _triples(batch.column(1)):
                both = np.bincount(code[first + row] * BUCKETS + bucket, minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)
                for name, counts in zip(names, both):
                    totals[name] = totals.get(name, 0) + counts
        for name, counts in totals.items():
            there = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(there)), pa.array(there), pa.array(counts[there])], ["language", "bucket", "n"])

    found = rows.mapInArrow(count, "language string, bucket long, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    languages = sorted(found["language"].unique())
    counts = np.full((len(languages), BUCKETS), 0.5)
    counts[np.searchsorted(languages, found["language"]) if languages else [], found["bucket"].astype(int)] += found["n"].astype(float)
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", declared_col: str = "lang", address_col: str = "source", least: float = 0.5) -> DataFrame:
    """Id, ``language``, its probability ``confidence``, and ``accepted`` for every row.

    ``address_col`` holds a URL, a host or any name of the place a document comes from.
    A row is accepted if its text has letters and one language is at least ``least``
    probable. Nulls are missing evidence; texts without letters are judged by the rest, and
    rejected. If no row declares a language, ``language`` is null everywhere. Repeated rows
    are returned as often as they stand there; other columns are ignored.
    """
    languages, table = train(docs, declared_col, text_col)
    kind = docs.schema[id_col].dataType.simpleString()
    if not languages:
        return docs.select(F.col(id_col), F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"), F.lit(False).alias("accepted"))
    shared = docs.sparkSession.sparkContext.broadcast(table.T.astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            likely = np.zeros((batch.num_rows, len(languages)))
            letters = np.zeros(batch.num_rows, np.int64)
            for first, bucket, row in _triples(batch.column("text")):
                n = int(row[-1]) + 1 if len(row) else 0
                letters[first : first + n] = np.bincount(row, minlength=n)
                for i in range(len(languages)):
                    likely[first : first + n, i] = np.bincount(row, table[:, i][bucket], minlength=n)
            values = pa.FixedSizeListArray.from_arrays(likely.ravel() / OVERLAP, len(languages)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "declared", "host")), values, pa.array(letters)], ["id", "declared", "host", "likely", "letters"])

    host = F.regexp_extract(F.lower(F.coalesce(F.col(address_col), F.lit(""))), r"^(?:[a-z][a-z0-9+.-]*://)?([^/:?#]*)", 1)
    rows = docs.select(F.col(id_col).alias("id"), _declared(F.col(declared_col)).alias("declared"), host.alias("host"), F.col(text_col).alias("text"))
    scored = cut_lineage(rows.mapInArrow(score, f"id {kind}, declared string, host string, likely array<double>, letters long"))
    scored = scored.withColumn("suffix", F.regexp_extract("host", r"\.([^.]+)$", 1))
    by_text = F.when(F.col("letters") > 0, F.array_position("likely", F.array_max("likely")).cast("int"))

    # Counts of languages by text: in all, by suffix, by host, and by declaration.
    each = [F.sum(F.when(by_text == i + 1, 1.0).otherwise(0.0)) for i in range(len(languages))]
    hosts = cut_lineage(scored.groupBy("host", "suffix").agg(F.array(*each).alias("n")))
    totals = lambda *keys: hosts.groupBy(*keys).agg(F.array(*(F.sum(F.col("n")[i]) for i in range(len(languages)))).alias("n"))
    corpus = totals().first().n or [0.0] * len(languages)
    corpus = F.array(*(F.lit((n + 1.0) / (sum(corpus) + len(languages))) for n in corpus))
    total = lambda n: F.aggregate(n, F.lit(0.0), lambda a, x: a + x)
    smooth = lambda n, above: F.zip_with(n, above, lambda x, p: (x + PRIOR_DOCUMENTS * p) / (total(n) + PRIOR_DOCUMENTS))
    suffixes = totals("suffix").select("suffix", smooth(F.col("n"), corpus).alias("above"))
    priors = hosts.join(suffixes, "suffix").select("host", smooth(F.col("n"), F.col("above")).alias("prior"))
    declared = scored.filter("declared is not null").groupBy("declared").agg(F.array(*each).alias("said")).collect()
    whole = np.array([r.said for r in declared]).sum(axis=0) if declared else 0
    trust = {r.declared: np.log((np.array(r.said) + 0.5) / (whole + 0.5 * (len(declared) + 1))) for r in declared}
    trusted = F.create_map(*(x for code, row in trust.items() for x in (F.lit(code), F.array(*(F.lit(float(v)) for v in row)))))
    said = F.coalesce(trusted[F.col("declared")], F.array_repeat(F.lit(0.0), len(languages)))

    fused = F.zip_with(F.zip_with("likely", said, lambda a, b: a + b), "prior", lambda a, p: a + F.log(p))
    fused = scored.join(priors, "host").select("id", "letters", fused.alias("fused")).withColumn("most", F.array_max("fused"))
    confidence = 1 / total(F.transform("fused", lambda x: F.exp(x - F.col("most"))))
    named = F.element_at(F.array(*map(F.lit, languages)), F.array_position("fused", F.col("most")).cast("int"))
    result = fused.select(F.col("id").alias(id_col), named.alias("language"), confidence.alias("confidence"), "letters")
    return result.select(id_col, "language", "confidence", ((F.col("letters") > 0) & (F.col("confidence") >= least)).alias("accepted"))
