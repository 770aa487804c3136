"""A corpus pipeline: documents of known languages, one of each group of near duplicates,
without secrets, mixed by source, and encoded for training.

Each stage takes a session, the documents so far and the folder of all tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.llm.bpe import encode_texts, vocabulary
from leadspark.llm.language import identify_languages
from leadspark.llm.mixing import mix_documents
from leadspark.llm.reports import MIX_SHARE, MIX_WEIGHTS
from leadspark.llm.secrets import find_secrets, redact
from leadspark.llm.shingle_join import near_duplicates
from leadspark.session import cut_lineage


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear, labelled with it. Rows that repeat or lack an id are
    judged each by its own text."""
    row = F.xxhash64("doc_id", "text", "lang", "source")
    found = identify_languages(docs.withColumn("__row", row), id_col="__row").filter("accepted")
    found = found.select("__row", F.col("language").alias("__language")).distinct()
    return docs.withColumn("__row", row).join(found, "__row").withColumn("lang", F.col("__language")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates. Rows without an id
    can't be told apart: they all stay if one of them has no near duplicate with an id."""
    first = near_duplicates(docs).filter("doc_id <=> component_id").select(F.col("doc_id").alias("__first")).distinct()
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("__first")), "left_semi")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    found = find_secrets(docs, out="__secrets")
    text = redact(F.col("text"), F.col("__secrets"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mix_documents(docs, MIX_WEIGHTS, MIX_SHARE)
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs, vocabulary())


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each),
    ("secrets", without_secrets),
    ("mix", mixed_sources),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each writes what the next one reads."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
