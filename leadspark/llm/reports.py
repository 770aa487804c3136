"""One function per report over a folder of corpus tables; each takes a session and the folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .bit_slices import top_products
from .bpe import decode_ids, encode_texts, vocabulary
from .chat import digest_examples, prefix_examples
from .conversation_repair import apply_repairs, digest_turns, mark_faults, plan_repairs
from .filter_audit import document_cells, filter_interactions
from .language import identify_languages
from .licences import licence_notices
from .line_index import drop_common_lines
from .mixing import mix_sizes
from .quality import rate_quality
from .secrets import FORMS, find_secrets
from .shingle_join import near_duplicates
from .small_world import nearest_neighbours

#: Weights that sources take in turn, and the mix's size as a share of all words.
MIX_WEIGHTS, MIX_SHARE = [3, 1, 2], 1.5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows found for every fiftieth embedding, by cosine."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest integer inner products for every fiftieth embedding."""
    return top_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, with its probability."""
    return identify_languages(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of 150% of the corpus takes of every document."""
    return mix_sizes(_table(spark, folder, "documents"), MIX_WEIGHTS, MIX_SHARE)


def duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near duplicates that every document belongs to."""
    return near_duplicates(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of their places, and
    the places of all that was found, as ``kind:start:end``."""
    found = find_secrets(_table(spark, folder, "documents"), out="secrets")
    names = F.array(*(F.lit(name) for name, *_ in FORMS), F.lit("random"))
    known = F.filter("secrets", lambda s: s["kind"] < len(FORMS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def counted(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    counts = [counted(kind).alias(f"n_{name}") for kind, (name, *_) in enumerate(FORMS)]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document: places of the phrases that name a licence, and the
    labels of these and of all notices."""
    found = licence_notices(_table(spark, folder, "documents"))
    phrases = F.filter("hits", lambda h: h["phrase"])
    starts = F.transform(phrases, lambda h: h["start"])
    labels = lambda hits: F.array_join(F.array_sort(F.array_distinct(F.transform(hits, lambda h: h["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("hits")).alias("labels"),
        F.coalesce(F.array_max(F.transform("hits", lambda h: h["cover"])), F.lit(0.0)).alias("score"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's tokens, and a digest of the text they decode to."""
    content = vocabulary()
    decoded = decode_ids(encode_texts(_table(spark, folder, "documents"), content), content)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations into examples and read them back: sizes and digests of all turns
    and of the text to train on."""
    return digest_examples(prefix_examples(conversations))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled good and harmless."""
    trusted = _table(spark, folder, "labels").filter("quality = 1 and toxic = 0")
    return rate_quality(_table(spark, folder, "documents"), trusted)


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each language of the documents, in every order."""
    found = filter_interactions(document_cells(_table(spark, folder, "documents"), _table(spark, folder, "labels")))
    return found.withColumn("filter_order", F.array_join("filter_order", ""))


def conversation_repairs(conversations: DataFrame) -> DataFrame:
    """Faults of every conversation, its cheapest repair, and a digest of the repaired turns."""
    marked = mark_faults(conversations)
    plans = cut_lineage(plan_repairs(marked))
    digests = digest_turns(apply_repairs(marked, plans)).withColumnRenamed("conv", "__conv")
    found = plans.drop("edits").join(digests, F.col("conv").eqNullSafe(F.col("__conv")), "left").drop("__conv")
    return found.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))).withColumnRenamed("conv", "conv_id")


def kept_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, those dropped because ten documents share them, and a digest of the rest."""
    kept = drop_common_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
