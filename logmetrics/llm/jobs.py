"""Corpus jobs: one function (spark, tables_dir) -> DataFrame per query."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from logmetrics.llm import (
    clusters,
    decontamination,
    embeddings,
    language,
    lines,
    packing,
    passages,
    phrases,
    quality,
    secret_scan,
    shingles,
    suffixes,
    toxicity,
)
from logmetrics.llm.components import cut


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _hex_sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def tokenizer_path() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_path())


def line_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which lines of each document repeat an earlier line, exactly or up to one word."""
    found = lines.repeated_lines(_table(spark, tables_dir, "documents"))
    return found.withColumn("n_removed", F.size("removed").cast("long"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return shingles.similar_documents(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = decontamination.find_benchmark_words(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        _hex_sha256(F.array_join("items", ",")).alias("items_sha256"), (hits > 0).alias("contaminated"), "spans",
    )


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's size and digest without the passages that earlier documents have."""
    found = passages.remove_known_passages(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", _hex_sha256(F.col("kept")).alias("kept_sha256"))


def repeated_text_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's size and digest without the text that occurs twice anywhere."""
    found = suffixes.remove_repeats(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.mine_phrases(_table(spark, tables_dir, "documents"))


def _held_out() -> Column:
    """A fifth of the documents, by their id: they teach nothing and measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from the labelled ones that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    found = language.predict_language(docs, language.train_language_model(docs.where(~_held_out())))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: counts and spans, plain and under encodings."""
    found = secret_scan.scan_documents(_table(spark, tables_dir, "documents"))
    spans = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in secret_scan.KINDS]
    return found.select("doc_id", *counts, _hex_sha256(spans("plain")).alias("base_sha256"), spans("all").alias("spans"))


def vector_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between vectors with a cosine of 0.9 or more; one vector of each group is kept."""
    found = embeddings.near_duplicates(_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of each vector, its squared distance to the centroid and their sums."""
    by_digest = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    placed, centroids = clusters.cluster_vectors(_table(spark, tables_dir, "embeddings"), by_digest)
    placed = cut(placed)
    sums = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())  # a row for each centroid
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    known = [(k, n, sum(sums.values()), digests[k]) for k, n in sums.items()]
    about = spark.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, and whether to keep it."""
    docs = _table(spark, tables_dir, "documents")
    found = quality.score_quality(docs, quality.train_quality(docs, _table(spark, tables_dir, "labels")))
    return found.withColumn("keep", F.coalesce(F.col("score") >= 0.5, F.lit(True)))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, and toxic and of low quality at once."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    junk = ((F.col("toxic") == 1) & (F.col("quality") == 0)).cast("int")
    categories = ["toxic", "toxic_junk"]
    chain = toxicity.train_chain(docs, labels.select("doc_id", "toxic", junk.alias("toxic_junk")), categories)
    found = toxicity.score_toxicity(docs, chain, categories)
    return found.select(
        "doc_id", (F.col("toxic") >= 0.5).alias("toxic"), F.col("toxic").alias("p_toxic"), F.col("toxic_junk").alias("p_toxic_junk")
    )
