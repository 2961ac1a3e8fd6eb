"""The corpus operators applied to whole tables: ``query(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder with one Parquet dataset per table, ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.llm import (
    bpe,
    centroids,
    decontamination,
    language_model,
    lines,
    pages,
    quality,
    repeats,
    sentence_pieces,
    toxicity,
    vectors,
)
from matricula.llm import near_duplicates as near
from matricula.llm.samples import fold, labelled_texts


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of ``tables_dir``, which may lie in any store that Spark reads."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped where 85 % of their three-word shingles agree."""
    return near.near_duplicates(read(spark, tables_dir, "documents"), width=3, percent=85)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count and digests of its ids and of its decoded text."""
    return bpe.encoding_digests(read(spark, tables_dir, "documents"), bpe.read_definition())


def documents_in_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count and digests, by the ranks of a byte-level vocabulary."""
    return sentence_pieces.encoding_digests(read(spark, tables_dir, "documents"), sentence_pieces.read_ranks())


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster among eight, with a digest of the cluster's centroid."""
    found = centroids.cluster_vectors(read(spark, tables_dir, "embeddings"), clusters=8, rounds=10, dimensions=64)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from labelled documents of three folds in four."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    seen = labels.where(fold("doc_id", 4) != 2)
    model = quality.fit_quality(*labelled_texts(docs, seen, "quality", per_class=3000, most_bytes=20_000))
    return _scored(quality.score_quality(docs, model), fold("doc_id", 4) == 2, 0.7)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labelled documents of four folds in five."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    seen = labels.where(fold("doc_id", 5) != 0)
    model = toxicity.fit_toxicity(*labelled_texts(docs, seen, "toxic", per_class=1500, most_bytes=20_000))
    return _scored(toxicity.score_toxicity(docs, model), fold("doc_id", 5) == 0, 0.5)


def _scored(scores: DataFrame, held_out: Column, least: float) -> DataFrame:
    return scores.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document after removing the 35-word passages that occur elsewhere too."""
    kept = repeats.remove_repeated_passages(read(spark, tables_dir, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of one label that point almost the same way."""
    return vectors.link_vectors(read(spark, tables_dir, "embeddings"), cosine=0.98)


def main_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_main_text(read(spark, tables_dir, "pages"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, learnt from four folds in five."""
    docs = read(spark, tables_dir, "documents")
    seen = docs.where(F.coalesce(fold("doc_id", 5) != 1, F.lit(True)))
    return language_model.score_texts(docs, seen).withColumn(
        "held_out", F.coalesce(fold("doc_id", 5) == 1, F.lit(False)))


def without_similar_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document after removing lines that resemble an earlier line of the corpus."""
    return lines.drop_similar_lines(read(spark, tables_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def documents_with_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of documents and the benchmark items found in them."""
    return decontamination.benchmark_matches(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
