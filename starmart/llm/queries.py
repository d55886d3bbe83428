"""The operators on stored tables: each job takes ``(spark, folder)`` and covers the whole table.

Where a job reports a digest, it is the SHA-256 of a plain listing, so two runs
or two systems can be compared without moving the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import find_passages, with_contamination
from starmart.llm.nearest import nearest_neighbours
from starmart.llm.ngram_join import near_duplicates
from starmart.llm.packing import pack_documents
from starmart.llm.personal_data import find_personal_data
from starmart.llm.quality import CompressionScore, fit_quality, score_quality
from starmart.llm.secret_scan import find_secrets
from starmart.llm.substring_dedup import remove_repeated_spans
from starmart.llm.token_counts import length_histogram
from starmart.llm.token_shards import write_token_shards
from starmart.llm.tokens import word_vocabulary
from starmart.session import work_dir

#: A document scored below this is rejected.
GOOD_FROM = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that passages of 35 or more repeated words take away, and a digest of the rest."""
    return remove_repeated_spans(_table(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")


def ngram_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near copies (five-word n-grams, similarity 0.8) and its number of links."""
    return near_duplicates(_table(spark, folder, "documents")).select("doc_id", "class_id", "n_links")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens for every context limit."""
    return length_histogram(_table(spark, folder, "documents"), word_vocabulary())


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), word_vocabulary())


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def _span_report(found: DataFrame, column: str, base: tuple[str, ...], *more: Column) -> DataFrame:
    """Counts of the ``base`` kinds, a digest of their spans, all spans, and ``more`` columns."""

    def of(*kinds: str) -> Column:
        return F.filter(column, lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(_listed(of(*base)), 256).alias("base_sha256"), _listed(F.col(column)).alias("spans"), *more)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document."""
    return _span_report(find_secrets(_table(spark, folder, "documents").select("doc_id", "text")), "secrets", ("assign", "access", "hex"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document, and how sure each span is."""
    scores = F.array_join(F.transform("personal", lambda s: s["score"].cast("string")), ",").alias("scores")
    return _span_report(find_personal_data(_table(spark, folder, "documents").select("doc_id", "text")), "personal", ("email", "ip", "card", "phone"), scores)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in passages of 13 words from the benchmark, and the items they come from."""
    found = with_contamination(find_passages(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark")))
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"), "contaminated")


def neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def held_out() -> Column:
    """A fifth of the documents, by id, from which no label is learnt."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_model(documents: DataFrame, spark: SparkSession, folder: str) -> CompressionScore:
    return fit_quality(documents, _table(spark, folder, "labels"), ~held_out())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document, and whether it is kept."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(documents, quality_model(documents, spark, folder))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as shards of token sequences in training order, written to a new folder: where each sequence lies."""
    out = work_dir(spark, "token-shards")
    return write_token_shards(_table(spark, folder, "documents"), out, word_vocabulary()).withColumn("folder", F.lit(out))
