"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)``: the documents that the stage before
kept, and the folder with the other tables. All but the last return documents,
with every column as it was but for masked text. NULL and empty texts go through
all stages, repeated rows until near duplicates are dropped; an empty table gives
an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import quality
from starmart.llm.decontamination import remove_contaminated
from starmart.llm.ngram_join import drop_near_duplicates
from starmart.llm.packing import pack_documents
from starmart.llm.personal_data import redact_personal_data
from starmart.llm.queries import GOOD_FROM, quality_model
from starmart.llm.tokens import word_vocabulary
from starmart.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality score doesn't reject."""
    return quality.keep_good(docs, quality_model(docs, spark, folder), GOOD_FROM)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't give benchmark items away."""
    return remove_contaminated(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's tokens go in sequences of 2048."""
    return pack_documents(docs, word_vocabulary())


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the stored documents; what each one keeps is written before the next reads it."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs if i == 0 else materialize(docs, "corpus"), folder)
    return docs
