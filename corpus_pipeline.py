"""The corpus pipeline: from raw documents to packed training sequences, each stage written before the next reads it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainwatch.llm import jobs
from drainwatch.llm.contamination import find_benchmark_passages, is_contaminated
from drainwatch.llm.near_duplicates import drop_near_duplicates
from drainwatch.llm.packing import pack_documents
from drainwatch.llm.personal_data import mask_personal_data
from drainwatch.llm.toxicity import toxicity_score
from drainwatch.session import output_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity model scores at its threshold or above; it learns from the labelled ones."""
    labels = jobs.read(spark, data_dir, "labels").where(~jobs.held_out(5, 0))
    model = jobs.fit_toxicity_model(docs, labels)
    return docs.where(toxicity_score(model, F.col("text")) < 0.5)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are passages of benchmark items."""
    found = find_benchmark_passages(docs, jobs.read(spark, data_dir, "benchmark"))
    return found.where(~is_contaminated(F.col("benchmark_hits"))).select(docs.columns)


def mask_people(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the token ids of what is left into sequences of 4,096."""
    return pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_people),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder. Each run writes its stages to a new folder of its own."""
    folder = output_path(spark, f"corpus/{uuid.uuid4().hex}")
    docs = jobs.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
