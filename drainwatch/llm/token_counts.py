"""Token counts with a digest cache: a text is encoded once per tokenizer version, whoever asks and however often."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drainwatch.llm.tokenizing import encoder, file_digest
from drainwatch.session import read_if_there

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"


def content_digest(text: str):
    """SHA-256 of the text's UTF-8 bytes; null is taken as the empty text, which has the same tokens."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row with ``n_bytes`` (UTF-8) and ``n_tokens`` of its whole ``text``.

    ``cache`` is a Parquet folder of counts by tokenizer version and content digest. Texts whose digest it lacks are
    made distinct, encoded, and appended to it; then all rows take their counts from it. Only distinct new texts move
    between executors, one copy from each input partition at most, so thousands of copies of a page cost one.

    Repeated rows and repeated or null keys give a row each; null and empty texts count 0 tokens; an empty table gives
    no rows. Rows that a broken-off run appended twice count once.
    """
    spark = docs.sparkSession
    version = file_digest(tokenizer)
    texts = docs.select(content_digest("text").alias("digest"), F.coalesce("text", F.lit("")).alias("text"))
    missing = texts.groupBy("digest").agg(F.first("text").alias("text"))
    stored = read_if_there(spark, cache, CACHE_SCHEMA)
    if stored is not None:
        missing = missing.join(stored.where(F.col("tokenizer") == version), "digest", "left_anti")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = encoder(tokenizer).count
        for batch in batches:
            n = pa.array(count(batch.column(1)), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.repeat(version, len(n)), batch.column(0), n], ["tokenizer", "digest", "n_tokens"])

    missing.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)
    counts = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    counts = counts.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    wanted = docs.select(
        *keep, F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), content_digest("text").alias("digest")
    )
    return wanted.join(counts, "digest", "left").select(*keep, "n_bytes", "n_tokens")
