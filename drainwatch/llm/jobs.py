"""Jobs over a folder of tables: each function takes (spark, data_dir), reads ``documents`` and returns a row for each."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drainwatch.llm import near_duplicates, packing, personal_data, token_counts
from drainwatch.llm.contamination import find_benchmark_passages, is_contaminated
from drainwatch.llm.host_rules import judge_by_host
from drainwatch.llm.importance import draw_like_target
from drainwatch.llm.language import LanguageModel, predict_language
from drainwatch.llm.mixing import mix_sources
from drainwatch.llm.perplexity import score_texts
from drainwatch.llm.quality import QualityModel, quality_score
from drainwatch.llm.toxicity import ToxicityModel, toxicity_score
from drainwatch.llm.training import fit_in_parts, fit_on_labelled
from drainwatch.llm.vector_codes import books_digest, compress_vectors, with_label_error
from drainwatch.session import output_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the share that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def fit_language_model(docs: DataFrame, per_part: int = 2000) -> LanguageModel:
    """Learn the languages named in ``lang`` from all documents that have one, so many at a time."""
    rows = docs.select(F.col("doc_id").alias("_id"), "text", F.col("lang").alias("label")).where("text is not null and label is not null")
    names = sorted(r["label"] for r in rows.select("label").distinct().collect())
    return fit_in_parts(rows, lambda texts, labels: LanguageModel(texts, labels.to_pylist(), names), per_part, in_place=True)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, per_part: int = 8000) -> ToxicityModel:
    """Learn ``toxic`` from all labelled documents, so many at a time, with languages told from the texts."""
    languages = fit_language_model(docs.where(~held_out(5, 0)))
    return fit_on_labelled(docs, labels, "toxic", lambda texts, labels: ToxicityModel(texts, labels.to_numpy().astype(int), languages), per_part)


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~held_out(4, 2)))
    return docs.select("doc_id", held_out(4, 2).alias("held_out"), predict_language(model, F.col("text")).alias("p")).select("doc_id", "held_out", "p.*")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens, a row for each piece, with a checksum of its ids."""
    pieces = packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items each document holds passages of, and whether they make it contaminated."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    hits = F.col("benchmark_hits")
    found = find_benchmark_passages(docs, read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", hits["n_words"].alias("n_words"), hits["n_hit"].alias("n_hit"), F.size(hits["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"), is_contaminated(hits).alias("contaminated"),
    )


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score of every document."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    labels = labels.where(~held_out(3, 1))
    model = fit_on_labelled(docs, labels, "quality", lambda texts, labels: QualityModel(texts, labels.to_numpy().astype(int)), 6000)
    scored = docs.select("doc_id", held_out(3, 1).alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id in its group of near-duplicates."""
    groups = near_duplicates.near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document under a word model of the documents that aren't held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", held_out(10, 0).alias("held_out"))
    return score_texts(docs)


def documents_judged_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document, whether it fails the base rules, and whether it is kept after its host is judged."""
    judged = judge_by_host(read(spark, data_dir, "documents"))
    failed = F.array_contains("failed_rules", "too_short") | F.array_contains("failed_rules", "repetitive")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~F.col("host_rejected")).alias("kept"),
    )


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score of every document."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = fit_toxicity_model(docs, labels.where(~held_out(5, 0)))
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_counts_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document; counts are kept in a cache for the folder and taken from it the next time."""
    cache = output_path(spark, f"token_counts/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}")
    counted = token_counts.count_tokens(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), cache)
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    found = personal_data.find_personal_data(read(spark, data_dir, "documents"))
    kinds = F.transform("known", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in personal_data.KINDS]
    base = F.sha2(personal_data.written(F.col("known")), 256)
    return found.select("doc_id", *counts, base.alias("base_sha256"), personal_data.written(F.col("spans")).alias("spans"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of four bytes for every embedding, with its error and that of its label."""
    coded, books = compress_vectors(read(spark, data_dir, "embeddings"))
    return with_label_error(coded).select("vec_id", "code", "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document's words resemble the benchmark's, and a tenth of the documents drawn accordingly."""
    drawn = draw_like_target(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of the sources by weight takes of every document."""
    mix = mix_sources(read(spark, data_dir, "documents"))
    taken = F.aggregate("pieces", F.lit(0).cast("bigint"), lambda n, piece: n + piece["length"])
    return mix.select("doc_id", "size", "source_size", "target", taken.alias("taken"))
