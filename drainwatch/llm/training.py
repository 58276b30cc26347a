"""Fits classifiers on all labelled documents: each part of them in a task of its own, then the mean of the parts' models."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that one task learns from at most, and how many models one task averages.
PART_BYTES = 32 << 20
MODELS_PER_MERGE = 8


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """(_id, text, label) of every document that has a text and a label.

    ``labels`` has doc_id and the column ``label``, and names the documents that may be learned from.
    """
    labels = labels.select(F.col("doc_id").alias("_id"), F.col(label).alias("label")).where("label is not null")
    texts = docs.select("doc_id", "text").where("text is not null")
    return texts.join(labels, F.col("doc_id") == F.col("_id")).select("_id", "text", "label")


def fit_on_labelled(docs: DataFrame, labels: DataFrame, label: str, fit: Callable[[pa.Array, pa.Array], object], per_part: int) -> object:
    """``fit_in_parts`` of the ``labelled_documents``, for which each text moves once.

    The parts are counted from lengths alone. Texts and labels are then dealt into them by document before they meet.
    """
    lengths = labelled_documents(docs.select("doc_id", F.octet_length("text").alias("text")), labels, label)
    parts = _count_parts(lengths, F.col("text"), per_part)
    if not parts:
        return fit(pa.array([], pa.string()), pa.array([], pa.int32()))
    rows = labelled_documents(docs.repartition(parts, "doc_id"), labels.repartition(parts, "doc_id"), label)
    return _mean_model(rows.coalesce(parts), fit, parts)  # no more models than parts, even if Spark dealt out more partitions


def _count_parts(rows: DataFrame, length: Column, per_part: int) -> int:
    n, size = rows.agg(F.count("*"), F.coalesce(F.sum(length), F.lit(0))).first()
    return max(-(-n // per_part), -(-size // PART_BYTES))


def fit_in_parts(rows: DataFrame, fit: Callable[[pa.Array, pa.Array], object], per_part: int, in_place: bool = False) -> object:
    """One model of all ``rows`` (_id, text, label): the mean of ``fit(texts, labels)`` over parts of about ``per_part`` rows.

    Parts go by the hash of ``_id``, so another partitioning or a repeated task gives the same model. With ``in_place``
    they are rows as they lie in the partitions, which moves no text; this suits models that bear parts of one kind.
    """
    parts = _count_parts(rows, F.octet_length("text"), per_part)
    if not parts:
        return fit(pa.array([], pa.string()), pa.array([], pa.int32()))
    if in_place:
        return _mean_model(rows.coalesce(parts), fit, parts, per_part)
    return _mean_model(rows.repartitionById(parts, F.pmod(F.xxhash64("_id", F.lit("part")), F.lit(parts)).cast("int")), fit, parts)


def _mean_model(rows: DataFrame, fit: Callable[[pa.Array, pa.Array], object], parts: int, per_part: int | None = None) -> object:
    """The mean of the models of each partition, or of each ``per_part`` rows in it.

    Models have a class method ``average``. They are averaged a few at a time in tasks; only the last one comes to the
    Spark driver.
    """

    def packed(part: int, model: object) -> pa.Table:
        return pa.table({"part": pa.array([part], pa.int64()), "model": pa.array([pickle.dumps(model)], pa.binary())})

    def learn(part: int, batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).sort_by([("_id", "ascending"), ("text", "ascending"), ("label", "ascending")])
        return packed(part, fit(table["text"].combine_chunks(), table["label"].combine_chunks())).to_batches()[0]

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, done, held, n, size = TaskContext.get().partitionId(), 0, [], 0, 0
        for batch in batches:
            for at in range(0, len(batch), 500):
                held.append(batch.slice(at, 500))
                n, size = n + len(held[-1]), size + held[-1].get_total_buffer_size() * len(held[-1]) // len(batch)
                if per_part and (n >= per_part or size >= PART_BYTES):
                    yield learn((task << 20) + done, held)
                    done, held, n, size = done + 1, [], 0, 0
        if n:
            yield learn((task << 20) + done, held)

    def merge(part: pa.Table) -> pa.Table:
        models = [pickle.loads(m) for m in part.sort_by("order")["model"].to_pylist()]
        return packed(part["part"][0].as_py(), type(models[0]).average(models))

    schema = "part bigint, model binary"
    models = rows.mapInArrow(train, schema)
    groups = parts
    while True:
        groups = -(-groups // MODELS_PER_MERGE)
        group = F.pmod(F.xxhash64("part"), F.lit(groups))
        models = models.select(group.alias("part"), F.col("part").alias("order"), "model").groupBy("part").applyInArrow(merge, schema)
        if groups == 1:
            return pickle.loads(models.first()["model"])
