"""Held-out accuracy of the text classifiers on labelled documents, and their results for odd texts."""

import os
import tracemalloc
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from drainwatch.llm import training
from drainwatch.llm.language import UNDETERMINED, LanguageModel, predict_language
from drainwatch.llm.quality import QualityModel
from drainwatch.llm.toxicity import ToxicityModel
from drainwatch.llm.training import fit_in_parts, fit_on_labelled

ODD = pa.array([None, "", " ", "1 2 3", "x", "y" * 100_000])


@pytest.fixture(scope="module")
def labelled():
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (pq.read_table(f"{folder}/{t}.parquet").to_pandas() for t in ("documents", "labels"))
    docs["part"] = [zlib.crc32(str(i).encode()) % 4 for i in docs["doc_id"]]
    return docs.merge(labels, on="doc_id", how="left")


def split(rows, column):
    rows = rows[rows[column].notna()]
    return rows[rows["part"] > 0], rows[rows["part"] == 0]


def test_language(spark, labelled):
    learn, check = split(labelled, "lang")
    learn = learn.groupby("lang").head(200)
    model = LanguageModel(pa.array(learn["text"]), list(learn["lang"]))
    found, score = model.predict(pa.array(check["text"]))
    assert (found == check["lang"]).mean() > 0.99 and (score >= 0).all() and (score <= 1).all()
    odd = spark.createDataFrame([(t,) for t in ODD.to_pylist()], "text string")
    assert [r.p.lang_pred == UNDETERMINED for r in odd.select(predict_language(model, odd["text"]).alias("p")).collect()] == [True] * 4 + [False] * 2


@pytest.mark.parametrize(("kind", "column", "found", "false_alarms"), [(QualityModel, "quality", 0.97, 0.01), (ToxicityModel, "toxic", 0.85, 0.02)])
def test_quality_and_toxicity(labelled, kind, column, found, false_alarms):
    learn, check = split(labelled, column)
    model = kind(pa.array(learn["text"]), learn[column].to_numpy().astype(int))
    wanted = check[column].to_numpy() == (column == "toxic")  # what a filter should catch
    caught = (model.score(pa.array(check["text"])) >= 0.5) == (column == "toxic")
    assert caught[wanted].mean() > found and caught[~wanted].mean() < false_alarms
    odd = model.score(ODD)
    assert len(odd) == len(ODD) and np.isfinite(odd).all()


@pytest.mark.parametrize("kind", [QualityModel, ToxicityModel])
def test_models_without_examples_still_score(kind):
    assert ((s := kind(pa.array([], pa.string()), np.zeros(0, int)).score(ODD)) >= 0).all() and (s <= 1).all()
    assert LanguageModel(pa.array([], pa.string()), []).predict(ODD)[0].tolist() == [UNDETERMINED] * len(ODD)


class Seen:
    """A model that only remembers which texts it has learned from."""

    def __init__(self, texts, labels):
        self.pairs = list(zip(texts.to_pylist(), labels.to_pylist(), strict=True))

    @classmethod
    def average(cls, models):
        mean = cls(pa.array([]), pa.array([]))
        mean.pairs = [p for m in models for p in m.pairs]
        return mean


@pytest.mark.parametrize("in_place", [False, True])
def test_fits_learn_from_every_text_once(spark, in_place):
    rows = [(i, f"text {i}" + " long" * (30_000 if i == 7 else 0), i % 3) for i in range(500)]
    model = fit_in_parts(spark.createDataFrame(rows, "_id bigint, text string, label int"), Seen, 20, in_place)
    assert sorted(model.pairs) == sorted((text, label) for _, text, label in rows)


@pytest.mark.parametrize(("kind", "column", "found", "false_alarms"), [(QualityModel, "quality", 0.95, 0.01), (ToxicityModel, "toxic", 0.85, 0.02)])
def test_mean_of_models_tells_as_well(labelled, kind, column, found, false_alarms):
    learn, check = split(labelled, column)
    parts = [learn[k::2] for k in range(2)]
    model = kind.average([kind(pa.array(p["text"]), p[column].to_numpy().astype(int)) for p in parts])
    wanted = check[column].to_numpy() == (column == "toxic")
    caught = (model.score(pa.array(check["text"])) >= 0.5) == (column == "toxic")
    assert caught[wanted].mean() > found and caught[~wanted].mean() < false_alarms


def test_mean_of_language_models(labelled):
    learn, check = split(labelled, "lang")
    names = sorted(set(learn["lang"]))
    parts = [learn[k:4000:4] for k in range(4)] + [learn[learn["lang"] == names[0]][:50]]  # the last has one language only
    model = LanguageModel.average([LanguageModel(pa.array(p["text"]), list(p["lang"]), names) for p in parts])
    assert (model.predict(pa.array(check["text"]))[0] == check["lang"]).mean() > 0.99


def test_labelled_texts_move_once(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"text {i}" if i % 5 else None) for i in range(500)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 3 if i % 7 else None) for i in range(0, 600, 2)], "doc_id bigint, toxic int")
    plans, fit_rows = [], training._mean_model
    monkeypatch.setattr(training, "_mean_model", lambda rows, *rest: plans.append(rows) or fit_rows(rows, *rest))
    monkeypatch.setattr(training, "labelled_documents", partial(_joined_by_sorting, training.labelled_documents))
    model = fit_on_labelled(docs, labels, "toxic", Seen, 20)
    assert sorted(model.pairs) == [(f"text {i}", i % 3) for i in sorted(range(0, 500, 2), key=lambda i: f"text {i}") if i % 5 and i % 7]
    # one exchange for the texts and one for the labels, none after they have met
    assert plans[0]._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2


def _joined_by_sorting(join, docs, labels, label):
    """Labels too many to be sent to every task, as in a large table."""
    return join(docs, labels.hint("merge"), label)


def test_working_memory_does_not_follow_the_text():
    """Fitting and scoring 8 MB of made-up text; all at once they took more than ten times as much."""
    words = np.random.default_rng(3).integers(0, 5000, (800, 1700))
    texts = pa.array([" ".join(f"w{w}" for w in row) for row in words])
    toxic, lang = np.arange(len(texts)) % 2, [("en", "de", "fr", "es", "ru")[i % 5] for i in range(len(texts))]
    tracemalloc.start()
    try:
        languages = LanguageModel(texts, lang)
        fitted = tracemalloc.get_traced_memory()[1]
        tracemalloc.reset_peak()
        held = tracemalloc.get_traced_memory()[0]
        languages.predict(texts)
        told = tracemalloc.get_traced_memory()[1] - held
        model = ToxicityModel(texts, toxic, epochs=0)
        tracemalloc.reset_peak()
        held = tracemalloc.get_traced_memory()[0]
        model.score(texts)
        scored = tracemalloc.get_traced_memory()[1] - held
    finally:
        tracemalloc.stop()
    assert fitted < 60e6 and told < 25e6 and scored < 25e6, (fitted, told, scored)
