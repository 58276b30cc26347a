"""Name similarity against a plain comparison of every launch with every earlier drained token."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

START = datetime(2024, 1, 1)


def _shingles(name: str | None) -> set[str]:
    text = (name or "").lower().strip()
    return {text[i : i + 3] for i in range(len(text) - 2)}


def test_greatest_similarity_is_exact_for_names_that_are_hardly_alike(spark):
    from drainwatch.operators.similarity import name_similarity_to_prior_positives

    rnd = random.Random(5)
    # names made up for the test: some alike, some sharing three letters of many, some too short or missing
    names = ["".join(rnd.choice(("ka", "lo", "mi", "tu", "re", "xo", "zan")) for _ in range(rnd.randint(1, 12))) for _ in range(150)]
    names += [f"{rnd.getrandbits(64):016x}abc{rnd.getrandbits(64):016x}" for _ in range(40)] + ["ab", None, " Kalo ", "KALO"]
    tokens = [(f"0x{i:040x}", name) for i, name in enumerate(names)]
    launched = {token: START + timedelta(hours=rnd.randrange(2000)) for token, _ in tokens}
    drained = {token: launched[token] + timedelta(hours=rnd.randrange(300)) for token, _ in tokens if rnd.random() < 0.4}

    got = name_similarity_to_prior_positives(
        spark.createDataFrame(list(launched.items()), "token_address string, t0 timestamp_ntz"),
        spark.createDataFrame(tokens, "token_address string, name string"),
        spark.createDataFrame(
            [(token, token in drained, drained.get(token)) for token in launched], "token_address string, is_rug boolean, removal_time timestamp_ntz"
        ),
    ).collect()

    sets = {token: _shingles(name) for token, name in tokens}
    expected = {}
    for token, t0 in launched.items():
        earlier = [sets[other] for other, removed in drained.items() if other != token and removed < t0]
        expected[token] = max((round(len(sets[token] & s) / max(1, len(sets[token] | s)), 9) for s in earlier), default=None)
    assert {r.token_address: r.similarity if r.similarity is None else round(r.similarity, 9) for r in got} == expected
    assert len(got) == len(tokens)
