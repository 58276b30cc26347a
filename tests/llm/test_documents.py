"""Document operators against plain versions on small rows built here, odd ones included."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from drainwatch.llm import near_duplicates, packing, personal_data, token_counts
from drainwatch.llm.components import connected_components
from drainwatch.llm.contamination import find_benchmark_passages
from drainwatch.llm.host_rules import judge_by_host
from drainwatch.llm.perplexity import score_texts

SCHEMA = "doc_id bigint, text string, lang string, source string, benchmark_hits int, digest string"
PROSE = [" ".join(f"w{(i * 7 + k * k) % 61}" for k in range(20 + 9 * i)) for i in range(12)]
#: Made-up texts for the tests: personal data, repeated lines, rare white space, long runs, nulls and repeats.
TEXTS = [
    *PROSE, PROSE[3], PROSE[3] + " end", None, "", " \n ", "one", "one two", "A b c d <|endoftext|> it's",
    "mail a.b@c-d.example.org, x@y and a@b.c_d@e.f", "ip 10.0.0.1 999.1.1.1 1.2.3.4.5.6.7.8 x", "call +44 (20) 7946-0958. or +1",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112", "\U0001f600 \U0001f600 1.2.3.4 Été", "same line\nsame line\n\nsame line\n",
    "### *** $$$ |", "x" * 50_000, "spam " * 3000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "host" if i % 3 else None, 1, "d") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[2]], SCHEMA)


def by_id(frame):
    found = defaultdict(list)
    for row in frame.collect():
        found[row["doc_id"]].append(row)
    return found


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def small(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    results = [
        near_duplicates.near_duplicate_groups(none), near_duplicates.drop_near_duplicates(none), personal_data.mask_personal_data(none),
        personal_data.find_personal_data(none), judge_by_host(none), packing.pack_documents(none, tokenizer, 2),
        find_benchmark_passages(none, spark.createDataFrame([], "item_id int, text string")),
        token_counts.count_tokens(none, tokenizer, str(tmp_path / "cache")), score_texts(none.selectExpr("doc_id", "text", "false as held_out")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


@pytest.mark.parametrize("most_words", [5_000_000, 40])
def test_benchmark_passages(spark, docs, most_words):
    items = [("a", PROSE[5]), ("b", "one"), ("c", None), ("d", "..."), ("e", "x " + " ".join(PROSE[9].split()[5:30])), ("e", PROSE[5])]
    found = by_id(find_benchmark_passages(docs, spark.createDataFrame(items, "item_id string, text string"), most_words=most_words))
    pattern = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    windows = [(tuple(w[k : k + 13]), i) for i, t in items if (w := pattern.findall(small(t))) for k in range(max(1, len(w) - 12))]
    for i, text in enumerate(TEXTS):
        own = pattern.findall(small(text))
        hit, names = set(), set()
        for window, name in windows:
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    names.add(name)
        for row in found[i]:
            assert (row.benchmark_hits.n_words, row.benchmark_hits.n_hit, row.benchmark_hits["items"]) == (len(own), len(hit), sorted(names))


def test_near_duplicate_groups(docs):
    prints = {}
    for i, text in enumerate(TEXTS):
        own = small(text).encode().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(own[k : k + 3]), 42) for k in range(max(1, len(own) - 2))] if own else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            component[a] = min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    for i, rows in by_id(near_duplicates.near_duplicate_groups(docs)).items():
        assert {(r.fingerprint % (1 << 64), r.component_id) for r in rows} == {(prints[i], component[i])}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(component.values()))


@pytest.mark.parametrize("limit", [20_000, 5])
def test_crowded_cells_lose_no_link(spark, limit):
    """A dense cluster of fingerprints joins up as by comparing all pairs, also when cells must be split."""
    random = np.random.default_rng(3)
    values = [int(x) for x in random.integers(0, 1 << 63, 40)]
    for _ in range(160):
        values.append(values[random.integers(20, len(values))] ^ sum(1 << int(b) for b in random.integers(0, 63, random.integers(1, 6))))
    values = sorted(set(values))
    expected = {v: v for v in values}
    for _ in range(20):
        for a in values:
            expected[a] = min(expected[b] for b in values if (a ^ b).bit_count() <= 3)
    links = near_duplicates.link_fingerprints(spark.createDataFrame([(v,) for v in values], "print bigint"), limit=limit)
    assert all((r.a ^ r.b).bit_count() < 64 for r in links.collect())
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert {v: roots.get(v, v) for v in values} == expected


def test_components_of_a_long_path(spark):
    links = spark.range(1, 60).selectExpr("id as a", "id - 1 as b").union(spark.sql("select 100L, 101L union all select 7L, 7L"))
    assert {(r.node, r.root) for r in connected_components(links).collect() if r.node != r.root} == {*((i, 0) for i in range(1, 60)), (101, 100)}


def test_text_counts_and_hosts(docs):
    for i, rows in by_id(judge_by_host(docs)).items():
        text, own = TEXTS[i] or "", words(TEXTS[i])
        windows = Counter(tuple(own[k : k + 3]) for k in range(len(own) - 2))
        repeated = {k + j for k in range(len(own) - 2) if windows[tuple(own[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if words(x)]
        expected = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert {(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} == {expected}


def test_a_bad_host_is_rejected_and_a_small_one_is_not_judged_by_chance(spark):
    good, bad = " ".join(f"w{k}" for k in range(80)), "too short"
    rows = [(i, f"host{i % 10}", good) for i in range(400)] + [(1000 + i, "bad", bad if i % 10 else good) for i in range(100)]
    judged = judge_by_host(spark.createDataFrame([*rows, (5000, "small", bad)], "doc_id bigint, source string, text string"))
    assert {r.host for r in judged.where("host_rejected").collect()} == {"bad"}


def test_personal_data_spans_and_masking(spark, docs):
    found = {i: rows[0] for i, rows in by_id(personal_data.find_personal_data(docs)).items()}
    shown = {i: [TEXTS[i][s.start : s.end] for s in row.known] for i, row in found.items() if row.known}
    assert shown[TEXTS.index(next(t for t in TEXTS if t and t.startswith("mail")))] == ["a.b@c-d.example.org", "a@b.c", "_d@e.f"]
    assert shown[TEXTS.index(next(t for t in TEXTS if t and t.startswith("ip")))] == ["10.0.0.1", "1.2.3.4", "5.6.7.8"]
    assert shown[TEXTS.index(next(t for t in TEXTS if t and t.startswith("card")))] == ["4111 1111 1111 1111"]
    assert len(shown) == 5
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[TEXTS.index(next(t for t in TEXTS if t and t.startswith("ip")))] == "ip <ip> 999.1.1.1 <ip>.<ip> x"
    assert all(masked[i] == t for i, t in enumerate(TEXTS) if i not in shown)


def test_contexts_of_known_data_find_new_identifiers(spark):
    """Made-up account numbers follow the words that mostly come before mail addresses."""
    known = [(i, f"please write to account user{i}@mail.example soon") for i in range(20)]
    new = [(100 + i, "please write to account QX-99812-7 soon") for i in range(2)] + [(200, "the model QX-55512-7 is sold")]
    spans = by_id(personal_data.find_personal_data(spark.createDataFrame(known + new, "doc_id bigint, text string")))
    assert [s.kind for s in spans[100][0].spans] == ["email"] and not spans[100][0].known and not spans[200][0].spans


@pytest.mark.parametrize("kind, known, new", [
    ("phone", "+1 (743) 555-{:04}", "0743 555 99 12"), ("card", "4111 11{:02} 1111 1111", "DE44 5001 0517 5407 3249 31"), ("ip", "10.0.0.{}", "QX-99812-7"),
])
def test_known_data_in_groups_or_before_a_full_stop_teaches_its_context(spark, kind, known, new):
    """Made-up numbers: those of a known kind come first, then one of a form that no pattern knows."""
    values = [known.format(i) for i in range(100)]
    if kind == "card":
        digits = [[int(c) for c in v if c.isdigit()][::-1] for v in values]
        values = [v for v, d in zip(values, digits, strict=True) if sum(d[::2] + [x * 2 - 9 * (x > 4) for x in d[1::2]]) % 10 == 0]
    rows = [(i, f"room 12 reach me under {v}. Thanks") for i, v in enumerate(values)] + [(500, f"reach me under {new}. Thanks")]
    spans = by_id(personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert [(s.kind, rows[-1][1][s.start : s.end]) for s in spans[500][0].spans] == [(kind, new)]


def test_new_identifiers_do_not_speak_against_their_context(spark):
    """Made-up account numbers make up a third of a context's values, and one also stands where nothing is known.

    Where mail addresses are few among dates and small numbers, an unknown number is none.
    """
    texts = [f"please write to account user{i}@mail.example soon" for i in range(20)]
    texts += [f"in view of user{i}@mail.example" for i in range(6)] + [f"in view of {2000 + i}-03-04 and in view of {i} more" for i in range(10)]
    new = len(texts)
    texts += [f"please write to account QX-998{i:02}-7 soon" for i in range(10)] + ["see also QX-99803-7 there", "in view of ZZ-55512-7 it is"]
    found = by_id(personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    assert [[s.kind for s in found[i][0].spans] for i in range(new, len(texts))] == [["email"]] * 11 + [[]]


@pytest.mark.parametrize("rounds", [1, 2, 3])
def test_what_a_round_has_found_stays_found(spark, rounds):
    """A made-up number follows the words before mail addresses, and once words before too few plain numbers to count."""
    texts = [f"please write to user{i}@mail.example soon" for i in range(20)] + [f"please see number {i} there" for i in range(4)]
    texts += ["please write to QX-99812-7 soon", "please see number QX-99812-7 there"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = by_id(personal_data.find_personal_data(frame, rounds))
    assert [[s.kind for s in found[i][0].spans] for i in (24, 25)] == [["email"]] * 2


def test_masking_a_text_with_very_many_spans(spark):
    """Made-up addresses, and a card number within a phone number."""
    word = "\u00e9t\u00e9 a@b.cd, "
    row = spark.createDataFrame([(1, word * 50_000), (2, "call +378282246310005 now")], "doc_id int, text string")
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(row).collect()}
    assert masked[1] == "\u00e9t\u00e9 <email>, " * 50_000
    assert masked[2] == "call <phone> now"


def test_extra_columns_with_any_name_are_kept(spark, docs):
    names = ["_rows", "_groups", "_kept_id", "_spans", "_id", "_own", "_component", "_hash", "text_hash", "label", "known"]
    more = docs.select("*", *(F.lit(n).alias(n) for n in names))
    for step in (near_duplicates.drop_near_duplicates, personal_data.mask_personal_data):
        plain, wide = step(docs), step(more)
        assert wide.columns == more.columns
        assert sorted(map(str, wide.select(docs.columns).collect())) == sorted(map(str, plain.collect()))
        assert wide.select(names).distinct().collect() == [tuple(names)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_packing_is_an_exact_round_trip(docs, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith("json"):
        encode = lambda t: Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids
    else:
        import sentencepiece

        encode = sentencepiece.SentencePieceProcessor(model_file=path).encode
    pieces = packing.pack_documents(docs.where("doc_id <> 2"), path, end_id=2, window=64, group_tokens=2000).collect()
    texts, used = defaultdict(dict), defaultdict(list)
    for p in pieces:
        texts[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4").tolist()
        used[p.sequence_id].append((p.offset, p.length))
    for i, parts in texts.items():
        assert sum((parts[k] for k in sorted(parts)), []) == [*encode(TEXTS[i] or ""), 2]
    for parts in used.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert ends[-1] <= 64 and [o for o, _ in sorted(parts)] == [0, *ends[:-1]]


def test_best_fit_takes_the_tightest_window():
    doc, start, sequence, offset = packing.best_fit_decreasing(np.array([6, 7, 3, 25, 4]), 10)
    assert [tuple(map(int, x)) for x in zip(doc, start, sequence, offset, strict=True)] == [
        (3, 0, 0, 0), (3, 10, 1, 0), (1, 0, 2, 0), (0, 0, 3, 0), (3, 20, 4, 0), (4, 0, 3, 6), (2, 0, 2, 7),
    ]


def test_token_counts_come_from_the_cache(spark, docs, tmp_path):
    path, cache = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), str(tmp_path / "cache")
    encode = Tokenizer.from_file(path).encode
    for _ in range(2):
        for i, rows in by_id(token_counts.count_tokens(docs, path, cache)).items():
            assert {r.n_tokens for r in rows} == {len(encode(TEXTS[i] or "", add_special_tokens=False).ids)}
        assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})


def test_scores_of_a_word_model(docs):
    rows = by_id(score_texts(docs.withColumn("held_out", docs["doc_id"] % 4 == 0)))
    learned = Counter(w for i in [*range(len(TEXTS)), 2] if i % 4 for w in [*words(small(TEXTS[i])), None])
    n, v = sum(learned.values()), len(learned)
    for i, found in rows.items():
        own = [*words(small(TEXTS[i])), None]
        assert {(r.n_tokens, r.n_known, r.train_tokens) for r in found} == {(len(own), sum(w in learned for w in own), n)}
        assert found[0].base_score == pytest.approx(sum(np.log10((learned[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own))
        assert found[0].score < 0
    assert len(rows[2]) == 2


def test_word_pairs_make_held_out_texts_likelier(spark):
    """Words with one ending follow each other in a fixed order: only the whole word before tells the next one."""
    order = np.random.default_rng(5).permutation(40)
    texts = [" ".join(f"w{order[(i + k) % 40]}xx" for k in range(60)) for i in range(40)]
    rows = score_texts(spark.createDataFrame([(i, t, i % 4 == 0) for i, t in enumerate(texts)], "doc_id int, text string, held_out boolean")).collect()
    assert len(rows) == 40 and all(r.base_score / 2 < r.score < 0 for r in rows if r.held_out)
