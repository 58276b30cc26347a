"""Personal data in texts: exact patterns for common kinds, and further identifiers found by the words around them."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainwatch.llm.host_rules import let

_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
#: Kinds in their order, each with a pattern, what a text must contain to be worth a search, and a check of a match.
#: A match begins where its run of characters does, or where the last match ended: long runs are read once.
KINDS = {
    "email": (rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++", "@", lambda m: F.lit(True)),
    "ip": (
        r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        ".",
        lambda m: m.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}"),
    ),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", "", lambda m: _digits(m).rlike("^[0-9]{14,19}$") & F.call_function("luhn_check", _digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "+", lambda m: F.length(_digits(m)).between(10, 15)),
}
#: What may be an identifier: a number written in groups, or a run of such characters with a digit or an at sign in it.
#: Neither takes in the punctuation after it.
_ID = "[A-Za-z0-9._%+@/-]"
_AREA = r"(?:\((?=[0-9]++\)))?+"
_GROUPED = rf"\+?+{_AREA}[A-Z]{{0,2}}[0-9]{{1,8}}(?:[\x20().-]{{1,3}}[0-9]{{1,8}}){{1,9}}(?![._%+/-]*+[A-Za-z0-9@])"
IDENTIFIER = rf"(?<!{_ID})(?:{_GROUPED}|(?=[A-Za-z._%+/-]*+[0-9@]){_ID}*[A-Za-z0-9])"
#: Short numbers, amounts, dates: what stands where an identifier could but is something else.
OTHER = "other"
_MONTH, _DAY = "(?:0?[1-9]|1[0-2])", "(?:0?[1-9]|[12][0-9]|3[01])"
_PLAIN = rf"^(?:[0-9]{{1,5}}(?:\.[0-9]{{1,2}})?%?|[12][0-9]{{3}}[./-]{_MONTH}[./-]{_DAY}|(?:{_DAY}[./-]{_MONTH}|{_MONTH}[./-]{_DAY})[./-][12][0-9]{{3}})$"
SPAN = "struct<start:int,kind_no:int,end:int,kind:string>"
CHUNK = 256
_BLANK, _WORD = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def running_totals(numbers: Column, plus: Callable[[Column, Column], Column] = operator.add) -> Column:
    """Sums of an array up to each element, chunk by chunk, so that long arrays don't cost the square of their length.

    Another ``plus`` that leaves numbers alone next to 0, such as the greater of two, gives its running values.
    """

    def add(done: Column, x: Column) -> Column:
        return F.concat(done, F.array(plus(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)), x)))

    none = F.array().cast("array<int>")

    def inner(n: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(n), F.lit(CHUNK))
        return F.transform(firsts, lambda first: F.aggregate(F.slice(n, first, CHUNK), none, add))

    def shifted(parts: Column) -> Column:
        before = F.aggregate(F.transform(parts, lambda p: F.element_at(p, -1)), none, add)
        return let(before, lambda b: F.flatten(F.transform(parts, lambda p, k: F.transform(p, lambda x: plus(x, F.when(k > 0, F.get(b, k - 1)).otherwise(0))))))

    return let(numbers, lambda n: F.when(F.size(n) > 0, let(inner(n), shifted)).otherwise(none))


def located(text: Column, pattern: str) -> Column:
    """array of struct(match, start, end) of a pattern's matches, in code points, end exclusive."""

    def place(found: Column) -> Column:
        def join(pieces: Column) -> Column:
            ends = running_totals(F.transform(found, lambda m, i: F.length(m) + F.length(F.get(pieces, i))))
            return let(ends, lambda e: F.transform(found, lambda m, i: F.struct(
                m.alias("match"), (F.get(e, i) - F.length(m)).alias("start"), F.get(e, i).alias("end"),
            )))

        return F.when(F.size(found) > 0, let(F.split(text, pattern, -1), join))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def known_matches(text: Column) -> Column:
    """Sorted spans of all kinds that have a pattern, each with its ``value``; matches that fail their check are dropped."""

    def spans(number: int, kind: str) -> Column:
        pattern, mark, valid = KINDS[kind]
        worth = text.rlike("[0-9]") if mark != "@" else F.lit(True)
        worth &= F.contains(text, F.lit(mark))
        kept = F.filter(located(text, pattern), lambda m: valid(m["match"]))
        made = F.transform(kept, lambda m: F.struct(m["start"].alias("start"), F.lit(number).alias("kind_no"), m["end"].alias("end"), F.lit(kind).alias("kind"), m["match"].alias("value")))
        return F.coalesce(F.when(worth, made), F.array().cast(f"array<{SPAN[:-1]},value:string>>"))

    found = [spans(number, kind) for number, kind in enumerate(KINDS)]
    return F.array_sort(F.concat(*found))


def _words_before(chunks: Column, start: Column) -> Column:
    """The two words before a place in a text, lower-cased, as far as they lie in the ``CHUNK`` characters before it.

    ``chunks`` is the text cut into pieces of that length, so that no place costs a walk through the whole text.
    """
    number = F.floor(start / CHUNK).cast("int")
    near = F.concat(F.coalesce(F.get(chunks, number - 1), F.lit("")), F.substring(F.get(chunks, number), F.lit(1), start % CHUNK))
    two = rf"(?<!{_WORD})({_WORD}++{_BLANK}++{_WORD}++){_BLANK}*+$"
    return F.lower(F.regexp_extract(F.substring(near, -CHUNK, CHUNK), two, 1))


def _spans_and_values(text: Column) -> Column:
    """struct of ``known`` (spans of the patterns) and ``ids``: these and all other possible identifiers.

    Every one of ``ids`` has the two words before it, which are the lexical pattern it is found by, and its kind if known:
    one of the patterns' or ``OTHER``.
    """

    def values(matches: Column, chunks: Column) -> Column:
        def value(m: Column, text: Column, kind: Column) -> Column:
            return F.struct(text.alias("value"), m["start"].alias("start"), m["end"].alias("end"), _words_before(chunks, m["start"]).alias("context"), kind.alias("kind"))

        long = lambda m: (F.length(m["match"]) >= 6) & m["match"].rlike("@|[0-9].*[0-9].*[0-9]") & _seed_kind(m["match"]).isNull()
        may_be = lambda m: m["match"].rlike(_PLAIN) | long(m)
        others = F.transform(F.filter(located(text, IDENTIFIER), may_be), lambda m: value(m, m["match"], F.when(m["match"].rlike(_PLAIN), F.lit(OTHER))))
        return F.concat(F.transform(matches, lambda m: value(m, m["value"], m["kind"])), F.coalesce(others, F.array()))

    def both(matches: Column) -> Column:
        spans = F.transform(matches, lambda m: F.struct(*(m[c].alias(c) for c in ("start", "kind_no", "end", "kind"))))
        chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
        return F.struct(spans.alias("known"), F.when(text.rlike("[0-9@]"), let(chunks, lambda c: values(matches, c))).alias("ids"))

    return let(known_matches(text), both)


def _seed_kind(value: Column) -> Column:
    kind = F.lit(None).cast("string")
    for name, (pattern, _, valid) in reversed(KINDS.items()):
        kind = F.when(value.rlike(f"^(?:{pattern})$") & valid(value), F.lit(name)).otherwise(kind)
    return kind


def learn_identifiers(seen: DataFrame, rounds: int = 3, support: int = 5, sure: float = 0.8) -> DataFrame:
    """(value, kind) of identifiers that no pattern knows but whose contexts mostly hold personal data of one kind.

    ``seen`` has value, context and kind (null if unknown, ``OTHER`` if no personal data). Contexts and values form a
    graph. In each round a context is as sure of a kind as that kind's share of its different decided values, and an
    unknown value as the mean of its contexts, one of which must hold ``support`` values of the kind. Undecided values
    count neither for nor against a context, and contexts with fewer than ``support`` decided values say nothing. What is
    found in one round stays found and makes more contexts sure in the next.
    """
    edges = seen.where("context <> ''").groupBy("context", "value").agg(F.max("kind").alias("kind")).checkpoint()
    unknown = edges.where("kind is null").drop("kind")
    decided = edges.where("kind is not null")
    found = decided.select("value", "kind").limit(0)
    for _ in range(rounds):
        hits = decided.union(unknown.join(found, "value").select("context", "value", "kind")).groupBy("context", "kind").agg(F.count("*").alias("hits"))
        undecided = unknown.join(found, "value", "left_anti")
        contexts = hits.groupBy("context").agg(F.sum("hits").alias("n"), F.collect_list(F.struct("kind", "hits")).alias("kinds")).where(F.col("n") >= support)
        places = undecided.join(contexts, "context")
        total = places.groupBy("value").agg(F.count("*").alias("places"))
        scores = places.select("value", "n", F.inline("kinds")).where(F.col("kind") != OTHER)
        scores = scores.groupBy("value", "kind").agg(F.sum(F.col("hits") / F.col("n")).alias("trust"), F.max("hits").alias("most"))
        scores = scores.join(total, "value").where((F.col("most") >= support) & (F.col("trust") / F.col("places") >= sure))
        best = scores.groupBy("value").agg(F.max_by("kind", F.struct("trust", "kind")).alias("kind")).checkpoint()
        if best.isEmpty():
            break
        found = found.union(best)
    return found


def find_personal_data(docs: DataFrame, rounds: int = 3, support: int = 5, sure: float = 0.8) -> DataFrame:
    """doc_id, text_hash, ``known`` (spans of the patterns) and ``spans`` (these and the learned ones) of every row.

    Spans are struct(start, kind_no, end, kind), in code points, sorted by start and kind. Learned spans that overlap a
    known one are left out. Null and empty texts have none; repeated rows get a row each with the same spans; rows with
    a null doc_id take part; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), _spans_and_values(text).alias("found")).checkpoint()
    rows = rows.select("doc_id", "text_hash", "found.known", "found.ids")
    seen = rows.select("doc_id", "text_hash", F.inline("ids"))
    learned = learn_identifiers(seen, rounds, support, sure)
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("new_kind")).cast("int") - 1
    more = seen.where("kind is null").join(learned.withColumnRenamed("kind", "new_kind"), "value")
    more = more.select("doc_id", "text_hash", F.struct("start", number.alias("kind_no"), "end", F.col("new_kind").alias("kind")).alias("span"))
    more = more.groupBy("doc_id", "text_hash").agg(F.collect_set("span").alias("more"))
    more = more.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "more")
    joined = rows.join(more, rows["doc_id"].eqNullSafe(more["_id"]) & (rows["text_hash"] == more["_hash"]), "left")
    free = F.filter("more", lambda m: ~F.exists("known", lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"])))
    spans = F.when(F.col("more").isNull(), F.col("known")).otherwise(F.array_sort(F.concat("known", free)))
    return joined.select("doc_id", "text_hash", "known", spans.alias("spans"))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; spans that overlap share one replacement.

    ``spans`` are sorted by start. Pieces between them are read from the text cut in chunks and joined once, so that the
    time grows with the text and the number of spans.
    """

    def piece(chunks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / CHUNK).cast("int")
        near = F.array_join(F.slice(chunks, first + 1, F.floor(end / CHUNK).cast("int") - first + 1), "")
        return F.when(end > start, F.substring(near, start % CHUNK + 1, end - start)).otherwise("")

    def masked(chunks: Column, ends: Column) -> Column:
        def replaced(span: Column, i: Column) -> Column:
            at = F.when(i > 0, F.get(ends, i - 1)).otherwise(0)
            mark = F.when(span["start"] >= at, F.concat(F.lit("<"), span["kind"], F.lit(">"))).otherwise("")
            return F.concat(piece(chunks, at, span["start"]), mark)

        return F.concat(F.array_join(F.transform(spans, replaced), ""), piece(chunks, F.element_at(ends, -1), F.length(text)))

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    ends = running_totals(F.transform(spans, lambda s: s["end"]), F.greatest)
    return F.when(F.size(spans) > 0, let(chunks, lambda c: let(ends, lambda e: masked(c, e)))).otherwise(text)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind; rows, order of columns and nulls stay."""
    found = find_personal_data(docs).where("size(spans) > 0").dropDuplicates(["doc_id", "text_hash"])
    found = found.select(F.col("doc_id").alias("_id"), "text_hash", F.col("spans").alias("_spans"))
    match = docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["text_hash"])
    masked = mask_spans(docs["text"], F.coalesce(found["_spans"], F.array().cast(f"array<{SPAN}>")))
    return docs.join(found, match, "left").select(*[masked.alias(c) if c == "text" else docs[c] for c in docs.columns])
