"""Quality rules judged by host: documents fail by what they hold, hosts by how often their documents do."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = "[\\x20\\x09-\\x0D]+"
#: Rules on a row with the columns of ``text_counts``; a document fails if one of them holds.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 15 * n_words)",
}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for the row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words which the text holds twice or more.

    Windows become numbers that carry their hash in the high bits and their place in the low ones. Sorted, equal windows
    are neighbours, so the cost hardly depends on how repetitive or long the text is.
    """

    def count(hashes: Column) -> Column:
        low = F.expr("1L")
        mask = F.call_function("shiftleft", low, F.length(F.bin(F.size(hashes)))) - 1
        placed = F.array_sort(F.transform(hashes, lambda h, i: h.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("bigint"))))
        return let(placed, lambda p: let(mask, lambda m: covered(hashes, p, m)))

    def covered(hashes: Column, placed: Column, mask: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            near = a.bitwiseXOR(b).between(F.lit(0), mask)
            whole = F.get(hashes, a.bitwiseAND(mask).cast("int")) == F.get(hashes, b.bitwiseAND(mask).cast("int"))
            return F.coalesce(near & whole, F.lit(False))

        twice = F.filter(placed, lambda p, i: same(p, F.get(placed, i - 1)) | same(p, F.get(placed, i + 1)))
        places = F.array_sort(F.transform(twice, lambda p: p.bitwiseAND(mask)))
        start = F.struct(F.lit(0).cast("bigint").alias("reach"), F.lit(0).cast("bigint").alias("n"))
        return F.aggregate(
            places,
            start,
            lambda a, p: F.struct((p + 3).alias("reach"), (a["n"] + p + 3 - F.greatest(a["reach"], p)).alias("n")),
            lambda a: a["n"],
        )

    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))
    )
    return let(windows, lambda h: F.when(F.size(h) > 1, count(h)).otherwise(F.lit(0).cast("bigint")))


def text_counts(text: Column) -> Column:
    """struct of counts of a text; words are runs of anything but ASCII white space, and a null text has none.

    n_words; word_chars (code points in words); n_symbols (``#*$%&|<>``); n_lines (with a word) and n_dup_lines (of these,
    equal to an earlier one); n_repeat_words (in windows of three words that occur twice or more).
    """
    whole = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(whole, BLANKS), "")
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            let(lines, lambda x: F.struct(F.size(x).cast("bigint").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("dup"))).alias("lines"),
            _repeated_words(w).alias("n_repeat_words"),
        )

    return let(words, counts)


def judge_by_host(docs: DataFrame, host: str = "source", rules: dict[str, str] = RULES, most: float = 0.5) -> DataFrame:
    """doc_id, host, the text's counts, the failed rules and ``host_rejected`` for every row of ``docs``.

    For each rule, the share of a host's documents that fail it is shrunk towards the rate of all hosts with a beta prior
    fitted to the hosts' own rates, so a host with few documents isn't judged by chance. A host is rejected if such a
    share is above ``most`` for one of the rules.

    Only counts are stored and moved, never texts. Null and empty texts have no words; rows without a host are judged
    alone (host_rejected is false); repeated rows count each; an empty table gives no rows.
    """
    counted = docs.select("doc_id", F.col(host).alias("host"), text_counts(F.col("text")).alias("c"))
    counted = counted.select("doc_id", "host", "c.*").select("*", F.col("lines.n").alias("n_lines"), F.col("lines.dup").alias("n_dup_lines")).drop("lines")
    failed = F.filter(F.array(*[F.when(F.expr(r), F.lit(name)) for name, r in rules.items()]), lambda x: x.isNotNull())
    counted = counted.withColumn("failed_rules", failed).checkpoint()
    sums = [F.count_if(F.array_contains("failed_rules", name)).alias(name) for name in rules]
    hosts = counted.where("host is not null").groupBy("host").agg(F.count("*").alias("n"), *sums)
    priors = hosts.agg(*[beta_prior(F.col(name) / F.col("n")).alias(f"_{name}") for name in rules])
    rates = {name: (F.col(name) + F.col(f"_{name}.a")) / (F.col("n") + F.col(f"_{name}.a") + F.col(f"_{name}.b")) for name in rules}
    rejected = hosts.crossJoin(F.broadcast(priors)).where(F.greatest(*rates.values()) > most)  # one row of priors
    verdicts = rejected.select("host", F.lit(True).alias("host_rejected"))
    return counted.join(verdicts, "host", "left").withColumn("host_rejected", F.coalesce("host_rejected", F.lit(False)))


def beta_prior(rate: Column) -> Column:
    """struct(a, b) of the beta distribution with the mean and variance of the hosts' rates, worth 2 to 1000 documents."""
    mean = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), F.avg(rate)))
    worth = mean * (1 - mean) / F.greatest(F.var_pop(rate), F.lit(1e-9)) - 1
    worth = F.greatest(F.lit(2.0), F.least(F.lit(1000.0), worth))
    return F.struct((mean * worth).alias("a"), ((1 - mean) * worth).alias("b"))
