"""Document quality rules, each evaluated once and kept as a bit.

A ledger holds the measurements of every document and one bit for each rule
that it fails.  A policy is a named set of rules; applying one, or finding out
what the documents would be without one of its rules, reads only the bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[^#*$%&|<>]+"
WINDOW = 8

#: A failing document meets the condition.  A rule's bit is its place in this list: add new ones at the end.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines >= 3 AND 10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "capitals": "2 * n_capitals > word_chars",
}

#: The rules of each version of the policy.  Versions in use never change.
POLICIES = {
    "base": ("too_few_words", "repeated_words"),
    "v1": tuple(RULES),
}


def let(value: Column, use) -> Column:
    """Evaluate ``value`` once for an expression that uses it several times."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, WHITE), "")


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in runs of ``window`` words that occur twice or more in the text."""

    def of_hashes(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("k")))

        def of_sorted(s: Column) -> Column:
            twice = F.filter(
                F.transform(
                    s,
                    lambda x, i: F.when(
                        (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"]), x["k"]
                    ),
                ),
                lambda k: k.isNotNull(),
            )
            # Each run covers the words up to the next one's begin, and at most all its own.
            state = F.struct(F.lit(-window).alias("last"), F.lit(0).alias("n"))
            return F.aggregate(
                F.sort_array(twice),
                state,
                lambda a, k: F.struct(k.alias("last"), (a["n"] + F.least(F.lit(window), k - a["last"])).alias("n")),
            )["n"]

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(F.sort_array(placed), of_sorted))

    runs = F.transform(
        F.sequence(F.lit(1), F.size(words) - (window - 1)), lambda k: F.xxhash64(F.slice(words, k, window))
    )
    return F.when(F.size(words) <= window, 0).otherwise(let(runs, of_hashes))


def measure(docs: DataFrame) -> DataFrame:
    """Measure every text of ``docs`` (``doc_id``, ``text``); a null text counts as empty.

    Words are runs without ASCII white space.  ``n_lines`` are the lines with a
    word and ``n_dup_lines`` those that equal an earlier one.
    """

    def of_words(words: Column) -> Column:
        joined = F.array_join(words, "")
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(joined).cast("long").alias("word_chars"),
            F.char_length(F.regexp_replace(joined, SYMBOLS, "")).cast("long").alias("n_symbols"),
            F.char_length(F.regexp_replace(joined, r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    def of_lines(lines: Column) -> Column:
        n = F.size(lines)
        return F.struct(n.cast("long").alias("n_lines"), (n - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))

    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = docs.select("doc_id", F.array(F.struct(let(words_of(text), of_words).alias("w"), let(lines, of_lines).alias("l"))).alias("m"))
    # Exploding the single struct keeps Spark from measuring again for every column taken out of it.
    return measured.select("doc_id", F.explode("m").alias("m")).select("doc_id", "m.w.*", "m.l.*")


def build_ledger(docs: DataFrame) -> DataFrame:
    """The measurements of every document and ``failures``, with the bits of the rules that it fails."""
    bits = [F.when(F.expr(condition), F.lit(1 << k)).otherwise(0) for k, condition in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure(docs).withColumn("failures", failures.cast("long"))


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def fails(policy: str) -> Column:
    """Whether a row of a ledger fails any rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) != 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: how many documents fail it, and how many fail nothing else.

    The latter would be kept without the rule.  Documents are counted by their
    bits first, so at most 2 to the number of rules rows are shuffled by each task.
    """
    mask = policy_mask(policy)
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(policy_mask_of(name)).alias("bit")) for name in POLICIES[policy]))
    return (
        patterns.select("bits", "n", F.explode(rules).alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("failing_only_this"),
        )
    )


def policy_mask_of(rule: str) -> int:
    return 1 << list(RULES).index(rule)
