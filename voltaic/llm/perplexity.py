"""Quality of documents by their perplexity under a model of trusted text.

The model is an interpolated, modified Kneser-Ney model of characters.  An
n-gram of four UTF-16 units is one 64-bit number: its context is the number
without the last unit, the next shorter n-gram the number without the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.batches import map_batches
from voltaic.llm.lookup import Lookup
from voltaic.sources.tables import cut_lineage

ORDER = 4
#: Characters that are worked on at a time, and the n-grams that a task gathers before it passes them on.
BLOCK = 1_000_000
GATHERED = 2_000_000
#: The most frequent n-grams, at most so many, are sent to every executor; the others are joined.
SENT = 500_000
#: Texts fall into two halves.  What is known of each half's model, made of the other half, has one of these endings.
HALVES = ("_0", "_1")


def blocks(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The n-grams of the texts, a block at a time.

    Yields the rows that a block has parts of, where the n-grams of each begin,
    and the n-grams.  Each character closes one n-gram; before a text stand zeros.
    """
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        units = np.frombuffer(("\0" * (ORDER - 1) + (text or "")).encode("utf-16-le"), "<u2")
        for begin in range(0, len(units) - ORDER + 1, BLOCK):
            part = units[begin : begin + BLOCK + ORDER - 1]
            rows.append(row)
            parts.append(part)
            size += len(part)
            if size >= BLOCK:
                yield block(rows, parts)
                rows, parts, size = [], [], 0
    if rows:
        yield block(rows, parts)


def block(rows: list[int], parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(part) for part in parts]) - ORDER + 1
    units = np.concatenate(parts).astype(np.uint64)
    grams = units[: len(units) - ORDER + 1].copy()
    for k in range(1, ORDER):
        grams <<= np.uint64(16)
        grams |= units[k : len(units) - ORDER + 1 + k]
    inside = np.ones(len(grams), bool)
    seams = np.cumsum(sizes + ORDER - 1)[:-1]
    for k in range(1, ORDER):
        inside[seams - k] = False  # these would join the end of one part to the next
    return np.array(rows), np.cumsum(sizes) - sizes, grams[inside]


def count_grams(docs: DataFrame, models: tuple[str, ...] = ("",)) -> DataFrame:
    """Count the n-grams of ``docs`` (``text``, ``trusted``): (``gram``, ``n``, ``n_trusted``).

    For several models, ``trusted`` and ``n_trusted`` are there with the ending
    of each; a text is trusted for one of them at most.  Tasks add up their own
    counts first.
    """

    def total(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        grams, n = (np.concatenate(column) for column in zip(*counts))
        order = np.argsort(grams, kind="stable")
        grams, n = grams[order], n[order]
        first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        return grams[first], np.add.reduceat(n, first)

    def run(batches):
        kept: dict[int, list] = {side: [] for side in range(-1, len(models))}

        def rows():
            for side, counts in kept.items():
                if counts:
                    grams, n = total(counts)
                    yield {"gram": grams.view(np.int64), "n": n} | {name: n if k == side else 0 * n for k, name in enumerate(totals)}
                    counts.clear()

        for batch in batches:
            texts, *trusted = (column.to_pylist() for column in batch.columns)
            sides = [row.index(True) if True in row else -1 for row in zip(*trusted)]
            for side in kept:
                for _, _, grams in blocks([text for text, t in zip(texts, sides) if t == side]):
                    grams = np.sort(grams)
                    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
                    kept[side].append((grams[first], np.diff(np.append(first, len(grams)))))
                    if sum(len(g) for g, _ in kept[side]) > GATHERED:
                        kept[side][:] = [total(kept[side])]
                        if len(kept[side][0][0]) > GATHERED // 2:
                            yield from rows()
        yield from rows()

    totals = [f"n_trusted{m}" for m in models]
    counted = map_batches(docs.select("text", *(f"trusted{m}" for m in models)), dict.fromkeys(["gram", "n", *totals], "long"), run)
    return counted.groupBy("gram").agg(*(F.sum(name).alias(name) for name in ["n", *totals]))


def discounts(counts: DataFrame, column: str) -> list[float]:
    """What is taken off the counts 1, 2 and from 3 on, from how many n-grams have the counts 1 to 4."""
    row = counts.agg(*(F.count_if(F.col(column) == k) for k in range(1, 5))).first()
    n = [max(1, x) for x in row]  # small corpora may lack some of the counts
    y = n[0] / (n[0] + 2 * n[1])
    return [min(k, max(0.0, k - (k + 1) * y * n[k] / n[k - 1])) for k in (1, 2, 3)]


def score_grams(spark: SparkSession, grams: DataFrame, models: tuple[str, ...] = ("",)) -> DataFrame:
    """The log probability of the last character of every n-gram in ``grams``, as from ``count_grams``.

    Returns (``gram``, ``n``, ``log_p``), ``log_p`` with the ending of each model.
    A model knows its trusted counts alone; n-grams without any get what the
    shorter ones leave them.  Counts and context totals of each length are joined
    to the n-grams by key.
    """

    def discount(c: Column, off: list[float]) -> Column:
        return F.when(c == 1, off[0]).when(c == 2, off[1]).when(c > 2, off[2]).otherwise(0.0)

    grams = grams.select("gram", "n", *(F.col(f"n_trusted{m}").alias(f"c{m}") for m in models))
    counts = grams.drop("n").where(F.greatest(F.lit(0), *(f"c{m}" for m in models)) > 0)
    scored = grams.select("*", *(F.lit(0.0).alias(f"p{m}") for m in models), *(F.lit(1.0).alias(f"left{m}") for m in models))
    for order in range(ORDER, 0, -1):
        # Below the longest n-grams, those count that begin differently, not how often they occur.
        if order < ORDER:
            counts = counts.groupBy(F.col("gram").bitwiseAND((1 << 16 * order) - 1).alias("gram")).agg(
                *(F.count_if(F.col(f"c{m}") > 0).alias(f"c{m}") for m in models)
            )
            counts = cut_lineage(spark, counts, "perplexity")
        off = {m: discounts(counts, f"c{m}") for m in models}
        contexts = counts.groupBy(F.shiftrightunsigned("gram", 16).alias("context")).agg(
            *(F.nullif(F.sum(f"c{m}"), F.lit(0)).alias(f"total{m}") for m in models),
            *(F.sum(discount(F.col(f"c{m}"), off[m])).alias(f"off{m}") for m in models),
        )
        key = F.col("gram") if order == ORDER else F.col("gram").bitwiseAND((1 << 16 * order) - 1)
        scored = scored.withColumn("key", key).withColumn("context", F.shiftrightunsigned("key", 16))
        # Single characters, and so contexts of one or none, are at most 65,536.
        if order < ORDER:
            found = counts.withColumnRenamed("gram", "key")
            scored = scored.join(F.broadcast(found) if order == 1 else found, "key", "left")
        scored = scored.join(F.broadcast(contexts) if order <= 2 else contexts, "context", "left")
        columns = []
        for m in models:
            c, total, left = F.col(f"c{m}"), F.col(f"total{m}"), F.col(f"left{m}")
            p = F.when(c > 0, (c - discount(c, off[m])) / total).otherwise(0.0)
            columns += [(F.col(f"p{m}") + left * p).alias(f"p{m}"), (left * F.coalesce(F.col(f"off{m}") / total, F.lit(1.0))).alias(f"left{m}")]
        scored = scored.select("gram", "n", *columns)
    return scored.select("gram", "n", *(F.log(F.col(f"p{m}") + F.col(f"left{m}") / 65536).alias(f"log_p{m}") for m in models))


def measure_perplexity(spark: SparkSession, docs: DataFrame, scores: DataFrame, sent: int = SENT) -> DataFrame:
    """(``doc_id``, ``lang``, ``perplexity``) of every row of ``docs`` (``doc_id``, ``text``, ``lang``, ``half``).

    ``scores`` has all their n-grams, as from ``score_grams`` for both HALVES.  Texts without
    characters have a null perplexity.  Rows of one ``doc_id`` and ``lang`` are
    taken together.
    """
    # The most frequent n-grams as far as fewer than ``sent`` have their counts or more.
    sizes = scores.groupBy("n").agg(F.count(F.lit(1)).alias("grams"))
    least, seen = 0, 0
    for row in sizes.orderBy(F.desc("n")).toLocalIterator():
        seen += row["grams"]
        if seen > sent:
            least = row["n"]
            break
    log_p = [f"log_p{m}" for m in HALVES]
    table = scores.where(F.col("n") > least).select("gram", *log_p).toArrow()
    # The last column is for n-grams that aren't there.
    known = np.array([np.append(table.column(name).to_numpy(), 0) for name in log_p], np.float32)
    frequent = spark.sparkContext.broadcast((table.column(0).to_numpy(), known))

    def run(batches):
        keys, known = frequent.value
        find = Lookup(keys, np.arange(len(keys), dtype=np.float64))
        for batch in batches:
            total, size = np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            half = batch.column(3).to_numpy()
            rare_rows, rare_grams = [], []
            for rows, starts, grams in blocks(batch.column(1).to_pylist()):
                sizes = np.diff(np.append(starts, len(grams)))
                place = find(grams)
                unknown = np.flatnonzero(np.isnan(place))
                place[unknown] = len(keys)
                log_p = known[np.repeat(half[rows], sizes), place.astype(np.int64)]
                np.add.at(total, rows, np.add.reduceat(log_p, starts, dtype=np.float64))
                np.add.at(size, rows, sizes)
                rare_rows.append(rows[np.searchsorted(starts, unknown, side="right") - 1])
                rare_grams.append(grams[unknown].view(np.int64))
            yield {"doc_id": batch.column(0), "lang": batch.column(2), "half": half, "gram": [None] * len(total), "total": total, "size": size}
            if rare_rows:
                at, zeros = np.concatenate(rare_rows), np.zeros(sum(map(len, rare_rows)))
                yield {"doc_id": batch.column(0).take(at), "lang": batch.column(2).take(at), "half": half[at], "gram": np.concatenate(rare_grams), "total": zeros, "size": zeros.astype(np.int64)}

    columns = {"doc_id": "long", "lang": "string", "half": "int", "gram": "long", "total": "double", "size": "long"}
    parts = map_batches(docs.select(F.col("doc_id").cast("long"), "text", "lang", "half"), columns, run)
    rare = scores.where(F.col("n") <= least).select("gram", *log_p)
    of_half = F.when(F.col("half") == 0, F.col(log_p[0])).otherwise(F.col(log_p[1]))
    summed = parts.join(rare, "gram", "left").groupBy("doc_id", "lang").agg(
        (F.sum("total") + F.coalesce(F.sum(of_half), F.lit(0.0))).alias("total"), F.sum("size").alias("size")
    )
    return summed.select("doc_id", "lang", F.exp(-F.col("total") / F.nullif("size", F.lit(0))).alias("perplexity"))


def classify(spark: SparkSession, docs: DataFrame, trusted: DataFrame, quantile: float = 0.99) -> DataFrame:
    """Tell which documents read like trusted text.

    ``docs`` has ``doc_id``, ``text`` and ``lang``, and ``trusted`` the ``doc_id``
    of documents known to be good.  There are two models, each made of half of
    the trusted texts, and each text is measured by the one that hasn't seen it;
    copies are in the same half.  So trusted texts read no more easily for being
    known.  A document is kept if its perplexity is at most the ``quantile`` of
    the trusted documents in its language, or of all trusted ones where a
    language, or null, has none.  A text without characters isn't kept; without
    any trusted text, all others are.  Returns (``doc_id``, ``lang``,
    ``perplexity``, ``threshold``, ``kept``), one row for each ``doc_id`` and
    ``lang``.
    """
    half = F.pmod(F.xxhash64("text"), F.lit(2)).cast("int")
    docs = docs.select(F.col("doc_id").cast("long"), "text", "lang", half.alias("half"))
    known = trusted.select(F.col("doc_id").cast("long")).distinct().withColumn("trusted", F.lit(True))
    # Texts move once; the hint makes small and large runs alike.
    marked = docs.join(known.hint("merge"), "doc_id", "left").select(
        "text", *(F.coalesce(F.col("trusted") & (F.col("half") != k), F.lit(False)).alias(f"trusted{m}") for k, m in enumerate(HALVES))
    )
    grams = cut_lineage(spark, count_grams(marked, HALVES), "perplexity")
    scores = cut_lineage(spark, score_grams(spark, grams, HALVES), "perplexity")
    measured = cut_lineage(spark, measure_perplexity(spark, docs, scores), "perplexity")
    good = measured.join(known, "doc_id", "left_semi")
    limit = F.percentile_approx("perplexity", quantile)
    by_lang = good.groupBy(F.col("lang").alias("in_lang")).agg(limit.alias("threshold"))
    overall = good.agg(F.coalesce(limit, F.lit(float("inf"))).alias("overall"))
    judged = measured.join(by_lang, F.col("lang").eqNullSafe(F.col("in_lang")), "left").join(F.broadcast(overall))
    judged = judged.select("doc_id", "lang", "perplexity", F.coalesce("threshold", "overall").alias("threshold"))
    return judged.withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)))
