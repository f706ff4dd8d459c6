"""How the words of each source differ from those of the other sources of its language.

Terms are counted under 64-bit digests.  The strings stay in the files that the
counting tasks write: what is shuffled for counting are digests alone.  The
smallest and the largest string of every digest that is frequent enough show
whether several terms share it; if so, their counts are taken apart again.  Only
the terms that are returned get their text back.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.llm.batches import map_batches
from voltaic.llm.pieces import Numbering, slices
from voltaic.sources.tables import cut_lineage

#: Lower-cases ASCII letters and turns all other ASCII characters into spaces.
TERMS = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256))
#: Rows that a task gathers before it merges them and hands them on.
MOST_ROWS = 3_000_000
#: Terms that are compared over all sources in one piece.
PIECE = 50_000
#: Numbers of terms and documents that are packed into one 64-bit number.
TERM_BITS = np.int64(40)
SCALE = 10**9


def merged(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """The distinct keys in order, and the sums of each one's values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return [keys[begins], *(np.add.reduceat(v[order], begins) if len(keys) else v for v in values)]


def count_terms(docs: DataFrame, digest_bits: int = 64) -> DataFrame:
    """Count the terms of each task's documents (``language``, ``grp``: long, ``text``).

    Returns a row for each group and term of a task: ``n`` occurrences in ``docs``
    documents, the term's ``digest`` and its ``place``, a number for the term in
    this task.  One row of each place has the ``term`` itself.
    """

    def run(batches):
        numbers, groups, digests, named = Numbering(), Numbering(), np.empty(0, np.int64), 0
        rows, size = [], 0
        task = TaskContext.get().partitionId()
        for batch in chain(batches, [None]):
            if batch is not None:
                owners = np.array([groups[key] for key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())], np.int64)
                texts = batch.column(2).cast("binary").to_pylist()
                for part in slices(texts):
                    found = [(text or b"").translate(TERMS).split() for text in texts[part]]
                    terms = np.fromiter(map(numbers.__getitem__, chain.from_iterable(found)), np.int64)
                    docs_of = np.repeat(np.arange(len(found)), [len(x) for x in found])
                    keys, n = merged(docs_of << TERM_BITS | terms, np.ones(len(terms), np.int64))
                    keys = owners[part][keys >> TERM_BITS] << TERM_BITS | keys & (1 << TERM_BITS) - 1
                    rows.append(merged(keys, n, np.ones(len(keys), np.int64)))
                    size += len(rows[-1][0])
            if size > MOST_ROWS or batch is None and size:
                keys, n, in_docs = merged(*map(np.concatenate, zip(*rows)))
                rows, size = [], 0
                fresh = list(numbers)[len(digests) :]
                fresh_digests = np.array([xxhash.xxh64_intdigest(term) for term in fresh], np.uint64) >> np.uint64(64 - digest_bits)
                digests = np.concatenate([digests, fresh_digests.view(np.int64)])
                terms = keys & (1 << TERM_BITS) - 1
                first = np.zeros(len(terms), bool)
                first[np.unique(terms, return_index=True)[1]] = True
                first &= terms >= named
                texts_of = pa.array(fresh, pa.binary()).cast(pa.string()).take(pa.array(terms - named, mask=~first))
                named = len(digests)
                languages, sources = np.array(list(groups), np.int64)[keys >> TERM_BITS].T
                values = {"language": languages, "grp": sources, "digest": digests[terms], "n": n, "docs": in_docs, "place": task << 40 | terms}
                for k in range(0, len(terms), 200_000):
                    yield {name: v[k : k + 200_000] for name, v in values.items()} | {"term": texts_of[k : k + 200_000]}

    columns = dict.fromkeys(["language", "grp", "digest", "n", "docs", "place"], "long") | {"term": "string"}
    return map_batches(docs.select("language", "grp", "text"), columns, run)


def frequent(counts: DataFrame, term: list[str], min_docs: int) -> DataFrame:
    """Counts by group of the terms that ``min_docs`` documents of their language have, with their count in the language."""
    # Dealt out by term, so that no further exchange is needed for the sums over its groups.
    dealt = counts.repartition("language", *term).groupBy("language", *term, "grp").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("language", *term)
    summed = dealt.select("language", *term, "grp", "n", F.sum("n").over(of_term).alias("n_all"), F.sum("docs").over(of_term).alias("docs"))
    return summed.where(F.col("docs") >= min_docs).drop("docs")


def kept_terms(spark: SparkSession, counted: DataFrame, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """The kept terms' counts by group, and the texts of digests.

    ``term`` is null in the first, unless its digest belongs to several terms.
    """
    kept = cut_lineage(spark, frequent(counted.drop("term", "place"), ["digest"], min_docs), "frequent-digests")
    texts = counted.where("term is not null").select("digest", "place", "term")
    names = texts.join(kept.select("digest").distinct(), "digest", "left_semi").groupBy("digest").agg(F.min("term").alias("text"), F.max("term").alias("last"))
    names = cut_lineage(spark, names, "digest-texts")
    # Hardly any digest is shared.  Written out, they are known to be few, and the counts and texts need no exchange to find theirs.
    shared = cut_lineage(spark, names.where("text <> last").select("digest"), "shared-digests")
    apart = counted.drop("term").join(shared, "digest").join(texts.join(shared, "digest").select("place", "term"), "place")
    apart = frequent(apart, ["digest", "term"], min_docs)
    whole = kept.join(shared, "digest", "left_anti").withColumn("term", F.lit(None).cast("string"))
    return cut_lineage(spark, whole.unionByName(apart), "kept-terms"), names.select("digest", "text")


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 (count + 2) / total), in two steps so that large counts don't overflow."""
    high, rest = np.divmod((count + 2) * 10**5, total)
    return 1 + high * 10**4 + rest * 10**4 // total


def share_of(count: str, total: str) -> Column:
    return F.expr(f"1 + {SCALE} * CAST({count} + 2 AS DECIMAL(28, 0)) div {total}")


def compare_sources(kept: DataFrame, totals: DataFrame, pieces: int) -> DataFrame:
    """(``a``, ``b``, ``value``) for every two groups of a language: their difference summed over all kept terms.

    The terms of a language are dealt over ``pieces`` tasks, each of which sums up
    its own.
    """

    def run(terms: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values("grp", ignore_index=True)
        ids, total = groups["grp"].to_numpy(), groups["total"].to_numpy()
        rows = pd.factorize(pd.MultiIndex.from_frame(terms[["digest", "term"]].fillna("")))[0]
        columns, n = np.searchsorted(ids, terms["grp"].to_numpy()), terms["n"].to_numpy()
        order = np.argsort(rows, kind="stable")
        rows, columns, n = rows[order], columns[order], n[order]
        sums = np.zeros((len(ids), len(ids)), np.int64)
        step = max(1, 2_000_000 // max(1, len(ids)))
        for begin in range(0, rows[-1] + 1 if len(rows) else 0, step):
            part = slice(*np.searchsorted(rows, [begin, begin + step]))
            counts = np.zeros((min(step, rows[-1] + 1 - begin), len(ids)), np.int64)
            counts[rows[part] - begin, columns[part]] = n[part]
            p = share(counts, total)
            for k in range(len(ids)):
                sums[k, k + 1 :] += ((p[:, k + 1 :] - p[:, k : k + 1]) ** 2 // (p[:, k + 1 :] + p[:, k : k + 1])).sum(axis=0)
        a, b = np.triu_indices(len(ids), 1)
        return pd.DataFrame({"a": ids[a], "b": ids[b], "value": sums[a, b]})

    dealt = kept.withColumn("piece", F.pmod("digest", F.lit(pieces))).select("language", "piece", "digest", "term", "grp", "n")
    spread = totals.select("language", "grp", "total", F.explode(F.expr(f"sequence(0L, {pieces - 1}L)")).alias("piece"))
    sums = dealt.groupBy("language", "piece").cogroup(spread.groupBy("language", "piece")).applyInPandas(run, "a long, b long, value long")
    return sums.groupBy("a", "b").agg(F.sum("value").alias("value"))


def audit_sources(spark: SparkSession, docs: DataFrame, min_docs: int = 10, top: int = 10, digest_bits: int = 64) -> DataFrame:
    """Compare the word use of every source of ``docs`` (``text``, ``lang``, ``source``) with the rest of its language.

    A term is a run of ASCII letters and characters beyond ASCII; ASCII letters
    count as lower case.  Each language keeps the terms that at least ``min_docs``
    of its documents have.  A term's share in a group is smoothed by two
    occurrences and held in whole billionths; two shares p and q differ by
    (p - q)^2 / (p + q), rounded down.

    Returns (``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``).  Part
    ``pair`` has each other source of the language with the sum of all
    differences; part ``term`` the ``top`` terms that the source uses more than
    its language does.  Null texts, languages and sources count as empty ones.
    Documents without terms still make a group.  Other columns are ignored.
    """
    text, lang, source = (F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source"))
    rows = docs.select(text, lang, source).select("*", F.xxhash64("lang").alias("language"), F.xxhash64("lang", "source").alias("grp"))
    groups = cut_lineage(spark, rows.select("lang", "source", "language", "grp").distinct(), "sources")
    kept, names = kept_terms(spark, cut_lineage(spark, count_terms(rows, digest_bits), "term-counts"), min_docs)

    vocabularies = kept.groupBy("language").agg(F.count_distinct("digest", F.coalesce("term", F.lit(""))).alias("terms"))
    sizes = kept.groupBy("grp").agg(F.sum("n").alias("size"))
    totals = groups.join(vocabularies, "language", "left").join(sizes, "grp", "left").na.fill(0)
    all_sizes = Window.partitionBy("language")
    totals = totals.select(
        "language", "grp", "lang", "source",
        (F.col("size") + 2 * F.col("terms")).alias("total"), (F.sum("size").over(all_sizes) + 2 * F.col("terms")).alias("total_all"), "terms",
    )
    totals = cut_lineage(spark, totals, "source-sizes")

    pieces = (totals.agg(F.max("terms")).first()[0] or 0) // PIECE + 1
    sums = compare_sources(kept, totals.where("terms > 0"), pieces)
    one, other = totals.select("language", "lang", "source", "grp"), totals.select("language", F.col("source").alias("item"), F.col("grp").alias("other"))
    pairs = one.join(other, "language").where("grp <> other").withColumns({"a": F.least("grp", "other"), "b": F.greatest("grp", "other")})
    pairs = pairs.join(sums, ["a", "b"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    shares = kept.join(totals.select("grp", "lang", "source", "total", "total_all"), "grp")
    shares = shares.select("grp", "lang", "source", "digest", "term", share_of("n", "total").alias("p"), share_of("n_all", "total_all").alias("q"))
    rising = shares.where("p > q").withColumn("value", F.expr("(p - q) * (p - q) div (p + q)"))
    by_value = Window.partitionBy("grp").orderBy(F.desc("value"))
    # Terms that tie with the last place stay until their texts decide.
    best = rising.withColumn("place", F.rank().over(by_value)).where(F.col("place") <= top)
    best = best.join(names, "digest").select("lang", "source", F.lit("term").alias("part"), F.coalesce("term", "text").alias("item"), "value")
    in_order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = pairs.union(best).withColumn("rank", F.row_number().over(in_order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))
