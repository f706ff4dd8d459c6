"""Language identification by known words, with character n-grams for the others.

A word that the model knows is scored by its frequency in each language.  One
that it doesn't know is scored by its longest character n-grams that are known:
those of five characters, else of four, and so on down to single letters.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.llm.batches import map_batches
from voltaic.llm.pieces import Numbering
from voltaic.sources.tables import cut_lineage

LONGEST = 5
UNKNOWN = "und"
#: Words that a task remembers before it starts anew.
MOST_WORDS = 500_000
find_words = regex.compile(r"\p{L}[\p{L}\p{M}]*").findall


def learn_languages(docs: DataFrame, most_docs: int = 20_000, most_terms: int = 50_000) -> pa.Table:
    """Learn term frequencies from ``docs`` (``text``, ``lang``).

    The model is fitted on a random sample of about ``most_docs`` rows at most, in
    which each language has the same share, or all its rows if they are fewer.  It keeps,
    for each language, the most frequent words and n-grams of each length: all that
    occur so often that no more than ``most_terms`` do.  Returns a table of ``lang``,
    ``size`` (0 for words, else the n-gram's length), ``term``, ``n`` and the
    ``total`` of its language and size, or an empty one if no row has both text
    and language.
    """
    labelled = docs.select("text", "lang").where("text is not null and lang is not null")
    rows = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    sample = labelled.sampleBy("lang", {lang: min(1.0, most_docs / len(rows) / n) for lang, n in rows.items()}, seed=0)

    def run(batches):
        words: Counter = Counter()
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words.update((lang, word) for word in find_words(text.lower()))
        if words:
            yield {"lang": [x for x, _ in words], "term": [x for _, x in words], "n": list(words.values())}

    words = map_batches(sample, {"lang": "string", "term": "string", "n": "long"}, run)
    words = words.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    bound = F.concat(F.lit("<"), F.col("term"), F.lit(">"))

    def grams(size: int) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.char_length(bound)), lambda k: k <= F.char_length(bound) - size + 1)
        return F.transform(starts, lambda k: F.struct(F.lit(size).alias("size"), F.substring(bound, k, F.lit(size)).alias("term")))

    whole = F.array(F.struct(F.lit(0).alias("size"), F.col("term").alias("term")))
    parts = F.flatten(F.array(whole, *(grams(size) for size in range(1, LONGEST + 1))))
    terms = words.select("lang", "n", F.explode(parts).alias("t")).groupBy("lang", "t.size", "t.term").agg(F.sum("n").alias("n"))
    # How many terms have each count tells from which count on they fit: a few thousand rows, not all terms, are put in order.
    terms = cut_lineage(docs.sparkSession, terms, "languages")
    counts = terms.groupBy("lang", "size", "n").agg(F.count(F.lit(1)).alias("terms"))
    group = Window.partitionBy("lang", "size")
    placed = counts.withColumn("total", F.sum(F.col("n") * F.col("terms")).over(group)).withColumn(
        "place", F.sum("terms").over(group.orderBy(F.desc("n")))
    )
    kept = placed.where(F.col("place") <= most_terms).groupBy("lang", "size").agg(F.min("n").alias("least"), F.first("total").alias("total"))
    return terms.join(F.broadcast(kept), ["lang", "size"]).where("n >= least").drop("least").toArrow()


class Identifier:
    """Scores words in each language of a model from ``learn_languages``."""

    def __init__(self, model: pa.Table):
        model = model.to_pandas()
        self.languages = sorted(model["lang"].unique())
        column = {lang: k for k, lang in enumerate(self.languages)}
        self.rows = [{} for _ in range(LONGEST + 1)]
        self.scores = []
        for size, part in model.groupby("size"):
            rows = part["term"].factorize()
            n = np.zeros((len(rows[1]), len(self.languages)))
            columns = part["lang"].map(column).to_numpy()
            n[rows[0], columns] = part["n"]
            totals = np.ones(len(self.languages))
            totals[columns] = part["total"]
            # A term that a language lacks counts as half an occurrence in the largest one, lest few texts make a language likely.
            self.rows[size] = dict(zip(rows[1], np.log(np.maximum(n / totals, 0.5 / totals.max()))))
        self.clear()

    def clear(self) -> None:
        self.numbers, self.known = Numbering(), np.empty((0, len(self.languages)))

    def score(self, word: str) -> np.ndarray:
        """The word's log frequency in each language, or the mean of its longest known n-grams'."""
        if word in self.rows[0]:
            return self.rows[0][word]
        bound = f"<{word}>"
        for size in range(min(LONGEST, len(bound)), 0, -1):
            grams = (bound[k : k + size] for k in range(len(bound) - size + 1))
            found = [self.rows[size][gram] for gram in grams if gram in self.rows[size]]
            if found:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages))

    def __call__(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text, and its share of the likelihood of all."""
        if len(self.numbers) > MOST_WORDS:
            self.clear()
        number = self.numbers.__getitem__
        rows = []
        for text in texts:
            words = find_words((text or "").lower())
            rows.append(np.fromiter(map(number, words), np.int64, len(words)))
        new = [self.score(word) for word in list(self.numbers)[len(self.known) :]]
        self.known = np.concatenate([self.known, *([new] if new else [])])
        best, share = [], np.zeros(len(texts))
        for k, row in enumerate(rows):
            if not len(row) or not self.languages:
                best.append(UNKNOWN)
                continue
            likelihood = self.known[row].sum(axis=0)
            top = int(likelihood.argmax())
            best.append(self.languages[top])
            share[k] = 1 / np.exp(likelihood - likelihood[top]).sum()
        return best, share


def identify_languages(spark: SparkSession, docs: DataFrame, model: pa.Table) -> DataFrame:
    """Predict the language of every row of ``docs`` (``doc_id``, ``text``) from the text alone.

    Returns (``doc_id``, ``lang_pred``, ``score``), the score from 0 to 1.  A text
    that is null or has no letter is ``und`` with score 0, as is every text if
    the model is empty.  Of languages that fit equally the first by name wins.
    """
    sent = spark.sparkContext.broadcast(model)

    def run(batches):
        identify = Identifier(sent.value)
        for batch in batches:
            languages, share = identify(batch.column(1).to_pylist())
            yield {"doc_id": batch.column(0), "lang_pred": languages, "score": share}

    columns = {"doc_id": "long", "lang_pred": "string", "score": "double"}
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), columns, run)
