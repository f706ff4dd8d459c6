"""Finding passages of test items in training documents, edited ones too.

Each test item has seeds: its runs of four words, without the quarter that is
the most common in the corpus.  Where a document has a seed, the words around it are
aligned with the whole item by the method of Smith and Waterman, which lets
words be changed, left out or put in.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.batches import map_batches
from voltaic.llm.lookup import Lookup

SEED = 4
#: Characters of test items that are sent to the executors at a time; more items take more passes over the documents.
SENT = 20_000_000
#: What a changed, missing or added word costs; a common word gains 1.
COST = 0.5
#: A passage that scores so many words is one of its item however long the item is.
ENOUGH = 25
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
#: ASCII letters in lower case, and punctuation and control characters as spaces.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: bytes | None) -> np.ndarray:
    """The hashes of a text's words, without ASCII case and punctuation."""
    words = (text or b"").translate(PLAIN).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def seeds_of(words: np.ndarray) -> np.ndarray:
    """The hash of the four words from each place on."""
    n = max(0, len(words) - SEED + 1)
    return sum((words[k : k + n] * MULTIPLIERS[k] for k in range(SEED)), np.zeros(n, np.uint64))


def best_scores(item: np.ndarray, words: np.ndarray) -> np.ndarray:
    """For each place in ``words``, the best score of a local alignment with ``item`` that ends there."""
    row, best, slope = np.zeros(len(words) + 1), np.zeros(len(words)), COST * np.arange(len(words) + 1)
    for word in item:
        above = np.maximum(row - COST, 0)
        above[1:] = np.maximum(above[1:], row[:-1] + np.where(words == word, 1, -COST))
        # Words put in cost the same each, so the best way to skip some is a running maximum.
        row = np.maximum.accumulate(above + slope) - slope
        np.maximum(best, row[1:], out=best)
    return best


def align(item: np.ndarray, words: np.ndarray) -> tuple[float, int, int]:
    """The best local alignment of ``item`` within ``words``: its score, and where it begins and ends."""
    scores = best_scores(item, words)
    end = int(scores.argmax()) + 1
    backwards = best_scores(item[::-1], words[:end][::-1])
    return float(scores[end - 1]), end - 1 - int(backwards.argmax()), end


class Items:
    """A block of test items with the seeds by which they are found."""

    def __init__(self, items: pd.DataFrame):
        self.ids = items["item_id"].to_numpy()
        self.words = [words_of(None if text is None else text.encode()) for text in items["text"]]
        seeds = [seeds_of(words) for words in self.words]
        self.item = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        self.place = np.concatenate([np.arange(len(s)) for s in seeds] + [np.empty(0, np.int64)])
        self.seeds = np.concatenate([*seeds, np.empty(0, np.uint64)])
        self.index()

    def index(self) -> None:
        order = np.argsort(self.seeds, kind="stable")
        self.item, self.place, self.seeds = self.item[order], self.place[order], self.seeds[order]
        first = np.flatnonzero(np.append(True, self.seeds[1:] != self.seeds[:-1])[: len(self.seeds)])
        self.begins, self.ends = first, np.append(first[1:], len(self.seeds))
        self.find = Lookup(self.seeds[first], np.arange(len(first), dtype=np.float64))

    def keep_rare(self, counts: np.ndarray) -> None:
        """Drop the seeds that the corpus has more often than three quarters of their item's seeds."""
        n = np.repeat(counts, self.ends - self.begins)
        rare = n <= pd.Series(n).groupby(self.item).transform("quantile", 0.75).to_numpy()
        self.item, self.place, self.seeds = self.item[rare], self.place[rare], self.seeds[rare]
        self.index()

    def matches(self, words: np.ndarray, least: float) -> dict[int, tuple[float, int, int]]:
        """The items that a document has a passage of, with its score, begin and end."""
        found = self.find(seeds_of(words))
        hits = np.flatnonzero(~np.isnan(found))
        best: dict[int, tuple[float, int, int]] = {}
        tried: dict[int, int] = {}
        for hit in hits.tolist():
            seed = int(found[hit])
            for k in range(self.begins[seed], self.ends[seed]):
                item = int(self.item[k])
                target = self.words[item]
                slack = len(target) // 4 + 2
                begin = max(0, hit - int(self.place[k]) - slack)
                if begin < tried.get(item, -1):
                    continue  # an earlier seed's window has this one's passage
                tried[item] = begin + slack
                window = words[begin : begin + len(target) + 3 * slack]
                needed = min(least * len(target), ENOUGH)
                if np.isin(target, window).sum() < needed:
                    continue  # no alignment can score more than the words in common
                score, at, end = align(target, window)
                if score >= needed and score / len(target) > best.get(item, (0,))[0]:
                    best[item] = score / len(target), begin + at, begin + end
        return best


def find_leaks(spark: SparkSession, docs: DataFrame, items: DataFrame, least: float = 0.5, sent: int = SENT) -> DataFrame:
    """Find the test items of which documents have a passage, word for word or edited.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Returns a row for each document and item that match: ``doc_id``, ``item_id``,
    ``score`` and the words ``first_word`` to ``end_word`` of the document's best
    passage.  The score is that of the alignment, as a share of the item's words,
    and ``least`` at least, or less where the passage scores ENOUGH words.  Case and punctuation don't count.  Items of fewer
    than four words are never found, as chance would find them everywhere.
    """
    items = items.select("item_id", "text").where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    turns = size // sent + 1
    found = [find_block(spark, docs, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == k), least) for k in range(turns)]
    leaks = found[0]
    for more in found[1:]:
        leaks = leaks.union(more)
    return leaks


def find_block(spark: SparkSession, docs: DataFrame, items: DataFrame, least: float) -> DataFrame:
    """``find_leaks`` for as many items as fit into memory."""
    block = Items(items.withColumn("item_id", F.col("item_id").cast("long")).toPandas())
    sent = spark.sparkContext.broadcast(block)

    def count(batches):
        block, total = sent.value, np.zeros(len(sent.value.begins), np.int64)
        for batch in batches:
            for text in batch.column(0).cast("binary").to_pylist():
                found = block.find(seeds_of(words_of(text)))
                total += np.bincount(found[~np.isnan(found)].astype(np.int64), minlength=len(total))
        seen = np.flatnonzero(total)
        yield {"seed": seen, "n": total[seen]}

    counts = np.zeros(len(block.begins), np.int64)
    counted = map_batches(docs.select("text"), {"seed": "long", "n": "long"}, count).groupBy("seed").agg(F.sum("n").alias("n")).toPandas()
    counts[counted["seed"]] = counted["n"]
    block.keep_rare(counts)
    rare = spark.sparkContext.broadcast(block)

    def search(batches):
        block = rare.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast("binary").to_pylist()):
                rows += [(doc_id, int(block.ids[item]), *match) for item, match in block.matches(words_of(text), least).items()]
            yield dict(zip(columns, zip(*rows))) if rows else {name: [] for name in columns}

    columns = {"doc_id": "long", "item_id": "long", "score": "double", "first_word": "long", "end_word": "long"}
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), columns, search)
