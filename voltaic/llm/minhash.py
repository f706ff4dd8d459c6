"""Near-duplicate documents by HyperMinHash sketches of their word shingles.

A sketch has 128 registers.  Each keeps the smallest hash of the text's shingles
under a hash function of its own, shortened to 16 bits: the number of leading
zeros and the ten bits after the first one.  Texts whose sketches agree in one of
32 bands of four registers are candidates; two texts with four fifths of their
shingles in common miss all bands once in twenty million pairs.  A candidate goes
on if its estimated similarity, corrected for registers that agree by chance,
comes near the threshold, and is then decided on the whole shingle sets.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.batches import map_batches
from voltaic.llm.components import connected_components
from voltaic.llm.pieces import gather
from voltaic.sources.tables import cut_lineage

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
REGISTERS = 128
MANTISSA = 10
BAND = 4
#: An odd factor for each register's hash function.
FACTORS = np.random.default_rng(11).integers(0, 2**63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
#: How far an estimate may lie under the threshold, in standard deviations, before a candidate is dropped.
DEVIATIONS = 5
#: Shingles of a group that are compared in one task.
PIECE = 4_000_000
#: Distinct words that a task remembers before it starts anew.
MOST_WORDS = 500_000


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers; different ones stay different."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


class Shingler:
    """Turns texts into sorted arrays of the 64-bit hashes of their distinct shingles."""

    def __init__(self, shingle_words: int):
        self.shingle_words, self.hashes = shingle_words, WordHashes()

    def __call__(self, text: bytes | None) -> np.ndarray:
        words = (text or b"").translate(LOWER).split()
        if len(self.hashes) > MOST_WORDS:
            self.hashes.clear()
        hashes = np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))
        size = min(self.shingle_words, len(words))
        shingles = np.full(len(words) - size + 1 if size else 0, size, np.uint64)
        for k in range(size):
            shingles = mix(shingles * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(shingles)])
        return np.unique(shingles)


class WordHashes(dict):
    """The 64-bit hash of each word, computed when it is first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def registers_of(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set of shingle hashes, which mustn't be empty."""
    least = np.full(REGISTERS, 2**64 - 1, np.uint64)
    for k in range(0, len(shingles), 2000):
        np.minimum(least, (shingles[k : k + 2000, None] * FACTORS).min(axis=0), out=least)
    # The exponent of a float is the place of the first bit; adding would round up, so low bits are cut first.
    _, length = np.frexp((least >> np.uint64(10)).astype(np.float64))
    length = np.maximum(length + 10, MANTISSA + 1)
    mantissa = least >> (length - 1 - MANTISSA).astype(np.uint64) & np.uint64(2**MANTISSA - 1)
    return ((64 - length) << MANTISSA | mantissa.astype(np.int64)).astype("<u2")


def sketch(docs: DataFrame, shingle_words: int) -> DataFrame:
    """The shingle set of every row of ``docs`` (``doc_id``, ``text``) in short.

    ``node`` is a 64-bit digest of the whole set, null if it is empty.
    ``text_hash`` finds the text again.
    """

    def run(batches):
        shingler = Shingler(shingle_words)
        for batch in batches:
            sizes, nodes, registers = [], [], []
            for text in batch.column(2).cast("binary").to_pylist():
                shingles = shingler(text)
                sizes.append(len(shingles))
                nodes.append(node_of(shingles) if len(shingles) else None)
                registers.append(registers_of(shingles).tobytes() if len(shingles) else None)
            yield {"doc_id": batch.column(0), "text_hash": batch.column(1), "n_shingles": sizes, "node": nodes, "registers": registers}

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return map_batches(rows, {"doc_id": "long", "text_hash": "long", "n_shingles": "long", "node": "long", "registers": "binary"}, run)


def node_of(shingles: np.ndarray) -> int:
    return int(np.bitwise_xor.reduce(mix(shingles + np.uint64(len(shingles)))).view(np.int64))


def bands(sets: DataFrame) -> DataFrame:
    """(``key``, ``node``) for each band of registers of every row of ``sets``."""

    def run(batches):
        for batch in batches:
            nodes = batch.column(0).to_numpy(zero_copy_only=False)
            registers = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<u8")
            count = REGISTERS // BAND
            keys = mix(registers + np.tile(mix(np.arange(1, count + 1, dtype=np.uint64)), len(nodes)))
            yield {"key": keys.view(np.int64), "node": np.repeat(nodes, count)}

    return map_batches(sets.select("node", "registers"), {"key": "long", "node": "long"}, run)


def chance_agreement(n: np.ndarray) -> np.ndarray:
    """How often registers of two disjoint sets of ``n`` shingles each agree."""
    low = 0.5 ** np.arange(1, 65)
    octaves = np.exp(-2 * n[:, None] * low) - np.exp(-4 * n[:, None] * low)
    return (n[:, None] / 2 * low * octaves).sum(axis=1) / 2**MANTISSA


def spanning_links(shingles: list[np.ndarray], registers: np.ndarray, percent: int) -> list[tuple[int, np.ndarray]]:
    """Links between sets with ``percent`` of their shingles in common, enough to connect all that such links connect.

    Sets are compared with one that has been reached only as long as they haven't
    been reached themselves.  Those whose estimated similarity is clearly too low
    aren't compared in whole.
    """
    sizes = np.array([len(x) for x in shingles])
    values = np.unique(np.concatenate(shingles), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(values.max() + 1, bool)
    share, chance = percent / 100, chance_agreement(sizes)
    least = share - DEVIATIONS * (share * (1 - share) / REGISTERS) ** 0.5
    links, left = [], np.arange(len(sizes))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = 100 * np.minimum(sizes[left], sizes[one]) >= percent * np.maximum(sizes[left], sizes[one])
            places = np.flatnonzero(near)
            agree = (registers[left[places]] == registers[one]).mean(axis=1)
            places = places[(agree - chance[one]) / (1 - chance[one]) >= least]
            if not len(places):
                continue
            others = left[places]
            own = values[starts[one] : starts[one] + sizes[one]]
            marked[own] = True
            hits = marked[gather(starts[others], sizes[others], values)]
            marked[own] = False
            common = np.add.reduceat(hits, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
            places = places[100 * common >= percent * (sizes[one] + sizes[others] - common)]
            if len(places):
                links.append((one, left[places]))
                reached += left[places].tolist()
                left = np.delete(left, places)
    return links


def shingle_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """(``node``, ``shingles``, ``registers``) for the texts whose ``text_hash`` is in ``wanted``."""

    def run(batches):
        shingler = Shingler(shingle_words)
        for batch in batches:
            found = [shingler(text) for text in batch.column(0).cast("binary").to_pylist()]
            yield {
                "node": [node_of(x) for x in found],
                "shingles": [x.tobytes() for x in found],
                "registers": [registers_of(x).tobytes() for x in found],
            }

    texts = docs.select("text").withColumn("text_hash", F.xxhash64("text"))
    texts = texts.join(wanted.hint("merge"), "text_hash", "left_semi")
    return map_batches(texts.dropDuplicates(["text_hash"]).select("text"), {"node": "long", "shingles": "binary", "registers": "binary"}, run)


def compare_groups(members: DataFrame, shingles: DataFrame, percent: int, piece: int = PIECE) -> DataFrame:
    """Links (``a``, ``b``) that connect what is similar within each group of ``members`` (``first``, ``node``, ``n_shingles``).

    A group with more than ``piece`` shingles is split, and every two of its
    pieces meet in a task.
    """
    group = ["first", "i", "j"]
    pieces = members.groupBy("first").agg(F.ceil(F.sum("n_shingles") / piece).alias("pieces"))
    dealt = members.join(pieces, "first").withColumn("piece", F.pmod(F.xxhash64("node"), "pieces"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0L, pieces - 1)"))).where("piece <> other or pieces = 1")
    dealt = dealt.select("first", F.least("piece", "other").alias("i"), F.greatest("piece", "other").alias("j"), "node")

    def links_of(rows: list[tuple]) -> dict:
        nodes = np.array([row[0] for row in rows])
        registers = np.frombuffer(b"".join(row[2] for row in rows), "<u2").reshape(-1, REGISTERS)
        links = spanning_links([np.frombuffer(row[1], "<u8") for row in rows], registers, percent)
        a, b = (np.concatenate(side) for side in zip(*((np.full(len(b), a), b) for a, b in links))) if links else ([], [])
        return {"a": nodes[np.array(a, int)], "b": nodes[np.array(b, int)]}

    def run(batches):
        key, rows = None, []
        for batch in batches:
            first, i, j, *row = (column.to_pylist() for column in batch.columns)
            for now, row in zip(zip(first, i, j), zip(*row)):
                if now != key:
                    if len(rows) > 1:
                        yield links_of(rows)
                    key, rows = now, []
                rows.append(row)
        if len(rows) > 1:
            yield links_of(rows)

    whole = dealt.join(shingles, "node").select(*group, "node", "shingles", "registers")
    return map_batches(whole.repartition(*group).sortWithinPartitions(*group), {"a": "long", "b": "long"}, run)


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 2, percent: int = 80, piece: int = PIECE) -> DataFrame:
    """Group the documents linked by ``percent`` or more of their distinct word shingles in common.

    Returns (``doc_id``, ``n_shingles``, ``component_id``, ``kept``) for every
    row of ``docs``; the component is named after the smallest ``doc_id`` that
    links lead to, and that document is kept.  ASCII letters count as lower case.
    A text with fewer words is one shingle; one without words, or null, has none
    and is linked with nothing.  Rows without a ``doc_id`` link others but never
    name a component; one in a group without numbered rows is kept.  Other
    columns are ignored.

    Equal shingle sets are compared once.  Sets that share a band are gathered
    under the first of them, mostly the same one for all bands of a large group,
    and compared there.
    """
    sketched = cut_lineage(spark, sketch(docs, shingle_words), "sketches")
    sets = sketched.where("node is not null").groupBy("node", "n_shingles")
    sets = cut_lineage(spark, sets.agg(F.min("registers").alias("registers"), F.min("text_hash").alias("text_hash")), "shingle-sets")
    keyed = cut_lineage(spark, bands(sets), "sketch-bands")
    shared = keyed.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last")
    members = keyed.join(shared.select("key", "first"), "key").select("first", "node").distinct()
    members = cut_lineage(spark, members.join(sets.drop("registers"), "node"), "band-members")
    shingles = shingle_sets(docs, members.select("text_hash").distinct(), shingle_words)
    links = compare_groups(members.drop("text_hash"), shingles, percent, piece)
    groups = connected_components(spark, cut_lineage(spark, links, "shingle-links"))

    named = sketched.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    names = named.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("name"))
    named = named.join(names, "group", "left").withColumn("component_id", F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("name")))
    kept = F.col("component_id").isNull() | F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    return named.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))
