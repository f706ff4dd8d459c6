"""Near-duplicate documents by SimHash fingerprints, matched through Golay codewords.

Two fingerprints of 64 bits that differ in at most three bits agree wholly on
one of their four 16-bit blocks.  The other 48 bits form two halves, one of
which has at most one error.  Each half (its first 23 bits) is decoded with the
perfect binary Golay code: a word and its neighbour at distance one always have
a codeword within distance four in common, and a word has one or six of those.
A key is a block's bits with such a codeword's index, so every pair to be found
shares a key, while chance rarely makes two others share one.
"""

from __future__ import annotations

from itertools import chain, combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.batches import map_batches
from voltaic.llm.components import connected_components
from voltaic.sources.tables import cut_lineage

MAX_BITS = 3
#: Fingerprints of one key that are compared in one piece.
PIECE = 50_000
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Generator polynomial of the Golay code of length 23: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number.

    ASCII letters count as lower case and repeated shingles count each time.  A
    text with fewer words is one shingle; one without words, or null, gives zero.
    """
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", len(words) - size + 1)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(``doc_id``, ``fingerprint``) of every row of ``docs`` (``doc_id``, ``text``)."""

    def run(batches):
        for batch in batches:
            texts = batch.column(1).cast("binary").to_pylist()
            yield {"doc_id": batch.column(0), "fingerprint": [simhash(text, shingle_words) for text in texts]}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), {"doc_id": "long", "fingerprint": "long"}, run)


def golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What decoding needs: remainders of the upper 12 bits, error patterns and codeword steps by syndrome.

    The steps lead from the nearest codeword's index to those of all codewords
    within distance four of the word; -1 fills up the rows that have only one.
    """
    upper = np.arange(4096, dtype=np.int64) << 11
    for bit in range(22, 10, -1):
        upper ^= np.where(upper >> bit & 1, GENERATOR << (bit - 11), 0)
    errors = np.zeros(2048, np.int64)
    for size in range(1, 4):
        for bits in combinations(range(23), size):
            e = sum(1 << b for b in bits)
            errors[(e & 2047) ^ upper[e >> 11]] = e
    words = np.arange(4096, dtype=np.int64) << 11 | upper
    sevens = words[np.bitwise_count(words) == 7]
    steps = np.full((2048, 6), -1)
    steps[:, 0] = 0
    for syndrome in np.flatnonzero(np.bitwise_count(errors) == 3):
        steps[syndrome, 1:] = sevens[sevens & errors[syndrome] == errors[syndrome]] >> 11
    return upper, errors, steps


def keys_of(prints: np.ndarray, tables: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Every key of each fingerprint: the fingerprints' positions and, beside them, the keys."""
    upper, errors, steps = tables
    blocks = [(prints >> np.uint64(16 * k) & np.uint64(0xFFFF)).astype(np.int64) for k in range(4)]
    rows, keys = [], []
    for k in range(4):
        a, b, c = (blocks[j] for j in range(4) if j != k)
        rest = a << 32 | b << 16 | c
        for half in range(2):
            word = rest >> 24 * half & 0x7FFFFF
            syndrome = (word & 2047) ^ upper[word >> 11]
            near = steps[syndrome]
            row, column = np.nonzero(near >= 0)
            index = ((word ^ errors[syndrome]) >> 11)[row] ^ near[row, column]
            rows.append(row)
            keys.append((2 * k + half) << 28 | blocks[k][row] << 12 | index)
    return np.concatenate(rows), np.concatenate(keys)


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected within ``max_bits``: fewer than there are fingerprints."""
    links, left = [], prints
    while len(left) > 1:
        reached, left = [left[:1]], left[1:]
        while reached and len(left):
            for one in reached.pop():
                near = np.bitwise_count(left ^ one) <= max_bits
                if near.any():
                    found, left = left[near], left[~near]
                    links.append((np.full(len(found), one), found))
                    reached.append(found)
    return links


def key_table(prints: DataFrame) -> DataFrame:
    """(``key``, ``fingerprint``) for every key of every row of ``prints``."""

    def run(batches):
        tables = golay_tables()
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            rows, keys = keys_of(values.view(np.uint64), tables)
            yield {"key": keys, "fingerprint": values[rows]}

    return map_batches(prints.select("fingerprint"), {"key": "long", "fingerprint": "long"}, run)


def compare_groups(keyed: DataFrame, max_bits: int, piece_rows: int = PIECE) -> DataFrame:
    """Verified links (``a``, ``b``) between fingerprints that share a key.

    They connect all that is connected within a key.  A key with ``piece_rows``
    fingerprints or more isn't compared here: its rows come back with ``b``
    null, their ``key`` and the number of the ``piece`` they belong to.
    """

    def run(batches):
        key, value = np.empty(0, np.int64), np.empty(0, np.uint64)
        large, pieces = None, 0
        for batch in chain(batches, [None]):
            if batch is not None:
                key = np.concatenate([key, batch.column(0).to_numpy(zero_copy_only=False)])
                value = np.concatenate([value, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
            if not len(key):
                continue
            ends = np.append(np.flatnonzero(key[1:] != key[:-1]) + 1, len(key))
            begins = np.append(0, ends[:-1])
            links, waiting = [], len(key)
            for g in np.flatnonzero((ends - begins > 1) | (key[begins] == large) | (ends == len(key))):
                k, group = int(key[begins[g]]), value[begins[g] : ends[g]]
                is_open = ends[g] == len(key) and batch is not None  # the next batch may have more of it
                if len(group) >= piece_rows or k == large and not is_open:
                    pieces = pieces + 1 if k == large else 0
                    large = k
                    yield {"a": group.view(np.int64), "b": [None] * len(group), "key": [k] * len(group), "piece": [pieces] * len(group)}
                elif is_open:
                    waiting = begins[g]
                else:
                    links += spanning_links(group, max_bits)
            key, value = key[waiting:], value[waiting:]
            if links:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*links))
                yield {"a": a, "b": b, "key": [None] * len(a), "piece": [None] * len(a)}

    dealt = keyed.repartition("key").sortWithinPartitions("key", "fingerprint")
    return map_batches(dealt, {"a": "long", "b": "long", "key": "long", "piece": "long"}, run)


def compare_pieces(pieces: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) within large keys: every two pieces of a key meet in a task of their own."""
    counts = pieces.groupBy("key").agg((F.max("piece") + 1).alias("n"))
    pairs = (
        pieces.join(counts, "key")
        .select("key", "a", "piece", "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("other"))
        .where("other <> piece or n = 1")
        .select("key", F.least("piece", "other").alias("i"), F.greatest("piece", "other").alias("j"), "a")
    )

    def run(group: pd.DataFrame) -> pd.DataFrame:
        links = spanning_links(group["a"].to_numpy().view(np.uint64), max_bits)
        a, b = (np.concatenate(side).view(np.int64) for side in zip(*links)) if links else ([], [])
        return pd.DataFrame({"a": a, "b": b}, dtype="int64")

    return pairs.groupBy("key", "i", "j").applyInPandas(run, "a long, b long")


def near_duplicates(
    spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS, piece_rows: int = PIECE
) -> DataFrame:
    """Group the documents whose SimHash fingerprints are linked by at most ``max_bits`` differing bits.

    Returns (``doc_id``, ``fingerprint``, ``component_id``) for every row of
    ``docs``; the component is named after the smallest ``doc_id`` that links
    lead to.  Equal fingerprints are compared once, however many documents have
    them.  Documents without words have fingerprint zero and link like others.
    Rows without a ``doc_id`` link others but never name a component, so one
    with no numbered row has a null ``component_id``.  Other columns are ignored.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie in 0..{MAX_BITS}, got {max_bits}")
    signed = cut_lineage(spark, fingerprints(docs, shingle_words), "simhash")
    prints = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    found = cut_lineage(spark, compare_groups(key_table(prints), max_bits, piece_rows), "simhash-links")
    large = compare_pieces(found.where("b is null"), max_bits)
    components = connected_components(spark, found.where("b is not null").select("a", "b").union(large))
    named = prints.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    named = named.withColumn("component", F.coalesce("component", "fingerprint"))
    names = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(names, "component").select("fingerprint", "component_id")
    return signed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
