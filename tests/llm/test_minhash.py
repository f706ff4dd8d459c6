"""HyperMinHash near-duplicates against a comparison of all pairs."""

import random
import re
from fractions import Fraction

import numpy as np
import pytest

from voltaic.llm import minhash


def shingles_of(text):
    words = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    words = [w for w in re.split("[\x20\x09-\x0d]+", words) if w]
    return frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset(words)


def groups_by_brute_force(texts):
    sets = {k: shingles_of(text) for k, text in texts.items()}
    root = {k: k for k in texts}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= Fraction(4, 5):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: (len(sets[k]), find(k)) for k in sets}


@pytest.mark.parametrize("piece", [minhash.PIECE, 100])
def test_groups_are_those_of_all_pairs(spark, piece):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(300)]
    texts = [None, "", " \n", "one", "ONE", "One two", "one two", "a b c d e f", "a b c d e f g", "É x", "é x", "long " * 30_000]
    for size in (5, 12, 40, 90):
        for _ in range(5):
            base = rng.choices(words, k=size)
            for _ in range(8):
                edited = list(base)
                for _ in range(rng.randrange(1 + size // 8)):
                    edited[rng.randrange(size)] = rng.choice(words)
                texts.append(" ".join(edited))
    texts = dict(enumerate(texts))
    rows = [(k, text, k, "a") for k, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node long, key string")
    found = {r.doc_id: r for r in minhash.near_duplicates(spark, docs, piece=piece).collect()}
    assert {k: (r.n_shingles, r.component_id) for k, r in found.items()} == groups_by_brute_force(texts)
    assert all(r.kept == (k == r.component_id) for k, r in found.items())


def test_rows_without_ids_and_repeated_rows(spark):
    rows = [(None, "a b c"), (5, "a b c"), (5, "a b c"), (None, "x y"), (None, None)]
    found = minhash.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(None, 2, 5, False), (5, 2, 5, True), (5, 2, 5, True), (None, 1, None, True), (None, 0, None, True)], key=str
    )
    assert minhash.near_duplicates(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_estimates_come_near_the_similarity():
    """Registers agree as often as the sets are similar, and a little more often by chance."""
    rng = np.random.default_rng(1)
    for share in (0.0, 0.5, 0.8, 0.95):
        errors = []
        for _ in range(60):
            n = 400
            common = round(2 * n * share / (1 + share))
            pool = rng.integers(0, 2**63, 2 * n - common, np.uint64) * np.uint64(2)
            agree = (minhash.registers_of(pool[:n]) == minhash.registers_of(pool[n - common :])).mean()
            chance = minhash.chance_agreement(np.array([n]))[0]
            errors.append((agree - chance) / (1 - chance) - common / (2 * n - common))
        assert abs(np.mean(errors)) < 0.015 and np.abs(errors).max() < 0.2


def test_registers_hold_leading_zeros_and_the_next_bits():
    shingles = np.array([3, 2**40 + 5], np.uint64)
    for factor, register in zip(minhash.FACTORS.tolist(), minhash.registers_of(shingles).tolist()):
        least = min(int(x) * factor % 2**64 for x in shingles.tolist())
        digits = f"{least:064b}"
        zeros = digits.index("1")
        assert register == zeros << 10 | int(digits[zeros + 1 : zeros + 11], 2)
