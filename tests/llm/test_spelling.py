"""Spelling variants against a comparison of every two words."""

import random
import re
from collections import Counter

import pytest

from voltaic.llm import spelling

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def by_brute_force(texts):
    counts = Counter(w for text in texts if text for w in RUN.findall(text.translate(LOWER)) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    rows = {}
    for word, n in counts.items():
        near = [other for other in counts if one_edit(word, other)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 10 * n else None
        rows[word] = form, n, len(near), form and counts[form]
    found = set()
    for word, (form, *rest) in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        found.add((word, form, root, *rest))
    return found


@pytest.mark.parametrize("piece_words", [50_000, 5])
def test_variants_are_those_of_brute_force(spark, piece_words):
    rng = random.Random(6)
    texts = [None, "", "short", "Éclairs éclairs éclairs eclairs eclairs", "漢字abcdefgh漢abcdefgh", "a" * 3000, "a" * 3000, "a" * 2999, "a" * 2999]
    for base in ("abababab", "aaaaaaaa", "governance", "mississippi", "zzzyyyxx", "über÷alles", "abcdefg"):
        words = {base}
        for _ in range(25):
            word = list(rng.choice(sorted(words)))
            at = rng.randrange(len(word))
            word[at : at + rng.randrange(2)] = rng.choices("abxé", k=rng.randrange(2))
            words.add("".join(word))
        for word in sorted(words):
            texts.append(" ".join([word] * rng.choice([1, 2, 3, 30, 400])))
    docs = spark.createDataFrame([(text, 1, "x") for text in texts], "text string, n long, word string")
    found = spelling.group_variants(spark, docs, piece_words=piece_words).collect()
    assert len(found) == len(set(found)) > 50
    assert set(map(tuple, found)) == by_brute_force(texts)


def test_an_empty_table_gives_an_empty_one(spark):
    assert spelling.group_variants(spark, spark.createDataFrame([], "text string")).count() == 0


def test_equal_endings_share_their_states():
    acceptor = spelling.Acceptor(["reading", "sending", "wing"])
    assert sum(acceptor.final) == 1
    assert set(spelling.endings(acceptor, acceptor, acceptor.start, acceptor.start, 99)) == {"reading", "sending", "wing"}
