"""Spelling variants: words of the corpus that differ by one character, led back to the most frequent one.

The words are held in minimised acceptors: automata whose equal endings share
their states.  Composing an acceptor with a transducer that makes one edit, and
with an acceptor again, accepts exactly the pairs of words to be found.  The
composition walks both acceptors at once, so it only follows beginnings that words
have in common, and where both sides reach the same state, every ending fits.

The vocabulary is dealt over tasks by initial states.  Words that differ after
their third letter share the state after it.  Words that differ before that agree
in their last letters, so they are found among the reversed words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.batches import map_batches
from voltaic.sources.tables import cut_lineage

#: Letters that lead to an initial state.
HEAD = 3
#: Shortest words: two that differ in the first letters must agree in the last ones.
SHORTEST = 2 * HEAD + 1
#: Words in an acceptor; larger parts of the vocabulary are split, and every two pieces are composed.
PIECE = 50_000
#: Distinct words that a task counts before it hands them on.
MOST_WORDS = 1_000_000
#: Latin-1 letters, with A to Z in lower case; all else becomes a space.
LETTERS = bytes(c if c >= 0xC0 else ord(chr(c).lower()) if c < 128 and chr(c).isalpha() else 32 for c in range(256))


def count_words(docs: DataFrame) -> DataFrame:
    """(``word``, ``n``) for the words of ``docs`` (``text``) with at least ``SHORTEST`` letters."""

    def rows(counts: Counter) -> dict:
        words = [word for word in counts if len(word) >= SHORTEST]
        return {"word": [word.decode("latin-1") for word in words], "n": [counts[word] for word in words]}

    def run(batches):
        counts = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update((text or "").encode("latin-1", "replace").translate(LETTERS).split())
                if len(counts) > MOST_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    counted = map_batches(docs.select("text"), {"word": "string", "n": "long"}, run)
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """The smallest automaton that accepts a sorted list of distinct words.

    ``arcs[s]`` maps letters to states, ``final[s]`` tells whether a word may end
    in ``s``, and ``start`` is where words begin.
    """

    def __init__(self, words: list[str]):
        self.arcs, self.final, self.known = [], [], {}
        open_states, last = [[{}, False]], ""
        for word in [*words, ""]:
            shared = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                shared += 1
            while len(open_states) > shared + 1:
                state = self.settle(*open_states.pop())
                open_states[-1][0][last[len(open_states) - 1]] = state
            open_states += [[{}, False] for _ in word[shared:]]
            if word or "" in words[:1]:
                open_states[-1][1] = True
            last = word
        self.start = self.settle(*open_states[0])

    def settle(self, arcs: dict[str, int], final: bool) -> int:
        """The number of the state with these arcs; states that accept the same endings are one."""
        key = (final, *arcs.items())
        if key not in self.known:
            self.known[key] = len(self.arcs)
            self.arcs.append(arcs)
            self.final.append(final)
        return self.known[key]


def endings(a: Acceptor, b: Acceptor, s: int, t: int, longest: int) -> Iterator[str]:
    """The endings of up to ``longest`` letters that both ``s`` of ``a`` and ``t`` of ``b`` accept."""
    left = [(s, t, "")]
    while left:
        s, t, ending = left.pop()
        if a.final[s] and b.final[t]:
            yield ending
        if len(ending) < longest:
            others = b.arcs[t]
            for letter, after in a.arcs[s].items():
                if letter in others:
                    left.append((after, others[letter], ending + letter))


def one_edit_pairs(a: Acceptor, b: Acceptor, longest: int) -> Iterator[tuple[str, str]]:
    """The pairs of a word of ``a`` and one of ``b`` that differ by one letter, added, left out or replaced.

    At most ``longest`` letters may follow the edit.  If both are the same
    acceptor, each pair comes once.
    """
    left = [(a.start, b.start, "")]
    while left:
        s, t, begin = left.pop()
        others = b.arcs[t]
        for letter, after in a.arcs[s].items():
            for other, behind in others.items():
                if letter == other:
                    left.append((after, behind, begin + letter))
                elif a is not b or letter < other:
                    for ending in endings(a, b, after, behind, longest):
                        yield begin + letter + ending, begin + other + ending
            # In a run of equal letters, only the last one counts as left out.
            for ending in endings(a, b, after, t, longest):
                if not ending.startswith(letter):
                    yield begin + letter + ending, begin + ending
        if a is not b:
            for other, behind in others.items():
                for ending in endings(a, b, s, behind, longest):
                    if not ending.startswith(other):
                        yield begin + ending, begin + other + ending


def near_words(words: DataFrame, piece_words: int = PIECE) -> DataFrame:
    """For each of ``words`` (``word``, ``n``) that has near ones: how many, and the most frequent one.

    Returns (``word``, ``n_near``, ``form``, ``form_n``).
    """
    turned = words.select(F.lit(True).alias("turned"), F.reverse("word").alias("word"), "n")
    sides = words.select(F.lit(False).alias("turned"), "word", "n").union(turned).withColumn("head", F.substring("word", 1, HEAD))
    pieces = sides.groupBy("turned", "head").agg(F.ceil(F.count(F.lit(1)) / piece_words).alias("pieces"))
    dealt = sides.join(pieces, ["turned", "head"]).withColumn("piece", F.pmod(F.xxhash64("word"), "pieces"))
    # Every two pieces meet in a group of their own; a piece meets itself there too, if it is (i, i).
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0L, pieces - 1)")))
    group = ["turned", "head", "i", "j"]
    dealt = dealt.select("turned", "head", F.least("piece", "other").alias("i"), F.greatest("piece", "other").alias("j"), "piece", "word", "n")

    def compose(turned: bool, i: int, j: int, rows: list[tuple[int, str, int]]) -> dict:
        counts = {word: n for _, word, n in rows}
        first = Acceptor([word for piece, word, _ in rows if piece == i])
        second = first if i == j else Acceptor([word for piece, word, _ in rows if piece == j])
        found = {}
        for pair in one_edit_pairs(first, second, HEAD - 1 if turned else 2**31):
            if turned and pair[0][-HEAD:] == pair[1][-HEAD:]:
                continue  # found among the words as they are
            for word, near in (pair, pair[::-1]):
                n, best = found.get(word, (0, None))
                rank = (-counts[near], near[::-1] if turned else near)
                found[word] = n + 1, rank if best is None else min(best, rank)
        names = [word[::-1] for word in found] if turned else list(found)
        return {
            "word": names, "n_near": [n for n, _ in found.values()],
            "form": [best[1] for _, best in found.values()], "form_n": [-best[0] for _, best in found.values()],
        }

    def run(batches):
        key, rows = None, []
        for batch in batches:
            turned, head, i, j, piece, word, n = (column.to_pylist() for column in batch.columns)
            for now, row in zip(zip(turned, head, i, j), zip(piece, word, n)):
                if now != key:
                    if len(rows) > 1:
                        yield compose(key[0], *key[2:], rows)
                    key, rows = now, []
                rows.append(row)
        if len(rows) > 1:
            yield compose(key[0], *key[2:], rows)

    ordered = dealt.repartition(*group).sortWithinPartitions(*group, "word")
    found = map_batches(ordered, {"word": "string", "n_near": "long", "form": "string", "form_n": "long"}, run)
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("form")))
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", "best.form", (-F.col("best.n")).alias("form_n"))


def group_variants(spark: SparkSession, docs: DataFrame, least: int = 2, ratio: int = 10, piece_words: int = PIECE) -> DataFrame:
    """Lead the rare spellings in ``docs`` (``text``) back to frequent words.

    Words are the longest runs of Latin letters (U+00C0 to U+00FF included) with
    at least seven of them, A to Z in lower case, that occur ``least`` times or
    more in all texts.  Words are near if they differ by one letter, added, left
    out or replaced.  A word's ``form`` is its near word with the most
    occurrences, the first in code-point order of several, provided that it has
    at least ``ratio`` times as many as the word itself; ``root`` is where forms
    lead in the end.

    Returns (``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``).  Null and
    empty texts have no words; other columns are ignored.
    """
    words = cut_lineage(spark, count_words(docs).where(F.col("n") >= least), "words")
    named = words.join(near_words(words, piece_words), "word", "left")
    leads = F.col("form_n") >= ratio * F.col("n")
    named = named.select(
        "word", F.when(leads, F.col("form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("form_n")).alias("form_n"),
    )
    named = cut_lineage(spark, named, "word-forms")
    # Every round doubles the steps that a root is ahead of its word.
    roots = named.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.join(roots.toDF("root", "next"), "root", "left")
        moved = cut_lineage(spark, ahead.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    named = named.join(roots, "word", "left")
    return named.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
