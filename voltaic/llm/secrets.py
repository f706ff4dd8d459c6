"""Finding secrets: known forms, and strings too random to be written text.

Known forms are found by pattern.  Other strings of 16 and more characters are
tested as encoded random bytes.  The encoding is the smallest alphabet that has
all their characters.  A string that a random source could have made passes
three tests: of the even use of the alphabet (chi-squared), of the runs in its
upper and lower half, and of the correlation of neighbouring characters.  The
evidence against written text is how much likelier the random source is to make
the string than text is, whose letters, capitals and digits follow each other as
in the corpus.  That text makes a string for which the random source is 2^h times
likelier has a chance of 2^-h at most.  Of these chances, the ones reported are kept to a stated share of
false discoveries, among strings of similar length.
"""

import math
import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.batches import map_batches

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
#: Every match of ASSIGN has one of these in lower case.
KEYWORDS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_ASSIGNED = 12
STRING = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Smallest first.  Strings of digits only are taken for numbers.
ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.ascii_letters,
    string.ascii_uppercase + string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
)
#: A string that a random source makes less often than this fails its tests.
LEAST_FIT = 0.001
#: The kinds of characters in strings, and how often text keeps to one where the corpus doesn't tell.
CHARACTERS = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
STAYS = 0.85
#: Chances are counted by how often they halve, up to here.
MOST_HALVINGS = 200


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """The known forms in a text as (begin, kind, end), the kind by its place in KINDS."""
    spans = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST_ASSIGNED]
    return sorted(spans)


def upper_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def chances_of_random(places: np.ndarray, size: int) -> tuple[float, float, float]:
    """The chances that a random source over an alphabet of ``size`` makes strings that look no better than this one.

    They are those of its uneven use of the alphabet, of its number of runs in the
    upper and lower half, and of the correlation of neighbours.
    """
    n = len(places)
    squares = float((np.bincount(places, minlength=size) ** 2).sum())
    even = upper_tail((size * squares / n - n - (size - 1)) / math.sqrt(2 * (size - 1) * (n - 1) / n))
    high = places >= size / 2
    a = int(high.sum())
    b = n - a
    expected = 2 * a * b / n + 1
    spread = math.sqrt(max(1e-9, (expected - 1) * (expected - 2) / (n - 1)))
    runs = 1 + int((high[1:] != high[:-1]).sum())
    run_chance = 2 * upper_tail(abs(runs - expected) / spread) if a and b else 2.0 ** (1 - n)
    centred = places - places.mean()
    power = float((centred**2).sum())
    serial = float((centred[1:] * centred[:-1]).sum()) / power if power else 1.0
    return even, run_chance, 2 * upper_tail(abs(serial) * math.sqrt(n))


def fit_of_random(places: np.ndarray, size: int) -> float:
    """How well a string fits a random source: three times its least chance in the tests."""
    return min(1.0, 3 * min(chances_of_random(places, size)))


def text_model(pairs: np.ndarray) -> np.ndarray:
    """How many bits each character costs in text after each other one, from the counts of ``pairs`` in the corpus.

    The kind of a character follows from the last one's kind, and which one of
    its kind it is from the last character, without case.  Half of the first and
    a tenth of the second are what any text may do, so that names in capitals,
    joined words and other languages aren't taken for random where they are rare.
    """
    codes = np.array([ord(c) for c in "".join(CHARACTERS)])
    kinds = np.repeat(np.arange(len(CHARACTERS)), [len(c) for c in CHARACTERS])
    folded = np.array([ord(c.lower()) for c in "".join(CHARACTERS)])
    n = pairs[np.ix_(codes, codes)]
    changes, follows = np.full((4, 4), 1e-9), np.zeros((128, 128))
    np.add.at(changes, (kinds[:, None], kinds), n)
    np.add.at(follows, (folded[:, None], folded), n)
    changes = changes / changes.sum(1, keepdims=True) / 2 + np.where(np.eye(4), STAYS, (1 - STAYS) / 3) / 2
    costs = np.zeros((128, 128))
    for kind, characters in enumerate(CHARACTERS):
        of_kind = [ord(c.lower()) for c in characters]
        after = follows[:, of_kind]
        usual = (after.sum(0) + 1) / (after.sum() + len(of_kind))
        total = after.sum(1, keepdims=True)
        chance = (after + (total / 9 + len(of_kind)) * usual) / (total + total / 9 + len(of_kind))
        costs[np.ix_(codes, [ord(c) for c in characters])] = -np.log2(changes[kinds, kind][:, None] * chance[folded])
    return costs


class Battery:
    """Tests strings against random sources and against text in which characters cost as in ``text_model``."""

    def __init__(self, costs: np.ndarray):
        self.costs = costs
        self.alphabets = []
        for alphabet in ALPHABETS:
            places = np.full(128, -1)
            places[[ord(c) for c in alphabet]] = np.arange(len(alphabet))
            self.alphabets.append((frozenset(alphabet), places))

    def halvings(self, found: str) -> int:
        """How often one must halve certainty to get to the chance that text is like this; 0 if it isn't random."""
        body = found.rstrip("=")
        if body.isdigit():
            return 0
        used = set(body)
        for letters, places in self.alphabets:
            if used <= letters:
                break
        else:
            return 0
        codes = np.frombuffer(body.encode(), np.uint8)
        # The choice among the alphabets counts, too; the first character doesn't.
        gain = self.costs[codes[:-1], codes[1:]].sum() - (len(body) - 1) * math.log2(len(letters)) - math.log2(len(ALPHABETS))
        if gain < 1 or fit_of_random(places[codes], len(letters)) < LEAST_FIT:
            return 0
        return min(MOST_HALVINGS, int(gain))


def length_class(n: int) -> int:
    """Strings are of similar length if their lengths have the same quarter-octave."""
    return int(4 * math.log2(n))


def other_strings(text: str, spans: list[tuple[int, int, int]]):
    """The strings to be tested: (begin, end) of those that no known form overlaps; ``spans`` are in order."""
    passed = reach = 0
    for m in STRING.finditer(text):
        while passed < len(spans) and spans[passed][0] < m.end():
            reach = max(reach, spans[passed][2])
            passed += 1
        if reach <= m.start():
            yield m.start(), m.end()


def count_pairs(docs: DataFrame) -> np.ndarray:
    """How often each ASCII character follows each other one in the texts."""

    def run(batches):
        total = np.zeros(1 << 14, np.int64)
        for batch in batches:
            for text in batch.column(0).cast("binary"):
                if text.is_valid:
                    units = np.frombuffer(text.as_buffer(), np.uint8)
                    ascii_only = (units[:-1] | units[1:]) < 128
                    total += np.bincount((units[:-1].astype(np.int64) << 7 | units[1:])[ascii_only], minlength=1 << 14)
        seen = np.flatnonzero(total)
        yield {"pair": seen, "n": total[seen]}

    counted = map_batches(docs.select("text"), {"pair": "long", "n": "long"}, run).groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = np.zeros(1 << 14)
    for row in counted.collect():
        pairs[row["pair"]] = row["n"]
    return pairs.reshape(128, 128)


def learn_limits(docs: DataFrame, false_share: float = 0.01) -> tuple[np.ndarray, dict[int, int]]:
    """What ``find_secrets`` needs to know of the corpus: what characters cost in text, and the limit of each length class.

    Follows Benjamini and Hochberg: of m strings in a class, the k with the least
    chances are reported for the largest k whose last chance is at most k/m times
    ``false_share``.  Only counts reach the driver, 200 for each class at most.
    """
    costs = text_model(count_pairs(docs))

    def run(batches):
        battery, seen = Battery(costs), {}
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    for begin, end in other_strings(text, known_spans(text)):
                        key = length_class(end - begin), battery.halvings(text[begin:end])
                        seen[key] = seen.get(key, 0) + 1
        if seen:
            yield {"length": [k for k, _ in seen], "halvings": [h for _, h in seen], "n": list(seen.values())}

    counted = map_batches(docs.select("text"), {"length": "int", "halvings": "int", "n": "long"}, run)
    classes: dict[int, dict[int, int]] = {}
    for row in counted.groupBy("length", "halvings").agg(F.sum("n").alias("n")).collect():
        classes.setdefault(row["length"], {})[row["halvings"]] = row["n"]
    limits = {}
    for length, counts in classes.items():
        total, reported = sum(counts.values()), 0
        for halvings in sorted(counts, reverse=True):
            reported += counts[halvings]
            if halvings and 2.0**-halvings <= false_share * reported / total:
                limits[length] = halvings
    return costs, limits


def spans_of(text: str, battery: Battery, limits: dict[int, int]) -> list[tuple[int, int, int]]:
    """All secrets of a text as (begin, kind, end), in order."""
    spans = known_spans(text)
    for begin, end in list(other_strings(text, spans)):
        limit = limits.get(length_class(end - begin))
        if limit and battery.halvings(text[begin:end]) >= limit:
            spans.append((begin, 3, end))
    return sorted(spans)


def find_secrets(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """Find the secrets in every text of ``docs`` (``doc_id``, ``text``).

    Returns (``doc_id``, ``kinds``, ``starts``, ``ends``), the spans in order of
    their start, counted in characters, the end exclusive.  ``kinds`` are places
    in KINDS.  ``random`` spans never overlap the others.  A null text has none.
    """
    costs, limits = learn_limits(docs, false_share)

    def run(batches):
        battery = Battery(costs)
        for batch in batches:
            rows = [spans_of(text or "", battery, limits) for text in batch.column(1).to_pylist()]
            columns = {name: [[span[k] for span in row] for row in rows] for name, k in (("starts", 0), ("kinds", 1), ("ends", 2))}
            yield {"doc_id": batch.column(0), **columns}

    columns = {"doc_id": "long", "kinds": "array<int>", "starts": "array<int>", "ends": "array<int>"}
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), columns, run)


def redact_secrets(docs: DataFrame, false_share: float = 0.01, mark: str = "[SECRET]") -> DataFrame:
    """Replace every secret in the ``text`` of ``docs`` by ``mark``; other columns stay as they are.

    Spans that overlap are replaced by one mark.
    """
    costs, limits = learn_limits(docs, false_share)

    def clean(text: str | None, battery: Battery) -> str | None:
        parts, at = [], 0
        for begin, _, end in spans_of(text or "", battery, limits):
            if begin >= at:
                parts += [text[at:begin], mark]
            at = max(at, end)
        return "".join(parts) + text[at:] if parts else text

    @F.pandas_udf("string")
    def redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        battery = Battery(costs)
        for texts in batches:
            yield texts.map(lambda text: clean(text, battery))

    return docs.withColumn("text", redact("text"))
