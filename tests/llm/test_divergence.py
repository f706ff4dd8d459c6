"""The audit of sources against plain counting with exact integers."""

import random
import re
from collections import Counter, defaultdict

import pytest

from voltaic.llm import divergence
from voltaic.sources.tables import cut_lineage

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_counting(rows, min_docs, top):
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = Counter(TERM.findall((text or "").translate(LOWER)))
        counts[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    found = set()
    for lang in in_docs:
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]
        groups = {source: c for (of, source), c in counts.items() if of == lang}
        groups[None] = sum(groups.values(), Counter())

        def shares(c):
            total = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 2) // total for t in kept}

        shares = {source: shares(c) for source, c in groups.items()}
        for source, p in shares.items():
            if source is None:
                continue
            pairs = [(-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), other) for other, q in shares.items() if other not in (None, source)]
            q = shares[None]
            terms = [(-((p[t] - q[t]) ** 2 // (p[t] + q[t])), t) for t in kept if groups[source][t] and p[t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, source, part, item, -value, k + 1) for k, (value, item) in enumerate(items)}
    return found


@pytest.mark.parametrize("digest_bits", [64, 5])
def test_audit_equals_plain_counting(spark, digest_bits):
    rng = random.Random(4)
    words = ["the", "The", "of", "café", "naïve", "漢字", "x1y", "a-b", "z_q"] + [f"{a}{b}" for a in "qwrt" for b in "aeiou"]
    rows = [(None, None, None), ("", "en", None), ("no terms: 1 2 3", "xx", "only"), ("solo " * 5, "fr", "one")]
    for k in range(150):
        source = rng.choice(["a", "b", "c", ""])
        rows.append((" ".join(rng.choices(words[ord(source or "d") % 3 :], k=rng.randrange(30))), rng.choice(["en", "de", None]), source))
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, source string, value long, item string")
    found = divergence.audit_sources(spark, docs, min_docs=10, top=5, digest_bits=digest_bits).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == by_counting(rows, 10, 5)


def test_an_empty_table_gives_an_empty_one(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.audit_sources(spark, docs).count() == 0


def test_frequent_terms_are_looked_up_once(spark, monkeypatch):
    plans = []

    def keep_plan(session, df, label):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return cut_lineage(session, df, label)

    monkeypatch.setattr(divergence, "cut_lineage", keep_plan)
    docs = spark.createDataFrame([("same words here", "en", "a")] * 10, "text string, lang string, source string")
    assert divergence.audit_sources(spark, docs).count() == 0
    assert sum(plan.count("Join LeftSemi") for plan in plans) == 1
