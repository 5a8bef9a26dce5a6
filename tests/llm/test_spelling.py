"""Spelling variants, held against the edit distance of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from assay.llm import spelling


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def expected(counts: dict[str, int], ratio: int = 5) -> list[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best is not None and counts[best] >= ratio * n else None

    def root(word: str) -> str:
        return word if form[word] is None else root(form[word])

    return sorted((w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items())


def by_word(rows: list) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=lambda r: r[0])


def test_forms_equal_those_of_all_pairs(spark):
    rng, counts = random.Random(1), {}
    for _ in range(25):
        word = "".join(rng.choice("aeionrstéß") for _ in range(rng.randrange(6, 12)))
        for n in (20_000, 3_000, 500, 90, 10):
            counts.setdefault(word, n + rng.randrange(3))
            for _ in range(4):
                i, letter = rng.randrange(len(word)), rng.choice("aeéz")
                other = rng.choice([word[:i] + word[i + 1:], word[:i] + letter + word[i + 1:], word[:i] + letter + word[i:]])
                counts.setdefault(other, rng.choice([5, 6, 30, n // 5, n]))
            word = other
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = by_word(spelling.group_spellings(words).collect())
    assert found == expected(counts) and len({r[2] for r in found}) < len(found)


def test_long_chains_are_followed_to_their_end(spark):
    counts = {"a" * 6 + "b" * i: 6 ** i for i in range(12)}
    found = spelling.group_spellings(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r["root"] for r in found} == {"a" * 6 + "b" * 11} and by_word(found) == expected(counts)


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Straße-STRASSE Été élèves ÉLÈVES élèves2élèves", None, "", "kurz", "Ωmega_ŒUVRE abcdef×÷", "x" * 50_000, "straße " * 3]
    docs = spark.createDataFrame([(i if i else None, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumns({"word": F.lit("clash"), "n": F.lit(0)})
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    want = Counter(r.translate(lower) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    for least in (1, 3):
        found = spelling.count_words(spelling.latin_words(docs, 6), 6, least).collect()
        assert {r["word"]: r["n"] for r in found} == {w: n for w, n in want.items() if len(w) >= 6 and n >= least}


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")
    assert spelling.group_spellings(spelling.count_words(spelling.latin_words(docs, 6), 6, 1)).count() == 0


def test_words_by_letter_groups_are_not_broadcast(spark):
    """Each word becomes up to 28 rows, of which Spark knows nothing when it picks a join."""
    words = spark.createDataFrame([("letter", 9), ("better", 5)], "word string, n long")
    assert "BroadcastExchange" not in spelling.one_edit_pairs(words)._jdf.queryExecution().executedPlan().toString()
