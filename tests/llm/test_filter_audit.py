"""The filter audit, held against removing documents order by order."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import permutations

from assay.llm import filter_audit


def failures(rows: list[tuple]) -> list[set]:
    """The failed filters of each (doc_id, text, source), straight from their wording."""
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words, failed = re.findall(r"[^\x20\x09-\x0D]+", text), set()
        if len(words) < 200:
            failed.add("A")
        if 100 * len(set(words)) < 50 * len(words):
            failed.add("B")
        if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text):
            failed.add("C")
        if set(text) & set("#$%&*|"):
            failed.add("D")
        order = math.inf if doc_id is None else doc_id
        if any((other or "") == text and (math.inf if i is None else i) < order for i, other, _ in rows):
            failed.add("E")
        out.append(failed)
    return out


def expected(rows: list[tuple], labels: dict) -> list[tuple]:
    failed, out = failures(rows), []
    for part in {source or "" for _, _, source in rows}:
        mine = [(f, *labels.get(doc_id, (0, 0))) for (doc_id, _, source), f in zip(rows, failed) if (source or "") == part]
        shapley, found = Counter(), []
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                shapley[name] += len(gone)
                failing = sum(name in d[0] for d in mine)
                found.append((part, "".join(order), step, len(left), len(gone), failing - len(gone), sum(d[0] == {name} for d in mine),
                              sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)))
        out += [(*row, shapley[row[1][row[2] - 1]]) for row in found]
    return sorted(out)


def test_counts_equal_those_of_every_order(spark):
    rng = random.Random(1)
    rows = []
    for i in range(300):
        words = [rng.choice(["Word", "word", "x|y", "über"]) if rng.random() < 0.1 else f"t{rng.randrange(rng.choice([20, 5000]))}" for _ in range(rng.choice([0, 30, 199, 200, 260]))]
        rows.append((i, " ".join(words) if rng.random() < 0.95 else None, rng.choice(["a", "b", None, ""])))
    rows += [(1000 + i, rng.choice(rows)[1], "a") for i in range(60)] + [(None, rows[3][1], "b"), (None, "alone", "b"), rows[3], (2000, "LOUD " * 250, "c")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 300, 2)}
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "doc_id long, text string, source string, id int, part string")
    known = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_orders(filter_audit.document_failures(docs, known), "ABCDE").collect()
    assert sorted(tuple(r) for r in found) == expected(rows, labels)


def test_orders_along_edges_add_up():
    for n in (1, 2, 5):
        weights = filter_audit.path_weights(n)
        assert len(weights) == n * 2 ** (n - 1)
        for f in range(n):
            assert sum(w for (_, g), w in weights.items() if g == f) == math.factorial(n)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.document_failures(docs, labels), "ABCDE").count() == 0
