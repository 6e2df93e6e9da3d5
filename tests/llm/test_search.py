"""Ranked search against scoring every document; all texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from pharos.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in TERM.findall(text or "")]


def every_score(docs, queries, results):
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    holding = Counter(t for _, c in held for t in c)
    for item, text in queries:
        found = []
        for i, own in held:
            m = 50 + 50 * sum(own.values()) * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) *
                        (1_000_000_000 * own[t] // (1000 * own[t] + 20 * m)) for t in set(terms(text)) if t in own)
            if score:
                found.append((-score, i is None, i or 0))
        yield from ((item, rank, None if none else i, -score) for rank, (score, none, i) in enumerate(sorted(found)[:results], 1))


@pytest.mark.parametrize("results", [3, 50])
def test_equals_scoring_every_document(spark, monkeypatch, results):
    monkeypatch.setattr(search, "RANGE", 64)
    monkeypatch.setattr(search, "QUERIES", 7)
    rng = random.Random(results)
    words = ["".join(rng.choice("abcé漢XYZ019") for _ in range(rng.randint(1, 4))) for _ in range(400)]
    draw = lambda n: "".join(rng.choices(words, [1 / (i + 1) for i in range(400)])[0] + rng.choice([" ", ", ", "\n", "\x00-", " "]) for _ in range(n))
    docs = [(i, draw(rng.choice([0, 3, 30, 60]))) for i in range(900)]
    docs += [(2, None), (3, "a " * 3000), (None, docs[5][1]), (7, docs[7][1]), *((5000 - i, docs[8][1]) for i in range(80))]
    queries = [(i, draw(12)) for i in range(14)] + [(20, None), (21, "nowhere"), (22, ""), (3, docs[8][1])]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, terms string").repartition(3)
    out = search.search_documents(frame, spark.createDataFrame(queries, "item_id long, text string"), results).collect()
    assert Counter((r.item_id, r.rank, r.doc_id, r.score) for r in out) == Counter(every_score(docs, queries, results))


def test_without_documents_or_queries(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    assert search.search_documents(none, one.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert search.search_documents(one, none.withColumnRenamed("doc_id", "item_id")).count() == 0
