"""Source mixing: targets, exact fits and repeatable choices on small rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from ehrspark.llm import mixing
from ehrspark.llm.corpus_jobs import mixed_documents


def _targets(sizes: dict, weights: tuple, most: int) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped: set = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        free = sum(weight[s] for s in order if s not in capped)
        target = {s: most * sizes[s] if s in capped else left * weight[s] / free for s in order}
        above = {s for s in order if s not in capped and target[s] > most * sizes[s]}
        if not above:
            return target
        capped |= above


def test_fit_is_as_near_as_any_choice():
    pick = random.Random(5)
    for _ in range(200):
        sizes = np.array(sorted(pick.sample(range(1, 30), 4)))
        counts = np.array([pick.randint(0, 3) for _ in sizes])
        budget = pick.randint(0, int((sizes * counts).sum()))
        got = mixing._knapsack(sizes, counts, budget)
        best = min(abs(sum(a * b for a, b in zip(c, sizes)) - budget) for c in product(*[range(n + 1) for n in counts]))
        assert (got <= counts).all() and abs(int((got * sizes).sum()) - budget) == best


def test_large_budgets_are_met_to_the_word():
    sizes, counts = np.array([0, 3, 5, 1000, 70_001]), np.array([4, 50, 10**9, 10**8, 10**7])
    for budget in (0, 8, 123_456_789_012, int((sizes * counts).sum())):
        got = mixing.fitted_counts(sizes, counts, budget)
        assert (got <= counts).all() and (got >= 0).all() and int((got * sizes).sum()) == budget


def test_mix_meets_targets_and_reruns_agree(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(mixing, "SHARE_ROWS", 16)
    pick = random.Random(1)
    docs = [(i, f"w{i} " * pick.choice([1, 2, 2, 2, 7, 30]), pick.choice(["a", "b", "b", "b", "é", None, "c"])) for i in range(900)]
    docs += [(901, None, "a"), (902, " \t", "empty"), (903, "one", "tiny"), (5, docs[5][1], docs[5][2]), (904, "x " * 5000, "b")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string")
    frame.write.parquet(f"{tmp_path}/a/documents.parquet")
    frame.repartition(7, "text").write.parquet(f"{tmp_path}/b/documents.parquet")
    rows = mixed_documents(spark, f"{tmp_path}/a").collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, mixed_documents(spark, f"{tmp_path}/b").collect()))
    source, words = {d[0]: d[2] for d in docs}, {d[0]: len((d[1] or "").split()) for d in docs}
    sizes, taken = defaultdict(int), defaultdict(int)
    for d in docs:
        sizes[d[2]] += words[d[0]]
    want = _targets(sizes, (5, 2, 1), 3)
    assert len(rows) == len(docs)
    for r in rows:
        assert r.size == words[r.doc_id] and r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(want[source[r.doc_id]])
        assert r.taken == 0 if not r.size else r.taken % r.size == 0 and r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)


def test_empty_table(spark):
    assert mixing.mixed(spark.createDataFrame([], "doc_id long, source string, size long"), (1,)).count() == 0
