"""Phrase counts and scores against plain counting in Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ehrspark.llm import collocations as c


def _pieces(text: str | None) -> list[list[str]]:
    lower = "".join(chr(ord(x) + 32) if "A" <= x <= "Z" else x for x in text or "")
    return [re.findall(r"[^\x20\x09]+", piece) for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower)]


def _expected(docs: list[tuple], most: int) -> set[tuple]:
    f, n = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for words in _pieces(text):
            n[lang] += len(words)
            f[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = set()
    for lang, counts in f.items():
        rows = []
        for p, a in counts.items():
            inside = any(len(q) == 3 == len(p) + 1 and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in counts.items() if b >= 10)
            if len(p) > 1 and a >= 10 and not inside:
                cuts = [(1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                rows.append((-score, -a, " ".join(p).encode(), a, counts[p[:k]], counts[p[k:]]))
        for rank, (score, _, phrase, a, left, right) in enumerate(sorted(rows)[:most], 1):
            out.add((lang, rank, phrase.decode(), a, left, right, n[lang], -score))
    return out


def _docs() -> list[tuple]:
    pick = random.Random(4)
    words = ["the", "The", "of", "É", "new york", "a", "aa", "b\x00", "\x01", "😀", "san", "francisco", "x" * 300]
    glue = [" ", " ", " ", " ", "\t ", ", ", ".", "\n", " - ", "\r\n", "\x0b"]
    texts = ["".join(pick.choice(words) + pick.choice(glue) for _ in range(pick.randint(0, 90))) for _ in range(150)]
    texts += ["San Francisco of"] * 40 + ["a a a a a"] * 9 + [None, "", " ", "?!"]
    return [(pick.choice(["en", "en", None, "de\x00", ""]), t) for t in texts]


def test_collocations_equal_plain_counting(spark):
    docs = _docs()
    table = spark.createDataFrame([(lang, text, 1) for lang, text in docs], "lang string, text string, n int")
    for most in (2000, 5):
        got = [tuple(r) for r in c.collocations(table, most=most).collect()]
        assert set(got) == _expected(docs, most) and len(got) == len(set(got)) > 10
    assert c.collocations(table.limit(0)).count() == 0


def test_several_tries_sum_to_one_count(spark, monkeypatch):
    monkeypatch.setattr(c, "TRIE_PHRASES", 3)
    docs = spark.createDataFrame([("en", "a b a b, a"), ("en", "a"), ("de", "a b")], "lang string, text string")
    phrases = [("en", p) for p in ("a", "b", "a b", "b a", "a b a", "b b", "c", "ab")] + [("de", "a b"), ("fr", "a")]
    got = c.phrase_counts(docs, spark.createDataFrame(phrases, "lang string, phrase string"))
    assert {tuple(r) for r in got.collect()} == {("en", "a", 4), ("en", "b", 2), ("en", "a b", 2), ("en", "b a", 1), ("en", "a b a", 1), ("de", "a b", 1)}


def test_texts_are_passed_three_times_however_many_phrases_there_are(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def noted(text):
        read.add(1)
        return text

    docs = spark.createDataFrame([("en", f"a{k} b{k} c{k} d{k}") for k in range(30)] * 10, "lang string, text string")
    found = c.collocations(docs.select("lang", noted("text").alias("text")))
    assert read.value == 3 * 300
    assert {r.a for r in found.collect()} == {10}
