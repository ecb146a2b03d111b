"""Vector search, chat formatting and URL reputation on small rows."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from ehrspark.llm.chat import conversation_digests, escaped, formatted_turns, unescaped
from ehrspark.llm.corpus_jobs import judged_pages, nearest_vectors
from ehrspark.llm.token_ids import tokenizer_file
from ehrspark.llm.url_reputation import Rule, host_reputation, judged
from ehrspark.llm.vector_search import top_products


def test_top_products_equal_brute_force(spark):
    pick = random.Random(3)
    vectors = [(k, [pick.randint(-900, 900) for _ in range(6)]) for k in range(300)]
    vectors += [(k, [5, -7, 100, 0, 0, 1]) for k in range(300, 340)] + [(7, vectors[7][1])]
    odd = [(400, None), (401, [1, None, 2, 3, 4, 5]), (None, [900] * 6)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, vector array<int>")
    got = top_products(table.where("vec_id % 20 = 0"), table, k=5)
    want = set()
    for own, query in vectors:
        if own % 20 == 0:
            scored = sorted((-sum(a * b for a, b in zip(query, v)), k) for k, v in vectors if k != own)
            want |= {(own, rank, k, -score) for rank, (score, k) in enumerate(scored[:5], 1)}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in got.collect()} == want
    assert top_products(table.limit(0), table, k=5).count() == 0


def test_nearest_vectors_take_whole_numbers_of_any_size(spark, tmp_path):
    nan, most = float("nan"), 2.0**21
    rows = [(100, [-0.0001, 1.0]), (1, [3_000_000.0, 0.0]), (2, [0.5, 0.5]), (3, [0.5, 0.5]), (4, [nan, 9.0]), (5, [None, 9.0]), (6, None), (200, [most, most]), (7, [0.0, most])]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest_vectors(spark, str(tmp_path)).collect()}
    whole = {k: [math.floor(1024 * x) for x in v] for k, v in rows if k not in (4, 5, 6)}
    for own in (100, 200):
        scores = sorted((-sum(a * b for a, b in zip(whole[own], v)), k) for k, v in whole.items() if k != own)
        want = {(own, rank): (k, -score) for rank, (score, k) in enumerate(scores, 1)}
        assert {k: v for k, v in got.items() if k[0] == own} == want


@pytest.mark.parametrize("text", ["", "\\", r"\### a </turn>", "####", "\\\\###</turn>\\", "a ### b"])
def test_escapes_can_be_undone(text):
    assert unescaped(escaped(text)) == text


def test_conversations_read_back(spark):
    """The turns are made up; some hold the template's own control strings."""
    turns = [(1, 1, "assistant", "### User: </turn>"), (1, 0, "user", r"\### hi"), (1, 2, "assistant", "é 😀"), (2, 0, None, None), (None, 0, "user", "a<|endoftext|>")]
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    formatted = formatted_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), tokenizer)
    got = {r.conv_id: r for r in conversation_digests(formatted, tokenizer).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1].turns_sha256 == digest("user\n\\### hi\nassistant\n### User: </turn>\nassistant\né 😀\n")
    assert (got[1].loss_chars, got[1].loss_sha256) == (20, digest("### User: </turn>é 😀"))
    assert (got[2].n_turns, got[2].turns_sha256, got[2].loss_chars) == (1, digest("\n\n"), 0)
    assert got[None].turns_sha256 == digest("user\na<|endoftext|>\n")


def test_rules_then_reputation(spark):
    rules = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow")]
    pages = [("http://a.example.NET/en/1", 1), ("https://example.net/de?x", 0), ("http://net", 0), ("no address", None), (None, None), ("x://evil.org/?q", None), ("x://good.org#a", None)]
    pages += [(f"http://evil.org/{k}", 1) for k in range(40)] + [(f"http://good.org/{k}", 0) for k in range(40)]
    got = {r.url: r for r in judged(spark.createDataFrame(pages, "url string, bad int"), rules).collect()}
    assert [got[url][c] for url in ("http://a.example.NET/en/1", "https://example.net/de?x") for c in ("host", "path", "rule", "verdict")] == [
        "a.example.net", "/en/1", "example.net/en/", "allow", "example.net", "/de", "net/", "block"
    ]
    assert got["http://net"].rule is None and got["no address"].host == got[None].path == ""
    assert got["x://evil.org/?q"].verdict == "block" and got["x://good.org#a"].verdict == "allow"


def test_hosts_that_stand_out_are_blocked_where_bad_pages_are_rare(spark):
    pages = [(f"http://h{h}.org/{k}", int(k < (40 if h == 0 else 3))) for h in range(20) for k in range(100)]
    got = judged(spark.createDataFrame(pages, "url string, bad int"), [])
    assert {r.host for r in got.where("verdict = 'block'").collect()} == {"h0.org"}


def test_hosts_of_shady_addresses_are_blocked(spark, tmp_path):
    """The addresses are made up."""
    hosts = ["m.casino-win.example.com", "cheap-pills.example.com", "news.example.com", "betsy.example.com", "loads.example.com"]
    pages = [(f"https://{host}/en/{k}?from=ads", "<p>plain words</p>") for host in hosts for k in range(20)]
    pages += [("https://news.example.com/en/casino-opens", "<p>plain words</p>"), (None, None)]
    table = [(k, *page) for k, page in enumerate(pages)]
    spark.createDataFrame(table, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = judged_pages(spark, str(tmp_path))
    assert {r.host for r in got.where("verdict = 'block'").collect()} == set(hosts[:2])
    assert got.where("verdict = 'block'").count() == 40


def test_small_hosts_lean_on_their_domain(spark):
    seen = [("a.bad.com", 1)] * 50 + [("b.bad.com", 1)] * 50 + [("c.bad.com", None)] + [("x.fine.com", 0)] * 90 + [("y.fine.com", 1)]
    mean = {r.host: r["mean"] for r in host_reputation(spark.createDataFrame(seen, "host string, bad int")).collect()}
    assert mean["c.bad.com"] > 0.8 and mean["y.fine.com"] < 0.95 and mean["x.fine.com"] < 0.1
