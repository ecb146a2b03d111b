"""The Merkle manifest against trees built by hand, one list at a time."""

from __future__ import annotations

import zlib
from functools import partial
from hashlib import sha256

import pytest

from ehrspark.llm import corpus_jobs, merkle


def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """Root, and for each leaf its places and the other nodes, level by level."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for path, i in zip(paths, at):
            run = level[i // 8 * 8 : i // 8 * 8 + 8]
            path.append((i % 8, run[: i % 8] + run[i % 8 + 1 :]))
        at, level = [i // 8 for i in at], [_digest(*level[i : i + 8]) for i in range(0, len(level), 8)]
    return level[0], paths


def _expected(docs: list[tuple]) -> dict:
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    row = lambda d, t: _digest(*[text(v) for v in (d[0], d[3], d[2], d[4], t)])
    langs = sorted({d[2] for d in docs}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted(d for d in docs if d[2] == lang) for lang in langs]
    trees = [_tree([row(d, d[1]) for d in g]) for g in groups]
    root, above = _tree([t[0] for t in trees])
    out = {}
    for group, (subroot, paths), up in zip(groups, trees, above):
        for d, path in zip(group, paths):
            changed = zlib.crc32(str(d[0]).encode()) % 3 == 0 and d[1] is not None
            node = row(d, "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in d[1]) if changed else d[1])
            for slot, others in path + up:
                node = _digest(*others[:slot], node, *others[slot:])
            proof = _digest(*[x for _, others in path + up for x in others])
            out[d[0]] = (row(d, d[1]), subroot, root, proof, node, node == root)
    return out


SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.mark.parametrize("counts", [{"en": 1}, {"en": 9, None: 1}, {"de": 70, "en": 8, None: 64, "É": 2}, {f"l{i}": 1 + i % 3 for i in range(75)}])
def test_manifest_equals_trees_built_by_hand(spark, tmp_path, monkeypatch, counts):
    monkeypatch.setattr(corpus_jobs, "manifest", partial(merkle.manifest, height=2))
    docs, i = [], 0
    for lang, n in counts.items():
        for _ in range(n):
            docs.append((i * 7 % 1009, [None, "", "Abc É", "same", "ÀB"][i % 5], lang, None if i % 4 else "s:1", i))
            i += 1
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r[0]: tuple(r)[1:] for r in corpus_jobs.verified_documents(spark, str(tmp_path)).collect()}
    assert got == _expected(docs)


def test_empty_table_has_no_root(spark):
    empty = merkle.manifest(spark.createDataFrame([], "tree string, key long, digest string, position long"))
    assert empty.root is None and merkle.checked(empty).count() == 0


def test_repeated_and_null_keys_are_all_leaves(spark):
    rows = [("t", 1, _digest("a"), None), ("t", 1, _digest("a"), None), ("t", None, _digest("b"), _digest("x")), ("t", 1, _digest("c"), None)]
    of = merkle.manifest(spark.createDataFrame(rows, "tree string, key long, digest string, presented string"))
    assert of.root == _digest(_digest("b"), *sorted([_digest("a"), _digest("a"), _digest("c")]))
    assert sorted(r.verified for r in merkle.checked(of).collect()) == [False, True, True, True]


@pytest.mark.parametrize("height", range(5))
def test_van_emde_boas_addresses_are_a_permutation(height):
    addresses = merkle.van_emde_boas(height)
    assert [len(a) for a in addresses] == [8**d for d in range(height + 1)]
    assert sorted(x for a in addresses for x in a.tolist()) == list(range(sum(8**d for d in range(height + 1))))
