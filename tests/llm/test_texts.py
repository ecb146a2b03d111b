"""Corpus operations against plain Python on small rows that hold nulls, blanks, repeats and long texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ehrspark.llm import word_hashes
from ehrspark.llm.fingerprints import likeness, with_fingerprint, with_next
from ehrspark.llm.lexicon import decoded, encoded
from ehrspark.llm.near_duplicates import _differing_alike, _links, _sketches, near_duplicates
from ehrspark.llm.packing import best_fit, packed, token_pieces
from ehrspark.llm.repeated_passages import remove_repeated_passages
from ehrspark.llm.simple8b import decode, encode
from ehrspark.llm.storage import new_path
from ehrspark.llm.token_files import read_token_files, write_token_files
from ehrspark.llm.token_ids import tokenizer_file
from ehrspark.llm.toxicity import toxicity, trained
from ehrspark.llm.word_hashes import words_of

SCHEMA = "doc_id long, text string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(n: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abdeiklnorst") for _ in range(pick.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts made up for these tests: copies, near copies, shared passages and unusual characters."""
    base, passage = made_up(200, 1), made_up(70, 2)
    edited = base.split(" ")
    edited[20], edited[90] = "Changed", "here"
    texts = [base, " ".join(edited), base.upper(), made_up(30, 3) + " " + passage, passage + "\n" + made_up(40, 4), made_up(5, 5) + "  " + passage]
    texts += [None, "", "   ", "one", "one two", "don't 's  <|endoftext|>\n\n x", "Été ΑΣ 日本 😀 12345", made_up(30_000, 6), base]
    return [(k * 3, text, "x") for k, text in enumerate(texts)] + [(0, base, "x"), (None, base, "x"), (None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates_are_the_components_of_full_sets(docs, rows):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for doc_id, text, _ in rows:
        words = WORD.findall((text or "").translate(fold))
        sets.append({tuple(words[k : k + 4]) for k in range(len(words) - 3)} or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    smallest = [min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group]
    want = sorted((str(r[0]), len(s), str(c)) for r, s, c in zip(rows, sets, smallest))
    got = near_duplicates(docs, words=4).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == want
    assert all(r.kept == (r.doc_id is not None and r.doc_id == r.component_id) for r in got)


def test_every_link_within_a_small_bucket_is_found(spark):
    """Each bucket holds two near copies among texts that are like no other."""
    rows = []
    for bucket, size in enumerate([3, 4, 5, 6, 9, 17] * 15):
        text = made_up(60, 5000 + bucket)
        texts = [text, text + " end"] + [made_up(60, 10_000 + 20 * bucket + k) for k in range(size - 2)]
        rows += [(100 * bucket + k, t) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    nodes = _sketches(docs, 4).cache()
    members = nodes.selectExpr("node", "doc_id div 100 as bucket")
    texts = nodes.join(docs, "doc_id").select("node", "text")
    name = {r.node: r.doc_id for r in nodes.collect()}
    found = {tuple(sorted((name[r.a], name[r.b]))) for r in _links(members, texts, nodes, 4, 0.8).collect()}
    assert found == {(100 * bucket, 100 * bucket + 1) for bucket in range(90)}


def test_copies_with_edits_of_their_own_are_paired_only_if_alike(spark):
    """Texts made up for the test: copies of one text with edits at different places, and two of them with the same edits."""
    base = made_up(150, 40).split(" ")
    texts = [" ".join(base)]
    for k in range(40):
        words = list(base)
        for place in random.Random(k).sample(range(2, 148, 8), 6):
            words[place] = f"edit{k}x{place}"
        texts.append(" ".join(words))
    texts.append(texts[-1] + " end")
    nodes = _sketches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4).select("doc_id", "node").cache()
    held = nodes.join(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id").select("node", "text")
    name = {r.node: r.doc_id for r in nodes.collect()}
    pairs = _differing_alike(nodes.selectExpr("1L as bucket", "node", "node as component"), held, 4, 0.8).collect()
    found = {tuple(sorted((name[r.a], name[r.b]))) for r in pairs}
    sets = [{tuple(words[k : k + 4]) for k in range(len(words) - 3)} for words in (t.split(" ") for t in texts)]
    hub = name[spark.createDataFrame([(n,) for n in name], "node long").orderBy(F.xxhash64("node"), "node").first().node]
    alike = {(a, b) for b in range(len(texts)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and hub not in (a, b)}
    assert alike and alike <= found
    assert len(found) <= 2 * len(texts)


def test_repeated_passages_match_every_window(docs, rows):
    first: dict[tuple, int] = {}
    for doc_id, text, _ in rows:
        words = WORD.findall(text or "")
        for k in range(len(words) - 49):
            if doc_id is not None:
                window = tuple(words[k : k + 50])
                first[window] = min(first.get(window, doc_id), doc_id)
    want = []
    for doc_id, text, _ in rows:
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 49):
            if doc_id is not None and first[tuple(words[k : k + 50])] < doc_id:
                gone |= set(range(k, k + 50))
        want.append((str(doc_id), " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    got = remove_repeated_passages(docs, single_spaces=True).collect()
    assert sorted((str(r.doc_id), r.text, r.n_words, r.n_removed) for r in got) == sorted(want)
    as_given = {(r.doc_id, r.text) for r in remove_repeated_passages(docs).where("n_removed = 0").collect()}
    assert as_given <= {(doc_id, text or "") for doc_id, text, _ in rows}


def test_ids_and_texts_equal_the_library(docs, rows):
    definition = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(definition)
    want = []
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((str(doc_id), ids, library.decode(ids, skip_special_tokens=False)))
    got = decoded(encoded(docs, definition, lexicon_size=50), definition).collect()
    one_pass = encoded(docs, definition, lexicon_size=50, with_decoded=True).collect()
    assert sorted(map(repr, one_pass)) == sorted(map(repr, got))
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in got) == sorted(want)


def test_token_files_read_back_in_order(spark, docs, rows):
    definition = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(definition)
    path = new_path(spark, "token-files-test")
    write_token_files(docs, path, definition, end_id=1)
    start, want = 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (-1 if r[0] is None else r[0], r[1] or "")):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((doc_id, start, len(ids), ids))
        start += len(ids)
    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in got] == want


def test_packing_keeps_all_ids_without_gaps(docs, rows):
    definition = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(definition)
    places = packed(token_pieces(docs, definition, capacity=64, end_id=0), capacity=64).collect()
    filled: dict[int, int] = {}
    for r in sorted(places, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64
    longest = max((r for r in rows if r[1]), key=lambda r: len(r[1]))
    own = sorted((r for r in places if r.doc_id == longest[0]), key=lambda r: r.piece)
    assert [i for r in own for i in np.frombuffer(r.ids, "<u4").tolist()] == [*library.encode(longest[1], add_special_tokens=False).ids, 0]
    assert all(r.length == 64 for r in own[1:])


def test_best_fit_equals_placing_items_one_by_one():
    pick = random.Random(5)
    for _ in range(50):
        capacity = pick.randint(1, 40)
        items = sorted((pick.randint(1, capacity) for _ in range(pick.randint(0, 150))), reverse=True)
        left: list[int] = []
        for item in items:
            fitting = [k for k, room in enumerate(left) if room >= item]
            if fitting:
                left[min(fitting, key=left.__getitem__)] -= item
            else:
                left.append(capacity - item)
        lengths = np.array(items, np.int64)
        ranks = np.array([items[:k].count(x) for k, x in enumerate(items)], np.int64)
        sequence, _, fits = best_fit({x: items.count(x) for x in items}, capacity).of(lengths, ranks)
        assert fits.all()
        assert sorted(capacity - np.bincount(sequence, lengths, len(left)).astype(int)) == sorted(left)


@pytest.mark.parametrize("values", [[], [0], [2**64 - 1, 3, 2**60], [5] * 3000, [2**k for k in range(64)] * 40])
def test_simple8b_round_trip(values):
    words, blocks = encode(np.array(values, np.uint64))
    assert decode(words).tolist() == values
    assert blocks[-1] == len(words)


def test_equal_texts_have_equal_fingerprints_and_edits_stay_near(spark, docs):
    text = made_up(300, 9)
    pairs = [(1, text, text), (2, text, text[:1500]), (3, text, made_up(300, 10)), (4, "", None), (5, "a", "a b c d")]
    frame = spark.createDataFrame(pairs, "id long, a string, b string")
    frame = with_fingerprint(with_fingerprint(frame, "a", "fa"), "b", "fb")
    near = {r.id: r.near for r in frame.select("id", likeness("fa", "fb").alias("near")).collect()}
    assert near[1] == near[4] == 1.0 and near[2] > 0.5 and near[3] < 0.05 and 0 <= near[5] <= 1
    assert all(r.f for r in with_fingerprint(docs, "text", "f").select("f").collect())


def test_next_rows_go_round_once(spark):
    frame = spark.createDataFrame([(k, f"t{k}") for k in range(40)] + [(None, "last")], "doc_id long, text string")
    follows = {r.text: r.next_text for r in with_next(frame, ["text"]).collect()}
    order = [f"t{k}" for k in range(39, -1, -1)] + ["last"]
    assert follows == dict(zip(order, order[1:] + order[:1]))


def test_toxicity_finds_inflected_and_misspelled_terms(spark):
    """The insults are made up."""
    clean = [(k, made_up(60, 100 + k), 0) for k in range(80)]
    toxic = [(100 + k, f"{made_up(20, 300 + k)} zumpf{made_up(1, k)} {made_up(9, k)}, quorblen {made_up(20, 500 + k)}", 1) for k in range(40)]
    table = spark.createDataFrame(clean + toxic, "doc_id long, text string, toxic int")
    model = trained(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    probes = [(1, "you zumpfish quorblen"), (2, "you zumpfing quorbkn, quorblem"), (3, made_up(50, 999)), (4, None), (5, "")]
    scores = {r.doc_id: r for r in toxicity(spark.createDataFrame(probes, "doc_id long, text string"), model).collect()}
    assert scores[1].predicted == 1 and scores[2].predicted == 1
    assert scores[3].predicted == scores[4].predicted == scores[5].predicted == 0
    assert scores[4].score == scores[5].score


def test_toxicity_finds_edits_at_every_letter(spark):
    """The insults and their misspellings are made up."""
    clean = [(k, f"{made_up(60, 100 + k)} jumpf", 0) for k in range(80)]
    toxic = [(100 + k, f"{made_up(20, 300 + k)} {('zumpf', 'quorblen', 'fugh')[k % 3]} {made_up(20, 500 + k)}", 1) for k in range(60)]
    table = spark.createDataFrame(clean + toxic, "doc_id long, text string, toxic int")
    model = trained(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    edited = ["wumpf", "zvmpf", "zupf", "zummpf", "1uorblen", "qorblen", "qu0rblen", "quoorblens", "fvgh", "ugh", "fug"]
    plain = ["jumpf", "zvmpfen", "zvnpf", "umph", "fvghs"]
    probes = [(k, f"{made_up(20, 900)} {word} {made_up(20, 901)}") for k, word in enumerate(edited + plain)]
    found = toxicity(spark.createDataFrame(probes, "doc_id long, text string"), model).where("predicted = 1").collect()
    assert {(edited + plain)[r.doc_id] for r in found} == set(edited)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    definition = tokenizer_file("word_bpe_49k.json")
    assert near_duplicates(none).count() == 0
    assert remove_repeated_passages(none).count() == 0
    assert encoded(none, definition).count() == 0
    assert packed(token_pieces(none, definition, 8, 0), 8).count() == 0
    assert with_next(none.select("doc_id", "text"), ["text"]).count() == 0
    model = trained(none, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity(none, model).count() == 0


def test_long_words_of_equal_letters_in_another_order_differ():
    """Sums of powers give a word of 2,048 letters and the one with both letters exchanged the same hash."""
    word = "".join("ab"[bin(k).count("1") % 2] for k in range(2048))
    exchanged = word.translate(str.maketrans("ab", "ba"))
    hashes = words_of(pa.array([f"{word} {exchanged} {word.upper()}"], pa.large_string()), fold_case=True).hashes
    assert hashes[0] != hashes[1] and hashes[0] == hashes[2]


def test_tables_of_word_hashes_take_little_memory():
    """Each worker process has its own."""
    assert sum(x.nbytes for x in vars(word_hashes).values() if isinstance(x, np.ndarray)) < 4 << 20


def test_words_across_pieces_hash_alike():
    text = "é" * 100 + " " + "ab " * word_hashes.PIECE_BYTES + "x" * 3 * word_hashes.PIECE_BYTES + " ab"
    words = words_of(pa.array([text], pa.large_string()))
    assert len(words.hashes) == word_hashes.PIECE_BYTES + 3 and len(set(words.hashes.tolist())) == 3


def test_fingerprints_take_numbered_runs_of_characters(spark):
    """Runs, their places and their numbers against a plain recount, at every length around the pieces' ends."""
    texts = [made_up(40, 7)[:n] for n in (0, 1, 9, 10, 11, 40, 41, 42, 43, 71, 72, 73, 74, 120)] + ["日本語😀é" * 30, "a" * 100, "line\nends " * 9, made_up(30, 8) + "é日" + made_up(30, 8)]
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, a string")
    got = {r.id: r.f for r in with_fingerprint(frame, "a", "f").collect()}
    runs = [(k, place, t[place : place + 10]) for k, t in enumerate(texts) for place in range(max(1, len(t) - 9))]
    hashed = spark.createDataFrame(runs, "id int, place int, run string").selectExpr("id", "place", "xxhash64(run) & 68719476735L as h", "run").collect()
    items, seen = {}, {}
    signed = lambda h: h - (1 << 36) if h >> 35 else h
    for row in sorted(hashed, key=lambda r: (r.id, r.place)):
        number = seen[row.id, row.run] = seen.get((row.id, row.run), -1) + 1
        items.setdefault(row.id, []).append((row.place, signed(row.h), number))
    later = [(k, place, h, n - 1) for k, found in items.items() for place, h, n in found if n]
    renumbered = spark.createDataFrame(later, "id int, place int, h long, n int").selectExpr("id", "place", "xxhash64(h, n) & 68719476735L as h").collect()
    again = {(r.id, r.place): signed(r.h) for r in renumbered}
    for k, found in items.items():
        classes = {}
        for place, h, number in found:
            h = again[k, place] if number else h
            classes.setdefault((h >> 30) & 63, []).append((h, place))
        assert {x >> 32 for x in got[k]} == set(classes), texts[k]
        chosen = [[h for h, _ in sorted(sorted(c)[:2], key=lambda x: x[1])] for c in classes.values()]
        values = spark.createDataFrame([(c[0], c[-1], len(c)) for c in chosen], "a long, b long, n int")
        value = "((if(n = 1, xxhash64(a), xxhash64(a, b)) >>> 32) | shiftleft((a >> 30) & 63, 32)) as v"
        assert sorted(r.v for r in values.selectExpr(value).collect()) == sorted(got[k]), texts[k]


def test_fingerprints_do_no_checked_arithmetic_for_each_character(spark):
    """Sums and products are checked for overflow, which takes longer than hashing a run; bits do for places."""
    frame = with_fingerprint(spark.createDataFrame([(made_up(40, 7),)], "a string"), "a", "f")
    plan = frame._jdf.queryExecution().optimizedPlan().toString()
    per_run = re.findall(r"lambdafunction\(\((shiftleft\(xxhash64\(substring.*?), lambda", plan)
    assert per_run and not any(re.search(r" [-+*] ", x) for x in per_run), per_run
