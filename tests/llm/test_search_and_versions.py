"""Lexical search, version fingerprints and hard negatives against plain restatements."""

import math
import re

import numpy as np
import pytest

from hirelens.llm import hard_negatives, lexical_search as lexical
from hirelens.llm.fingerprints import compare_versions
from hirelens.llm.hard_negatives import mine_hard_negatives
from hirelens.llm.lexical_search import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked(docs, items, k):
    """The scores written out term by term."""
    bags = [(i, terms(t)) for i, t in docs if i is not None]
    n, total = sum(bool(b) for _, b in bags), sum(len(b) for _, b in bags)
    out = []
    for item, text in items:
        scores = []
        for doc, bag in bags:
            m = 10 + 90 * len(bag) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in b for _, b in bags) + 1))) * (10**9 * bag.count(t) // (1000 * bag.count(t) + 8 * m))
                        for t in set(terms(text)) if t in bag)
            if score > 0:
                scores.append((-score, doc))
        out += [(item, r + 1, doc, -s) for r, (s, doc) in enumerate(sorted(scores)[:k])]
    return out


@pytest.fixture(scope="module")
def corpus():
    pick = np.random.default_rng(8)
    words = ["Zug", "zug", "naïve", "ÉTÉ", "été", "a1", "x", "the", "The", "日本", "don't", "_", "--", "end."]
    words += [f"w{i}" for i in range(60)]
    share = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(pick.choice(words, pick.integers(1, 60), p=share / share.sum())) for _ in range(300)]
    texts[50:90] = [texts[50]] * 40
    return list(enumerate(texts + [None, "", " .,- ", "the " * 5000]))


@pytest.mark.parametrize("places", [1 << 24, 600])
def test_search_matches_a_full_ranking(spark, corpus, monkeypatch, places):
    monkeypatch.setattr(lexical, "PLACES", places)
    items = [(i, corpus[7 * i][1]) for i in range(30)] + [(30, None), (31, "?!"), (32, "nowhere"), (33, "ÉTÉ the x zug")]
    docs = spark.createDataFrame([(i, t, "other", 1) for i, t in corpus], "doc_id long, text string, score string, rank int").repartition(3)
    found = lexical_search(docs, spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert [tuple(r) for r in found.orderBy("item_id", "rank").collect()] == ranked(corpus, items, 7)


def test_search_in_several_passes_and_odd_items(spark, corpus, monkeypatch):
    monkeypatch.setattr(lexical, "PASS_BYTES", 500)
    docs = spark.createDataFrame([*corpus, (None, "the x")], "doc_id long, text string")
    items = [(1, "zug x"), (1, "the"), (None, "zug"), *((i, corpus[i][1]) for i in range(2, 12))]
    found = lexical_search(docs, spark.createDataFrame(items, "item_id long, text string"), k=3)
    merged = [(1, "zug x the"), *items[3:]]
    assert [tuple(r) for r in found.orderBy("item_id", "rank").collect()] == ranked(corpus, merged, 3)
    assert lexical_search(docs.limit(0), spark.createDataFrame(items, "item_id long, text string")).collect() == []
    assert lexical_search(docs, spark.createDataFrame([], "item_id long, text string")).collect() == []


def test_impact_lists_are_read_only_as_far_as_needed():
    """A document that leads every list ends the search before the lists do."""
    n = 20_000
    term, doc = np.repeat([0, 1], n), np.tile(np.arange(n), 2)
    lists = lexical.ImpactLists(term, doc, np.where(doc < 3, 1000, 10), 2, n)
    looked_up = []
    lists.place = type("Watched", (np.ndarray,), {"__getitem__": lambda self, at: looked_up.append(len(at[1].ravel())) or np.ndarray.__getitem__(self, at)})(lists.place.shape, np.int32, lists.place)
    scores, ids = lists.search(np.array([0, 1]), np.arange(n), (np.zeros(0, np.int64), np.zeros(0, np.int64)), 3)
    assert scores.tolist() == [2000] * 3 and ids.tolist() == [0, 1, 2]
    assert sum(looked_up) < 200


def test_fingerprints_recover_the_paragraphs_that_differ(spark):
    old = [f"Paragraph {i} says {i * i}." for i in range(400)]
    new = old[:100] + ["An added one."] + old[100:250] + old[253:] + ["Last."]
    rows = [(0, "\n".join(old), "\n".join(new), "\n".join(old)), (1, "same", "same", "other"), (2, None, "", "text"), (3, "a\nb\na\na", "a\na\nb\na", "a\nb"), (4, "x" * 50_000, "x" * 50_000 + "y", None)]
    frame = spark.createDataFrame([(*r, "mine", "old") for r in rows], "doc_id long, text string, edited string, next string, lang string, fingerprint string")
    found = {r.doc_id: r for r in compare_versions(frame, ["edited", "next"]).collect()}
    assert found[0].lang == "mine" and len(found) == 5
    assert 3 <= len(found[0].edited_removed) <= 8 and 2 <= len(found[0].edited_added) <= 8
    assert 0.97 < found[0].edited_likeness < 1
    assert not set(found[0].edited_removed) & set(found[0].edited_added)
    for same, version in ((0, "next"), (1, "edited"), (2, "edited")):
        row = found[same]
        assert row[f"{version}_likeness"] == 1 and row[f"{version}_fingerprint"] == row.fingerprint and not row[f"{version}_added"]
    assert found[1].next_likeness == 0 and found[2].next_likeness == 0
    assert len({len(r.fingerprint) for r in found.values()}) == 1
    assert compare_versions(frame.limit(0), ["edited"]).collect() == []


def test_likeness_follows_the_shared_text_in_small_and_large_versions(spark):
    pick = np.random.default_rng(4)
    rows = []
    for i in range(200):
        words = ["".join(pick.choice(list("abcdefgh"), 6)) for _ in range(int(pick.integers(30, 3000)))]
        kept = int(len(words) * pick.random())
        rows.append((i, " ".join(words), " ".join(words[:kept] + [w[::-1] for w in words[kept:]]), kept / len(words)))
    found = compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited string, share double"), ["edited"]).collect()
    assert np.corrcoef([r.share for r in found], [r.edited_likeness for r in found])[0, 1] > 0.98
    assert max(abs(r.share - r.edited_likeness) for r in found if len(r.edited_removed) > 50) < 0.15


def mined(vectors, labels, every, positives, negatives):
    whole = [None if v is None or not v or not all(x is not None and math.isfinite(x) for x in v) else [math.floor(256 * x) for x in v] for v in vectors]
    usable = [i for i, v in enumerate(whole) if v is not None and labels[i] is not None]
    out = []
    for a in usable:
        if a % every:
            continue
        scores = {i: sum(x * y for x, y in zip(whole[a], whole[i])) for i in usable if i != a}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            fit = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out += [(a, p, r + 1, i, scores[p], scores[i]) for r, i in enumerate(fit[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("anchors", [16_384, 9])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, anchors):
    monkeypatch.setattr(hard_negatives, "PASS_ANCHORS", anchors)
    pick = np.random.default_rng(5)
    centres = pick.standard_normal((12, 8))
    kind = pick.integers(0, 12, 400)
    vectors = [v.astype(np.float32).tolist() for v in centres[kind] + 0.4 * pick.standard_normal((400, 8))]
    vectors[100:130] = [vectors[100]] * 30
    vectors += [None, [], [0.0] * 8, [None] + [1.0] * 7, [math.nan] * 8, [math.inf] + [0.0] * 7]
    labels = [None if i % 31 == 3 else int(k) % 5 for i, k in enumerate([*kind, *range(6)])]
    frame = spark.createDataFrame([(i, v, l, 0, "x") for i, (v, l) in enumerate(zip(vectors, labels))], "vec_id long, embedding array<float>, label int, length int, range string").repartition(3)
    found = mine_hard_negatives(frame, "vec_id % 10 = 0", positives=4, negatives=3)
    assert sorted(tuple(r) for r in found.collect()) == mined(vectors, labels, 10, 4, 3)
    assert mine_hard_negatives(frame.limit(0)).collect() == []
    assert mine_hard_negatives(frame.where("vec_id = 0")).collect() == []
