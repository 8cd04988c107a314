"""Deduplication of documents, lines and passages against plain restatements on made-up texts."""

import random
import re

import numpy as np
import pytest

from hirelens.llm import near_documents, repeated_passages
from hirelens.llm.graph import components
from hirelens.llm.near_documents import RareShingles, alike_sets, near_duplicates
from hirelens.llm.repeated_lines import drop_repeated_lines
from hirelens.llm.repeated_passages import drop_repeated_passages

SCHEMA = "doc_id long, text string, component_id string, key int"
ODD_TEXTS = [None, "", "   \n ", "one", "One", "one two three", "é" * 80, "ab" * 400, "ab" * 60, "word " * 5000]


def rows(texts):
    """Rows with two more columns, named like columns of the operators."""
    return [(i, t, "other", i % 3) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    words = ["".join(pick.choice("abcdefgh") for _ in range(4)) for _ in range(300)]
    bases = [[pick.choice(words) for _ in range(pick.choice([8, 40, 120]))] for _ in range(25)]
    out = []
    for _ in range(160):
        text = list(pick.choice(bases))
        for _ in range(pick.randint(0, 4)):
            text[pick.randrange(len(text))] = pick.choice(words)
        out.append(pick.choice([" ", "\n", " \n"]).join(text))
    return out + ODD_TEXTS


def test_components_reach_the_smallest_id(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 101), (7, 7), (None, 3)]
    found = {r.id: r.component_id for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100, 103: 100}


@pytest.mark.parametrize("block_shingles", [4_000_000, 300])
def test_near_duplicates_match_all_pairs(spark, texts, block_shingles, monkeypatch):
    """With small blocks the candidates of one group are dealt into cells that meet pair by pair."""
    monkeypatch.setattr(near_documents, "BLOCK_SHINGLES", block_shingles)
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_alike_sets_match_all_pairs(percent):
    pick = np.random.default_rng(percent)
    bases = [pick.choice(400, pick.integers(1, 60), replace=False) for _ in range(12)]
    sets = [np.unique(np.append(b[pick.random(len(b)) < 0.93], pick.integers(0, 400, pick.integers(0, 4)))).astype(np.uint64)
            for b in bases for _ in range(25)]
    sets = [s for s in sets if len(s)]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            shared = len(np.intersect1d(a, b))
            if 100 * shared >= percent * (len(a) + len(b) - shared) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = dict(alike_sets(sets, percent))
    assert [found.get(i, i) for i in range(len(sets))] == group


def test_texts_of_one_template_are_not_compared_with_each_other():
    template = np.arange(250, dtype=np.uint64)
    sets = [np.append(template, np.arange(1000 + 50 * i, 1050 + 50 * i, dtype=np.uint64)) for i in range(1000)]
    rare = RareShingles(sets, 80)
    assert not any(len(rare.candidates(i, np.ones(len(sets), bool))) for i in range(0, len(sets), 100))
    assert list(alike_sets(sets, 80)) == []


def test_questions_about_passages_stay_in_proportion_to_the_text():
    pick = np.random.default_rng(3)
    data = pick.integers(97, 123, 1_200_000).astype(np.uint8)
    chunk = repeated_passages.Chunk(np.arange(600), np.arange(2000, 1_200_001, 2000), data, 50)
    splitters = np.quantile(chunk.keys[0], np.linspace(0, 1, 5001)[1:-1]).astype(np.uint64)
    questions = repeated_passages._questions(0, chunk.keys, chunk.docs, splitters)
    assert len(questions) > 4000
    assert sum(len(v) for q in questions for v in q.values() if isinstance(v, bytes)) < 2 * len(data)


def test_repeated_lines_match_a_plain_search(spark):
    pick = random.Random(8)
    texts = ["\n".join(pick.choice(["a", "b ", " c", "", "d"]) for _ in range(pick.randint(0, 12))) for _ in range(80)] + ODD_TEXTS
    lines = [[(n, x.strip(" \t\r\f\v")) for n, x in enumerate((t or "").split("\n")) if x.strip(" \t\r\f\v")] for t in texts]
    first, expected = {}, []
    for i, own in enumerate(lines):
        for p in range(len(own) - 2):
            first.setdefault(tuple(x for _, x in own[p:p + 3]), (i, p))
    for i, own in enumerate(lines):
        gone = set()
        for p in range(len(own) - 2):
            doc, place = first[tuple(x for _, x in own[p:p + 3])]
            if doc < i or p >= place + 3:
                gone.update(n for n, _ in own[p:p + 3])
        kept = None if texts[i] is None else "\n".join(x for n, x in enumerate(texts[i].split("\n")) if n not in gone)
        expected.append((i, kept, len(own), len(gone)))
    found = drop_repeated_lines(spark.createDataFrame(rows(texts), SCHEMA)).orderBy("doc_id")
    assert found.columns == ["doc_id", "text", "component_id", "key", "n_lines", "n_removed"]
    assert [(r.doc_id, r.text, r.n_lines, r.n_removed) for r in found.collect()] == expected


def test_long_repeats_on_one_or_two_lines_go(spark):
    long, half, other = (" ".join(f"{w}{i}" for i in range(n)) for w, n in (("a", 50), ("b", 30), ("c", 20)))
    texts = [f"x\n{long}\ny", f"p\n {long}\t\nq", f"{half}\n\n{other}\nr", f"s\n{half}\n{other}", f"{half}\nt\n{other}",
             f"{long[:-4]}\nu", f"{long[:-4]}\nv", f"{long} z\n{long} z"]
    found = drop_repeated_lines(spark.createDataFrame(rows(texts), SCHEMA)).orderBy("doc_id").collect()
    assert [r.text for r in found] == [texts[0], "p\nq", texts[2], "s", *texts[4:7], f"{long} z"]
    assert [r.n_removed for r in found] == [0, 1, 0, 2, 0, 0, 0, 1]


def test_very_many_lines_and_columns_of_any_name(spark):
    text = "\n".join(f"line {i} of a long text" for i in range(100_000))
    docs = spark.createDataFrame([(1, text, "a", 5, 7), (2, "own\n\n" + text + "\nlast", "b", 6, 8)], "doc_id long, text string, gone string, row int, repeats int")
    found = drop_repeated_lines(docs).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == [(text, "a", 5, 7, 100_000, 0), ("own\n\nlast", "b", 6, 8, 100_002, 100_000)]


def test_repeated_passages_match_a_plain_search(spark, texts):
    pick = random.Random(9)
    encoded = [(t or "").encode() for t in texts + [t[pick.randrange(20):] for t in texts[:60]]]
    first, expected = {}, []
    for i, data in enumerate(encoded):
        for s in range(len(data) - 49):
            first.setdefault(data[s:s + 50], i)
    for i, data in enumerate(encoded):
        gone = bytearray(len(data))
        for s in range(len(data) - 49):
            if first[data[s:s + 50]] < i:
                gone[s:s + 50] = b"x" * 50
        expected.append((i, len(data), sum(map(bool, gone)), len(re.findall(b"x+", gone)), bytes(b for b, g in zip(data, gone) if not g)))
    source = spark.createDataFrame(rows([data.decode() for data in encoded]), SCHEMA).repartition(5)
    found = drop_repeated_passages(source).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_text)) for r in found] == expected


def test_passages_spread_over_ranges_though_the_largest_files_repeat_one_text(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(repeated_passages, "new_run_dir", lambda *_: str(tmp_path))
    pick = random.Random(10)
    copies = [(i, "the same short text stands in each of these many documents") for i in range(12_000)]
    varied = [(20_000 + i, "".join(pick.choice("abcdefgh ") for _ in range(4000))) for i in range(10)]
    docs = [spark.createDataFrame(part, "doc_id long, text string").coalesce(1) for part in (copies[:6000], copies[6000:], varied[:5], varied[5:])]
    drop_repeated_passages(docs[0].union(docs[1]).union(docs[2]).union(docs[3]))
    answers = spark.read.parquet(f"{tmp_path}/answers").selectExpr("inline(answers)")
    held = [r.n for r in answers.selectExpr("part", "length(repeated) AS n").groupBy("part").sum("n").toDF("part", "n").collect()]
    assert max(held) < 0.3 * sum(held)


def test_repeated_rows_and_null_ids(spark):
    text = "these ten words stand here so that a passage repeats " * 2
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (9, text.upper())], "doc_id long, text string")
    assert [tuple(r) for r in near_duplicates(docs).orderBy("doc_id").select("doc_id", "component_id").collect()] == [(5, 5), (5, 5), (9, 5)]
    assert [tuple(r) for r in drop_repeated_passages(docs).orderBy("doc_id").select("doc_id", "n_removed").collect()] == [(5, 0), (5, 0), (9, 0)]
    assert drop_repeated_lines(docs).count() == 4


@pytest.mark.parametrize("operator", [near_duplicates, drop_repeated_lines, drop_repeated_passages])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
