"""Tokens, personal data, mixing and the learned scores of documents."""

import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from hirelens.llm.bpe import encode_documents
from hirelens.llm.importance import highest, select_by_importance
from hirelens.llm.mixing import mix_sources, mixed_documents
from hirelens.llm.personal_data import find_personal_data
from hirelens.llm.toxicity import score_toxicity

ODD_TEXTS = [None, "", "  \n\t ", "a" * 3000, "é中 😀\u0085  x", "<|endoftext|> a<|endoftext|>", "I'll we're 12 345\r\n  end  ", "=" * 700]


def test_tokens_equal_the_reference_library_and_read_back(spark):
    pick = random.Random(2)
    texts = ODD_TEXTS + ["".join(pick.choice("aabeeinorst   .,'\nABé01") for _ in range(pick.randint(1, 300))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = encode_documents(docs).orderBy("doc_id").collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in found] == [e.ids for e in reference.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [r.decoded for r in found] == [t or "" for t in texts]
    assert encode_documents(docs.limit(0)).collect() == []


def test_personal_data_is_found_by_place(spark):
    # All of these are made up, or are published examples of valid numbers.
    cases = {
        None: [], "": [], "no data 12": [],
        "a@b.c_d@e.f x@y@z.com": ["email:0:5", "email:5:11", "email:14:21"],
        "é😀 1.2.3.4 and 256.1.1.1 and 1.2.3.4.5.6.7.8": ["ip:3:10", "ip:29:36", "ip:37:44"],
        "4111 1111 1111 1111, 4111 1111 1111 1112": ["card:0:19"],
        "call +1 (555) 555-0100 or +12": ["phone:5:22"],
        "1.1.1.1@a.b": ["email:0:11", "ip:0:7"],
        "GB82 WEST 1234 5698 7654 32 but GB83 WEST 1234 5698 7654 32": ["iban:0:27"],
        "ssn 078-05-1120 and 078-05-1121": ["national_id:4:15", "national_id:20:31"],
        "078-05-1120 is my ssn": ["national_id:0:11"], "ssn " + "of one person and another and yet another, " + "078-05-1120": [],
        "9" * 3000 + "@" + "a." * 3000 + "b": ["email:0:9002"],
    }
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(cases)], "doc_id long, text string, personal_data int")
    found = [[f"{s.kind}:{s.start}:{s.end}" for s in r.personal_data] for r in find_personal_data(docs).orderBy("doc_id").collect()]
    assert found == list(cases.values())


def test_texts_with_very_many_spans(spark):
    text = "é email to ab@c.de, " * 50_000
    (found,) = find_personal_data(spark.createDataFrame([(text,)], "text string")).select("personal_data").first()
    assert [(s.start, s.end) for s in found] == [m.span() for m in re.finditer("ab@c.de", text)]
    assert {s.score for s in found} == {1.0}


def test_mixes_keep_columns_of_any_name(spark):
    names = ["rows", "mix_key", "row", "size", "target", "range_at", "document", "words", "n_chars"]
    docs = spark.createDataFrame([(i, "a b c", "s", *range(9)) for i in range(5)], "doc_id long, text string, source string, " + ", ".join(f"{n} int" for n in names))
    mix = mix_sources(docs)
    assert mix.columns == [c for c in docs.columns if c not in ("size", "target")] + ["size", "source_size", "target", "taken"]
    assert {(r.rows, r.mix_key, r.range_at, r.size) for r in mix.collect()} == {(0, 1, 5, 3)}
    texts = mixed_documents(docs)
    assert texts.columns == docs.columns and {(r.rows, r["size"], r.target, r.document, r.words) for r in texts.collect()} == {(0, 3, 4, 6, 7)}


def test_mix_meets_its_targets(spark):
    pick = random.Random(6)
    docs = [(i, " ".join("w" * pick.randint(0, 9) for _ in range(pick.randint(1, 50))), pick.choice(["a", "b", "b", "b", "c", None]), 1) for i in range(400)]
    docs += [(400, None, "a", 1), (401, "", "empty", 1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, target int")
    mix = mix_sources(frame).collect()
    sizes, taken, targets = {}, {}, {}
    for r in mix:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", docs[r.doc_id][1] or "")) and r.taken <= 2 * r.size
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        targets[r.source] = r.target
    # Weights go 3, 1, 2, 3, 1 by source; sources at their limit leave the rest to the others.
    weight = dict(zip(["a", "b", "c", "empty", None], [3, 1, 2, 3, 1]))
    left, open_ = 1.5 * sum(sizes.values()), set(sizes)
    expected = {}
    while over := [s for s in open_ if left * weight[s] / sum(weight[o] for o in open_) > 2 * sizes[s]]:
        expected |= {s: 2 * sizes[s] for s in over}
        open_ -= set(over)
        left = 1.5 * sum(sizes.values()) - sum(expected.values())
    expected |= {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
    assert targets == pytest.approx(expected) and all(0 <= targets[s] - taken[s] < 1.001 for s in sizes)
    assert sorted(map(str, mix_sources(frame.repartition(7)).collect())) == sorted(map(str, mix))

    texts = mixed_documents(frame)
    assert texts.columns == frame.columns
    words = {}
    for r in texts.collect():
        assert docs[r.doc_id][1].startswith(r.text)
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.split())
    assert words == {r.doc_id: r.taken for r in mix if r.taken}
    assert mix_sources(frame.limit(0)).collect() == []


@pytest.fixture(scope="module")
def judged(spark):
    """Made-up texts: a few contain an insult with a random ending, a few repeat one word."""
    pick = random.Random(12)
    syllables = ["ba", "ko", "ri", "mu", "te", "sa", "lo", "ni"]
    word = lambda: "".join(pick.choice(syllables) for _ in range(pick.randint(1, 4)))
    docs, labels = [], []
    for i in range(900):
        words, toxic, good = [word() for _ in range(pick.randint(20, 120))], i % 5 == 0, i % 4 != 0
        if toxic:
            words[pick.randrange(len(words))] = "zgrumf" + word()
        if not good:
            words += [word()] * 60
        docs.append((i, " ".join(words), "x"))
        labels.append((i, int(good), int(toxic)))
    docs += [(900 + i, t, "x") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(docs, "doc_id long, text string, kept string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_toxicity_of_texts_not_learned_from(judged):
    docs, labels = judged
    found = {r.doc_id: r for r in score_toxicity(docs, labels.where("doc_id < 600")).collect()}
    assert len(found) == 900 + len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in found.values())
    assert np.mean([found[i].predicted == (i % 5 == 0) for i in range(600, 900)]) > 0.97
    assert {r.score for r in score_toxicity(docs, labels.where("toxic = 0")).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), labels).collect() == []


def test_importance_keeps_good_documents(judged):
    docs, labels = judged
    found = {r.doc_id: r.kept for r in select_by_importance(docs, labels.where("doc_id < 600"), keep_share=0.755).collect()}
    assert len(found) == 900 + len(ODD_TEXTS)
    assert np.mean([found[i] == (i % 4 != 0) for i in range(600, 900)]) > 0.97
    assert select_by_importance(docs, labels.limit(0)).where("kept").count() == 900 + len(ODD_TEXTS)
    assert select_by_importance(docs.limit(0), labels).collect() == []


def test_highest_value_by_rank(spark):
    values = [random.Random(1).gauss(0, 1) * 10**k for k in range(-3, 6)] + [5.0] * 20 + [-1e300, None]
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    ranked = sorted((v for v in values if v is not None), reverse=True)
    assert [highest(frame, "v", k) for k in (1, 2, 10, 25)] == [ranked[k - 1] for k in (1, 2, 10, 25)]
