"""Roles under several locations against a comparison of all pairs of pages."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelens.operators.groups import connected_groups
from hirelens.operators.relocations import merge_relocated_postings
from hirelens.operators.staging import with_posting_key

COLUMNS = "company string, title string, location string, page_text string"


def words(text):
    return "".join(c.lower() if c.isalpha() or c.isdecimal() else " " for c in text or "").split()


def merged_by_all_pairs(rows, threshold=0.8):
    """(posting_key, role_key, n_keys, n_pages) from rows of (posting_key, company_norm, title_norm, page_text)."""
    sets = [{tuple(w[i:i + 3]) for i in range(len(w) - 2)} for w in (words(r[3]) for r in rows)]
    group = {r[0]: r[0] for r in rows}
    links = [(a[0], b[0]) for i, a in enumerate(rows) for j, b in enumerate(rows[:i])
             if a[1:3] == b[1:3] and sets[i] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return sorted((k, g, sum(x == g for x in group.values()), sum(group[r[0]] == g for r in rows)) for k, g in group.items())


def check(spark, pages):
    keyed = with_posting_key(pages).where("company_norm <> '' AND title_norm <> ''")
    rows = [tuple(r) for r in keyed.select("posting_key", "company_norm", "title_norm", "page_text").collect()]
    found = sorted(tuple(r) for r in merge_relocated_postings(pages).collect())
    assert found == merged_by_all_pairs(rows)
    return found


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_stored_pages_match_all_pairs(spark, data_root, size):
    check(spark, spark.read.parquet(os.path.join(data_root, size, "posting_pages.parquet")))


def test_one_employer_with_many_like_and_unlike_pages(spark):
    """Made-up pages around the bound: small and large changes, chains, copies, and texts that share half."""
    pick = np.random.default_rng(2)
    rows = []
    for base in range(6):
        text = [f"w{i}" for i in pick.integers(0, 400, pick.integers(5, 120))]
        for place in range(25):
            for i in pick.integers(0, len(text), pick.integers(0, 3)):
                text[i] = f"w{pick.integers(0, 400)}"
            rows.append(("Acme", "Analyst", f"Town {base} {place // 2}", " ".join(text)))
    shared = " ".join(f"common{i}" for i in range(60))
    rows += [("Acme", "Analyst", f"City {i}", shared + " " + " ".join(f"own{i}x{k}" for k in range(5 + i % 20))) for i in range(60)]
    rows += [("Acme", "Engineer", "Town 1", rows[0][3]), ("Acme", "Analyst", "Nowhere", None), ("Acme", "Analyst", "Nowhere", "two words"), ("Acme", "Analyst", "Else", "two words"),
             (None, "Analyst", "Town", shared), ("Acme", "ANALYST", "Town 1 0", rows[0][3].upper().replace(" ", " -\n"))]
    found = check(spark, spark.createDataFrame(rows, COLUMNS))
    assert len({r[1] for r in found}) < len(found)
    assert merge_relocated_postings(spark.createDataFrame([], COLUMNS)).collect() == []


def test_long_chains_and_hubs_reach_the_smallest_id(spark):
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(100)] + [(f"h{i}", "hub") for i in range(50)] + [("x", "x"), (None, "y"), ("c001", "c000")]
    found = connected_groups(spark.createDataFrame(chain, "a string, b string").repartition(4, F.rand(1)))
    groups = {r.id: r.group for r in found.collect()}
    assert groups == {**{f"c{i:03}": "c000" for i in range(101)}, **{f"h{i}": "h0" for i in range(50)}, "hub": "h0"}
    assert found.count() == len(groups)
