"""The n-gram similarity join against all pairs compared one by one."""

from __future__ import annotations

import random
import re
from functools import partial

import pytest

from transitlake.llm import ngramjoin, prefixes, tables

COLUMNS = "doc_id long, text string, n_chars long, component_id string, shingle long"


def shingles(text: str | None) -> frozenset:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return frozenset()
    return frozenset(tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1)))


def brute_force(rows) -> set:
    """(doc_id, n_shingles, component_id) of all rows, by comparing every pair."""
    sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    root = {doc_id: doc_id for doc_id, _ in sets if doc_id is not None}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    for k, (one, first) in enumerate(sets):
        for other, second in sets[:k]:
            if None not in (one, other) and first and second and 100 * len(first & second) >= 80 * len(first | second):
                low, high = sorted((find(one), find(other)))
                root[high] = low
    return {(doc_id, len(found), None if doc_id is None else find(doc_id)) for doc_id, found in sets}


def joined(spark, rows) -> list:
    docs = spark.createDataFrame([(doc_id, text, 1, "x", 2) for doc_id, text in rows], COLUMNS)
    return [tuple(row) for row in ngramjoin.ngram_join(docs).collect()]


def families(seed: int, sizes: list[int]) -> list[tuple[int, str]]:
    """Made-up texts: families of copies with up to a ninth of their words replaced, some around a common passage."""
    draw = random.Random(seed)
    word = lambda: f"w{draw.randrange(10**6)}"
    passage, rows = [word() for _ in range(40)], []
    for size in sizes:
        base = [word() for _ in range(draw.randrange(6, 160))]
        if draw.random() < 0.5:
            base[3:3] = passage
        for _ in range(size):
            text = list(base)
            for _ in range(draw.randrange(0, max(2, len(text) // 18))):
                text[draw.randrange(len(text))] = word()
            rows.append((len(rows) * 7 % 1009, " ".join(text)))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_all_pairs(spark, seed):
    rows = families(seed, [60, 40, 25, 9, 9, 3, 2, 2] + [1] * 40)
    found = joined(spark, rows)
    assert len(found) == len(rows)
    assert set(found) == brute_force(rows)
    assert len({component for *_, component in found}) > 50


def test_odd_rows(spark):
    text = "Some plain words that make up one short text for the join"
    rows = [
        (1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "ONE two"), (6, "two one"), (None, text), (None, None),
        (9, text), (9, text), (8, text.upper()), (10, "ÉTÉ a b c d"), (11, "été a b c d"), (12, "word " * 30_000), (13, "word " * 7),
    ]
    assert sorted(joined(spark, rows), key=str) == sorted(
        [
            (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 1, 6), (None, 8, None), (None, 0, None),
            (9, 8, 8), (9, 8, 8), (8, 8, 8), (10, 1, 10), (11, 1, 11), (12, 1, 12), (13, 1, 12),
        ],
        key=str,
    )


def test_id_with_several_texts_links_them(spark):
    rows = [(1, "a b c d e f"), (5, "a b c d e f"), (5, "p q r s t u"), (7, "p q r s t u"), (8, "other words than those above here")]
    assert {(doc_id, component) for doc_id, _, component in joined(spark, rows)} == {(1, 1), (5, 1), (7, 1), (8, 8)}


def test_empty_table(spark):
    assert joined(spark, []) == []


def test_groups_beyond_the_broadcast_bound(spark, tmp_path):
    rows = spark.createDataFrame([("a", k) for k in range(50)] + [(f"k{k}", k) for k in range(20)], "key string, value int")
    rows.groupBy("key").count().withColumnRenamed("count", "n").write.parquet(str(tmp_path / "groups"))
    groups = spark.read.parquet(str(tmp_path / "groups"))
    expected = sorted(map(tuple, rows.join(groups, "key").collect()))
    assert sorted(map(tuple, tables.join_groups(rows, groups, "key", most=4).collect())) == expected
    assert len(expected) == 70


def test_rare_shingles_are_shuffled_once(spark, monkeypatch):
    plans = {}

    class Watched(tables.Workspace):
        def store(self, frame, name):
            plans[name] = frame._jdf.queryExecution().executedPlan().toString()
            return super().store(frame, name)

    monkeypatch.setattr(prefixes, "join_groups", partial(tables.join_groups, most=4))
    rows = [(k, 9, 1, [k, k + 1, 1000 + k, 5000], 3) for k in range(30)]  # the last shingle of each is common
    indexed = spark.createDataFrame(rows, "id long, n_shingles long, matches long, shingles array<long>, rare long")
    found = prefixes.posting_lists(indexed, Watched(spark, "test")).select("id", "shingle", "k", "n").collect()
    shared = [(k, k, 0, 2) for k in range(1, 30)] + [(k, k + 1, 1, 2) for k in range(29)]
    assert sorted(map(tuple, found)) == sorted(shared + [(k, 5000, 3, 30) for k in range(30)])
    assert plans["postings"].count("Exchange hashpartitioning(shingle") == 1
