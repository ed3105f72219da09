"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

from transitlake.llm import spelling

SCHEMA = "text string, word string, n int"


def one_edit(one: str, other: str) -> bool:
    if len(one) > len(other):
        one, other = other, one
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other, strict=True)) == 1
    return len(other) == len(one) + 1 and any(other[:k] + other[k + 1 :] == one for k in range(len(other)))


def brute_force(texts: list) -> set:
    words = Counter()
    for text in texts:
        words.update(re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {word: n for word, n in words.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in words if one_edit(word, other)] for word in words}
    best = {word: min(others, key=lambda other: (-words[other], other)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if words[other] >= 2 * words[word]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(word, form.get(word), root(word), n, len(near[word]), words.get(form.get(word))) for word, n in words.items()}


def found(spark, texts: list) -> set:
    rows = spelling.spelling_variants(spark.createDataFrame([(text, "x", 1) for text in texts], SCHEMA)).collect()
    assert len({row["word"] for row in rows}) == len(rows)
    return set(map(tuple, rows))


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 40)
    draw = random.Random(5)
    words = ["".join(draw.choices("abcé÷", k=draw.randrange(4, 8))) for _ in range(400)]  # made-up words, many of them alike
    texts = [" ".join(draw.choices(words, weights=[1 / (k + 1) for k in range(400)], k=200)) for _ in range(40)]
    expected = brute_force(texts)
    assert found(spark, texts) == expected
    assert len({form for _, form, *_ in expected}) > 10


def test_forms_are_followed_to_the_last(spark):
    counts = {"chain": 99, "chais": 48, "chaos": 23, "cheos": 11, "cheops": 5}
    rows = found(spark, [f"{word} " * n for word, n in counts.items()])
    assert {(word, form, root) for word, form, root, *_ in rows} == {
        ("chain", None, "chain"), ("chais", "chain", "chain"), ("chaos", "chais", "chain"), ("cheos", "chaos", "chain"), ("cheops", "cheos", "chain")}


def test_odd_texts(spark):
    long = "ab" * 3000
    texts = [None, "", " 12 ", "House HOUSE house,house-house house", "housé housé housé", "ÉTUDE étude Étude étude", f"{long} {long} {long} {long}x " * 3, "abcd " * 9]
    assert found(spark, texts) == brute_force(texts)
    assert ("housé", "house", "house", 3, 1, 6) in found(spark, texts)


def test_without_words(spark):
    assert found(spark, []) == set()
    assert found(spark, [None, "a b c"]) == set()
