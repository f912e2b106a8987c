"""Spelling variants against a comparison of all pairs of words, on made-up words."""

from __future__ import annotations

import random

import pytest

from tonality.llm import spelling


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_all_pairs(counts):
    found = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit_apart(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 2 * n else None
        found[word] = (n, len(near), form, counts.get(form))
    roots = {}
    for word in counts:
        root = word
        while found[root][2]:
            root = found[root][2]
        roots[word] = root
    return {(word, *found[word], roots[word]) for word in counts}


@pytest.mark.parametrize("set_words", [2, 8192])
def test_variants_match_a_comparison_of_all_pairs(spark, monkeypatch, set_words):
    monkeypatch.setattr(spelling, "SET_WORDS", set_words)
    rng = random.Random(3)
    counts = {"".join(rng.choices("abé", k=rng.randint(5, 8))): rng.choice([3, 4, 6, 8, 20, 50]) for _ in range(300)}
    rows = [(word, 1) for word, n in counts.items() for _ in range(n)]
    rows += [(None, 1), ("", 1), ("abcd", 1), ("rarely", 1), ("rarely", 1)]
    found = spelling.group_variants(spark.createDataFrame(rows, "word string, n int"))
    assert found.columns == ["word", "n", "n_near", "form", "form_n", "root"]
    assert set(map(tuple, found.collect())) == by_all_pairs(counts)


def test_words_are_runs_of_letters_in_whole_texts(spark):
    texts = [(1, "It's ÉTÉ-Été, x9Y\n"), (2, None), (3, ""), (4, "Straße " * 50_000)]
    words = spelling.text_words(spark.createDataFrame(texts, "id int, text string"))
    found = words.groupBy("id", "word").count().collect()
    assert {tuple(r) for r in found} == {
        (1, "it", 1), (1, "s", 1), (1, "ÉtÉ", 1), (1, "Été", 1), (1, "x", 1), (1, "y", 1), (4, "straße", 50_000)}
    assert spelling.group_variants(words.limit(0)).count() == 0
