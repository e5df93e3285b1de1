"""Spelling variants against a comparison of all words, on made-up words."""

from __future__ import annotations

import itertools
import random

import pytest
from hypothesis import given, settings, strategies as st

from threadscope.llm import spelling


def _near(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _expected(words: dict[str, int]) -> dict[str, tuple]:
    near = {w: [] for w in words}
    for a, b in itertools.combinations(words, 2):
        if abs(len(a) - len(b)) < 2 and _near(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, n in words.items():
        best = min(near[word], key=lambda o: (-words[o], o), default=None)
        form[word] = best if best and words[best] >= 2 * n else None
    out = {}
    for word in words:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, words[word], len(near[word]), words.get(form[word]))
    return out


@pytest.fixture(scope="module")
def words():
    """Words of few syllables, so that many are near, ties and chains included."""
    dice = random.Random(8)
    made = {"".join(dice.choices(["an", "the", "é", "in", "s", "ß"], k=dice.randint(3, 8))) for _ in range(900)}
    counts = {w: dice.choice([3, 3, 6, 7, 50]) for w in made if len(w) >= 5}
    return counts | {"aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "aaaaaaaa": 24, "alone" * 60: 3, "alone" * 60 + "x": 9, "y" + "alone" * 60: 3, "b" * 64: 3, "b" * 65: 3, "c" + "b" * 64: 3, "Ünder": 9, "ünder": 4}


@pytest.mark.parametrize("share", [spelling.FREQUENT, 20])
def test_variants_equal_a_comparison_of_all_words(spark, words, share, monkeypatch):
    monkeypatch.setattr(spelling.frequent_grams, "__defaults__", (share,))
    found = spelling.group_variants(spark.createDataFrame([*words.items()], "word string, n long").repartition(4))
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()} == _expected(words)


LETTERS = st.text("abé", min_size=5, max_size=12)


@settings(max_examples=300, deadline=None)
@given(LETTERS, st.sets(st.text("abé^", min_size=2, max_size=4)), st.integers(0, 12), st.sampled_from("abéx"), st.booleans())
def test_an_edit_leaves_one_of_two_lists(word, frequent, at, letter, insert):
    """The longer or equally long word stands in a list that the shorter one merges."""
    at = min(at, len(word) - (not insert))
    other = word[:at] + letter + word[at + (not insert):]

    def lists(text: str, starts) -> set[tuple]:
        closed = f"^{text}$"
        ends = spelling.decompose(closed, frequent)
        first, second = starts(ends, len(closed))
        return ({(closed[p:ends[p]], closed[:p], p, 0) for p in first}
                | {(closed[p:ends[p]], closed[ends[p]:], len(closed) - p, 1) for p in second})

    asked = lists(word, lambda ends, size: [[start] for start in spelling.lists_to_merge(ends, size)])
    held = lists(other, lambda ends, size: (range(size // 2 + 1), range(size // 2, size - 1)))
    assert asked & held


def test_words_of_texts(spark):
    table = spark.createDataFrame([(1, "Été ÀB're naïve×x 中a1b", "x"), (None, "Ab ab", "y"), (2, None, None), (3, "", "")],
                                  "doc_id long, text string, word string")
    runs = spelling.word_runs(table)
    assert sorted(r.word for r in runs.collect()) == sorted(["Été", "Àb", "re", "naïve×x", "a", "b", "ab", "ab"])
    assert spelling.count_words(runs, letters=2, least=2).collect() == [("ab", 2)]
    assert spelling.group_variants(spelling.count_words(runs.where("false"))).collect() == []
