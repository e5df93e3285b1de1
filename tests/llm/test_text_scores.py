"""Language identification and site quality against plain versions, on made-up rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from threadscope.llm import language_id, quality
from threadscope.llm.text_arrays import mix


def _ranked(texts: list[str], size: int) -> list[int]:
    """The most frequent letter sequences of texts, as hashed codes, in order."""
    counts: Counter[int] = Counter()
    for text in texts:
        row, before = [], False
        for c in text:
            letter = c.isalpha()
            if letter or before:
                row.append((ord(c.lower()) if len(c.lower()) == 1 else ord(c)) if letter else 0)
            before = letter
        codes = [c for c in row if c]
        codes += [a << 21 | b | 1 << 42 for a, b in zip(row, row[1:])]
        codes += [((a << 42 | b << 21 | c) & (1 << 64) - 1) ^ 1 << 63 for a, b, c in zip(row, row[1:], row[2:]) if b]
        counts.update((mix(np.array(codes, np.uint64)) >> np.uint64(32)).tolist())
    return sorted(counts, key=lambda code: (-counts[code], code))[:size]


def _plain_language(text: str | None, profiles: dict[str, list[int]]) -> tuple[str, float]:
    own, size = _ranked([text or ""], language_id.PROFILE_SIZE), max(map(len, profiles.values()))
    if not own:
        return language_id.UNKNOWN, 0.0
    distance = {name: sum(abs(profile.index(code) - place) if code in profile else size
                          for place, code in enumerate(own[:size])) / (len(own[:size]) * size)
                for name, profile in profiles.items()}
    best = min(sorted(distance), key=distance.__getitem__)
    return best, 1 - distance[best]


def test_languages_equal_a_plain_comparison_of_ranks(spark):
    dice = random.Random(2)
    letters = {"xx": "abcdeé ", "yy": "cdefgß. ", "zz": "中文a b"}
    rows = [(lang, "".join(dice.choices(letters[lang], k=dice.choice([3, 40, 400])))) for lang in letters for _ in range(30)]
    rows += [("xx", None), (None, "abc"), ("yy", ""), ("zz", "123 !?"), ("xx", " İı ABC"), ("yy", "a" * 5000)]
    table = spark.createDataFrame(rows, "lang string, text string")
    profiles = language_id.learn_profiles(table, "text", "lang")
    assert profiles == {lang: _ranked([t for name, t in rows if name == lang and t is not None], language_id.PROFILE_SIZE)
                        for lang in letters}
    for parts in (1, 7):  # neighbouring rows change nothing
        found = table.repartition(parts).select("text", language_id.identify(F.col("text"), profiles).alias("found")).collect()
        for row in found:
            language, likeness = _plain_language(row.text, profiles)
            assert (row.found.language, row.found.likeness) == (language, pytest.approx(likeness))


def test_sequences_are_ranked_by_their_full_counts():
    counts = np.array([3, 1 << 21, (1 << 21) + 1, 5])
    text, codes = language_id._by_frequency(np.array([1, 2, 3, 1 << 32 | 9], np.uint64), counts)
    assert text.tolist() == [0, 0, 0, 1] and codes.tolist() == [3, 2, 1, 9]


def test_site_shares_equal_plain_shrinkage(spark):
    dice = random.Random(5)
    rows = [(host, section, dice.betavariate(8, 2) if host == "a" else dice.betavariate(2, 5))
            for host, size in (("a", 60), ("b", 30), ("c", 2), (None, 5)) for section in ("x", None) for _ in range(size)]
    found = {(r.host, r.section): (r.host_share, r.section_share)
             for r in quality.site_shares(spark.createDataFrame(rows, "host string, part string, p double"),
                                          "host", "part", "p").collect()}

    def strength(groups: list[tuple[int, float, float]]) -> float:
        """How many rows a prior is worth, from groups of size, share and prior."""
        n, k = sum(g[0] for g in groups), len(groups)
        chance = np.mean([prior * (1 - prior) for _, _, prior in groups])
        alike = (sum(size * (share - prior) ** 2 for size, share, prior in groups) - k * chance) / (chance * (n - k))
        return 1 / alike - 1 if 0 < alike < 1 else 1e9

    def shrunk(size: int, share: float, prior: float, weight: float) -> float:
        return (size * share + weight * prior) / (size + weight)

    whole = np.mean([p for *_, p in rows])
    hosts, sections = defaultdict(list), defaultdict(list)
    for host, section, p in rows:
        hosts[host].append(p)
        sections[host, section].append(p)
    weight = strength([(len(v), np.mean(v), whole) for v in hosts.values()])
    host_share = {h: shrunk(len(v), np.mean(v), whole, weight) for h, v in hosts.items()}
    weight = strength([(len(v), np.mean(v), host_share[h]) for (h, _), v in sections.items()])
    expected = {key: (host_share[key[0]], shrunk(len(v), np.mean(v), host_share[key[0]], weight)) for key, v in sections.items()}
    assert found.keys() == expected.keys()
    for key, shares in expected.items():
        assert found[key] == pytest.approx(shares)


def test_unseen_documents_are_judged_by_text_and_site(spark):
    """Held-out accuracy: half of the labels teach, the other half are compared."""
    dice = random.Random(9)
    rows = []
    for i in range(600):
        good = i % 3 > 0
        words = ["".join(dice.choices("etaoinsrhl", k=dice.randint(2, 8))) for _ in range(dice.randint(20, 90))]
        if not good:
            words = [w.upper() + "$$" if dice.random() < .3 else words[0] for w in words]
        rows.append((i, " ".join(words), f"s{i % 4}", "en", int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality int")
    model = quality.train_classifier(table.drop("quality"), table.where("doc_id % 2 = 0").select("doc_id", "quality"))
    unseen = quality.score_quality(table, model).where("doc_id % 2 = 1").collect()
    right = sum((r.site_quality.score >= quality.KEEP) == (r.quality == 1) for r in unseen)
    assert right / len(unseen) > .97
