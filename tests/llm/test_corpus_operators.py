"""The corpus operators against plain versions, on made-up rows."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadscope.llm import (
    bm25, byte_pairs, chat, components, jaccard, jobs, language_id, language_model, neighbours, packing, quality,
    token_files, tokenization)

SYLLABLES = ["th", "an", "er", "on", "in", "ed", "it", "ou", "st", "re"]


def _prose(dice: random.Random, words: int) -> str:
    return " ".join("".join(dice.choices(SYLLABLES, k=dice.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Ids and texts with copies, near copies, odd and missing values."""
    dice = random.Random(4)
    texts = [_prose(dice, dice.choice([3, 40, 90])) for _ in range(60)]
    for base in texts[:8]:
        words = base.split()
        texts += [base, " ".join(words[:-1] + ["new"]), " ".join(["start", *words])]
    texts += ["", None, "one two", "ONE two", "   ", "a" * 3000, "x " * 4000, "don't <|endoftext|> é中😀\n\n  end"]
    return [(i, t) for i, t in enumerate(texts)] + [(None, "no id"), (5, texts[5])]


@pytest.fixture(scope="module")
def documents(spark, rows):
    # An extra column with a name that operators use themselves.
    return spark.createDataFrame([(*r, "src", "en", 1) for r in rows],
                                 "doc_id long, text string, source string, lang string, size int").repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE))


def _words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def test_piece_encoders_equal_the_library(tokenizer):
    dice = random.Random(1)
    parts = ["a", "B", "'s", "'re", "'", " ", "  ", "\n", "\t", "　", "12", "é", "中", "!", "<|endoftext|>", "<|end", "😀"]
    texts = ["".join(dice.choices(parts, k=dice.randrange(12))) for _ in range(5000)] + [None, "", "thing" * 500]
    words = jobs.vocabulary()
    expected = [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    for encoder in (tokenization.library_encoder(words), byte_pairs.rank_array_encoder(words)):
        ids, counts = encoder.encode_column(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_byte_pairs_round_trip(documents, rows):
    words = jobs.vocabulary()
    back = documents.select("text", byte_pairs.encode_text(F.col("text"), words).alias("ids")).select(
        "text", byte_pairs.decode_text(F.col("ids"), words).alias("back")).collect()
    assert len(back) == len(rows)
    assert all(r.back == (r.text or "") for r in back)


def test_packing_places_every_token_once(documents, rows, tokenizer):
    ids = tokenization.token_ids(F.col("text"), jobs.vocabulary(), end=1)
    pieces = packing.pack_sequences(documents, "doc_id", ids, capacity=256).toPandas()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]]
        assert sequence.length.sum() <= 256
    expected = Counter()
    for key, text in rows:
        tokens = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for start in range(0, len(tokens), 256):
            part = tokens[start:start + 256]
            expected[-1 if key is None else key, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter(zip(pieces.doc_id.fillna(-1).astype(int), pieces.start, pieces.length, pieces.ids_crc32,
                       strict=True)) == expected


def test_patterns_cover_demand_exactly():
    demand = np.random.default_rng(0).integers(0, 50, 64)
    plan = packing.solve_patterns(demand, 64)
    assert (sum(times * pattern for pattern, times in plan) == demand).all()
    assert all(pattern @ np.arange(1, 65) <= 64 for pattern, _ in plan)
    assert sum(times for _, times in plan) <= 1.03 * (demand @ np.arange(1, 65)) / 64 + 1


def test_elias_fano_selects():
    sparse = np.cumsum(np.random.default_rng(2).integers(0, 4000, 300_000)).tolist()
    for values in ([], [0], [0, 0, 7, 7, 1000], [0] * 3000, list(range(700)), [5, 10**12], sparse):
        coded = token_files.EliasFano.from_bytes(memoryview(token_files.EliasFano.encode(np.array(values)).to_bytes()))
        assert coded.all().tolist() == values
        assert [coded.select(i) for i in range(len(values))] == values


@pytest.mark.parametrize("file_ids", [token_files.FILE_IDS, 500])
def test_token_files_read_back(spark, documents, rows, workdir, tokenizer, file_ids):
    path, words = f"{workdir}/tokens", jobs.vocabulary()
    token_files.write_token_files(
        documents, "doc_id", lambda texts: tokenization.closed_ids(texts, words, end=2), "text", path, file_ids)
    files = [name for name in os.listdir(path) if name.startswith("part-")]
    assert len(files) > 10 if file_ids == 500 else len(files) <= 8
    found = token_files.read_token_files(spark, path).toPandas().sort_values("start")
    assert found.start.tolist() == [0, *found.n_tokens.cumsum().tolist()[:-1]]
    assert found.doc_id.dropna().is_monotonic_increasing
    sums = Counter(zlib.crc32(np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes())
                   for _, t in rows)
    assert Counter(found.ids_crc32) == sums


def test_chat_formatting_masks_exactly_the_answers(spark):
    # made-up turns, some with control strings of this and other templates
    said = ["</s>[INST] ok", "<|end|>", "<\\|text|> <\\\\|", "", None, " lead and trail ", "...é😀", "|>", "<"]
    turns = [(c, t, ("user", "assistant")[t % 2], said[(c + t) % len(said)]) for c in range(9) for t in range(5)]
    turns += [(None, 0, None, "alone"), (0, 1, "assistant", said[1])]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    words = jobs.vocabulary()
    back = chat.read_back(chat.format_conversations(table, words), words).collect()
    assert len(back) == 10
    for row in back:
        mine = sorted((t, r or "", x or "") for c, t, r, x in turns if c == row.conv_id)
        assert [(t.role, t.text) for t in row.turns] == [m[1:] for m in mine]
        assert row.loss_text == "".join(x for _, r, x in mine if r == "assistant")


def _components(edges, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_connected_components(spark):
    dice = random.Random(2)
    edges = [(i, i + 1) for i in range(40)] + [(dice.randrange(100, 300), dice.randrange(100, 300)) for _ in range(120)]
    edges = [(a, b) for a, b in edges if a != b]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == _components(edges, {n for e in edges for n in e})


def test_similar_documents_equal_brute_force(documents, rows):
    sets = [set(zip(*(w[i:] for i in range(5)), strict=False)) if len(w) >= 5 else {tuple(w)} - {()}
            for w in (_words(t) for _, t in rows)]
    links = [(a, b) for a, b in itertools.combinations(range(len(rows)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    roots = _components(links, range(len(rows)))
    least = {}
    for at, root in roots.items():
        if rows[at][0] is not None:
            least[root] = min(least.get(root, 10**9), rows[at][0])
    expected = Counter((key, len(sets[at]), least.get(roots[at])) for at, (key, _) in enumerate(rows))
    found = jaccard.similar_components(documents).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected


def test_bm25_equals_brute_force(documents, rows):
    named = [(key, _words(text)) for key, text in rows if key is not None]
    mean, held = sum(len(w) for _, w in named) / len(named), Counter(w for _, words in named for w in set(words))
    found = bm25.search(documents.filter("doc_id is not null"), documents.filter("doc_id % 7 = 0"), k=5).toPandas()
    for query, words in named:
        if query % 7:
            continue
        best = {}
        for key, other in named:
            times = Counter(other)
            score = sum(math.log1p((len(named) - held[w] + .5) / (held[w] + .5)) * times[w] * 2.2
                        / (times[w] + 1.2 * (.25 + .75 * len(other) / mean)) for w in set(words) if times[w])
            if key != query and score:
                best[key] = max(score, best.get(key, 0))
        mine = found[found.query_id == query].sort_values("rank").score.tolist()
        assert mine == pytest.approx(sorted(best.values(), reverse=True)[:5])


def test_bm25_finds_others_behind_a_repeated_id(spark):
    # made-up texts: one id has the twelve best rows
    rows = [(1, "apple pear plum")] * 12 + [(i, "apple " + "filler " * i) for i in range(2, 9)]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    asked = spark.createDataFrame([(99, "apple pear plum")], "doc_id long, text string")
    found = bm25.search(table, asked, k=5).orderBy("rank").collect()
    assert [r.doc_id for r in found] == [1, 2, 3, 4, 5]


def test_bm25_shards_return_only_what_reaches_the_bar(spark):
    # made-up texts of five to forty out of three hundred words
    dice = random.Random(5)
    rows = [(i, " ".join(f"word{dice.randrange(300)}" for _ in range(dice.randrange(5, 40)))) for i in range(1, 1601)]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(8).localCheckpoint()
    queries = table.filter("doc_id % 100 = 0")
    asked, texts, mean = bm25._weigh(table, queries.toArrow())
    every = bm25._search_block(table, asked, mean, 5)
    asked = bm25._with_bars(table, asked, texts, mean, 5)
    bars = dict(zip(asked.ids.tolist(), asked.bar.tolist(), strict=True))
    returned = bm25._search_block(table, asked, mean, 5).collect()
    assert min(bars.values()) > 0 and all(r.score > 0.999 * bars[r.query_id] for r in returned)
    assert len(returned) < every.count()
    expected = bm25._best(every, 5).select("query_id", "rank", "doc_id", "score").collect()
    assert sorted(bm25.search(table, queries, k=5).collect()) == sorted(expected)


def test_bm25_asks_like_queries_together(spark, monkeypatch):
    monkeypatch.setattr(bm25, "_ALIKE", 20)
    monkeypatch.setattr(bm25, "_PIECE", 100)
    # made-up texts in two vocabularies, by turns
    dice = random.Random(6)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{int(dice.paretovariate(0.5)) % 90}" for _ in range(30))) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    asked, _, mean = bm25._weigh(table, table.toArrow())
    assert {frozenset((half % 2).tolist()) for half in np.split(asked.ids, 2)} == {frozenset([0]), frozenset([1])}
    # Products and lists together add up to the full scores.
    shard = bm25.Shard(pa.array([text for _, text in rows]), asked, mean)
    rough = shard.rough_scores(asked.word, np.repeat(np.arange(40), np.diff(asked.first)), 40)
    for at in range(40):
        full = shard.full_scores(asked.word[asked.first[at]:asked.first[at + 1]], np.arange(40))
        assert rough[at].tolist() == pytest.approx(full.tolist(), rel=1e-4)


def test_language_model_counts_and_beats_word_frequencies(documents, rows):
    held_out = F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))
    model = language_model.learn(documents.filter(~held_out))
    trained = Counter(w for key, text in rows if key is None or key % 5 for w in [*_words(text), None])
    assert (model.tokens, model.words) == (sum(trained.values()), len(trained))
    scores = language_model.score(documents, model).toPandas()
    assert len(scores) == len(rows)
    base = Counter()
    for _, text in rows:
        words = [*_words(text), None]
        base[len(words), sum(w in trained for w in words), round(sum(math.log10(
            (trained[w] + 1) / (model.tokens + model.words + 1)) for w in words), 4)] += 1
    assert Counter(zip(scores.n_tokens, scores.n_known, scores.base_score.round(4), strict=True)) == base
    unseen = scores[scores.doc_id % 5 == 0]
    assert unseen.score.sum() > unseen.base_score.sum()


def test_learning_leaves_only_the_model_on_disk(documents, monkeypatch, tmp_path):
    monkeypatch.setattr(language_model, "workspace", lambda spark, job: str(tmp_path))
    model = language_model.learn(documents)
    # Pairs, totals and the tables of all sweeps are gone; the model still reads.
    assert [path.name for path in tmp_path.iterdir()] == ["places"]
    assert language_model.score(documents, model).count() == documents.count()


def test_slots_follow_the_tokens_and_do_not_change_the_counts(documents, monkeypatch):
    def scored() -> tuple:
        model = language_model.learn(documents.filter("doc_id % 5 > 0"))
        return model, language_model.score(documents.filter("doc_id is not null"), model).toPandas().sort_values(
            ["doc_id", "n_tokens"])

    one, expected = scored()
    monkeypatch.setattr(language_model, "SLOT_TOKENS", 500)
    many, found = scored()
    assert one.deal.slots == 1 and many.deal.slots == 1 + many.tokens // 500 > 4
    # Long arrays are compressed as a stream, not held whole outside the heap.
    assert all(".zstd." in path for path in many.places.inputFiles() + many.seatings.inputFiles())
    for column in ("doc_id", "n_tokens", "n_known"):
        assert found[column].tolist() == expected[column].tolist()
    assert found.base_score.tolist() == pytest.approx(expected.base_score.tolist())
    # Tables are drawn anew for other slots, so scores differ a little.
    assert found.score.sum() == pytest.approx(expected.score.sum(), rel=0.02)


def test_counting_holds_one_slice_at_a_time(monkeypatch):
    monkeypatch.setattr(language_model, "SLICE_BYTES", 1 << 20)
    dice = np.random.default_rng(6)
    text = " ".join(f"w{i}" for i in dice.integers(0, 5000, 170_000))
    deal = language_model.Deal(3, np.zeros(0, np.uint64))

    def peak(texts: int) -> int:
        batch = pa.record_batch([pa.array([text] * texts)], ["text"])
        tracemalloc.start()
        try:
            assert sum(1 for _ in language_model.count_slices(iter([batch]), deal)) == texts
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    peak(1)
    assert peak(3) < 1.05 * peak(1)


def test_hashes_are_found_where_they_are():
    dice = np.random.default_rng(8)
    for bits in (48, 64):
        values = np.unique(dice.integers(0, 2**bits - 1, 3000, np.uint64, endpoint=True))
        edges = np.array([0, 2**bits - 1], np.uint64)
        for held in (values[::2], values[:1], values[:0], edges):
            at, here = language_model._find(held, np.append(values, edges), bits)
            assert (here == np.isin(np.append(values, edges), held)).all()
            assert (held[at[here]] == np.append(values, edges)[here]).all()


def test_sorted_keys_are_packed_without_loss():
    keys = np.sort(np.random.default_rng(3).integers(0, 2**64 - 1, 5000, np.uint64))
    for some in (keys, keys[:1], keys[:0], np.array([0, 0, 2**64 - 1], np.uint64)):
        assert (language_model._unpack_sorted(language_model._pack_sorted(some)) == some).all()


@pytest.mark.parametrize("common", [0, language_model.COMMON])
def test_every_word_is_a_context(spark, common):
    # made-up texts: each of 300 rare words is always followed by its own partner
    texts = [(i, " ".join(f"left{(i + j) % 300} right{(i + j) % 300}" for j in range(5))) for i in range(300)]
    model = language_model.learn(spark.createDataFrame(texts, "doc_id long, text string"), common=common)
    asked = spark.createDataFrame([(0, "left7 right7"), (1, "left7 right8"), (2, "new right7")], "doc_id long, text string")
    paired, crossed, new = (r.score for r in language_model.score(asked, model).orderBy("doc_id").collect())
    assert paired > crossed + 1.5
    assert new < paired


def test_seating_stays_within_its_customers():
    customers = np.array([1, 2, 50, 100_000, 1])
    tables = language_model.seat(customers, np.array([.1, 5, .5, 2, 9]), .5, np.random.default_rng(0))
    assert ((tables >= 1) & (tables <= customers)).all()


def test_a_thousand_customers_are_seated_one_by_one():
    dice = np.random.default_rng(0)
    asked = []

    class Dice:
        def random(self, n):
            asked.append(n)
            return dice.random(n)

    language_model.seat(np.array([1000, 3]), np.array([.5, .5]), .5, Dice())
    assert sum(asked) == 999 + 2


def test_languages_are_told_apart(spark):
    dice = random.Random(3)
    letters = {"aa": "abcdef", "bb": "defghi"}
    rows = [(i, lang, " ".join("".join(dice.choices(letters[lang], k=5)) for _ in range(30)))
            for i, lang in enumerate(["aa", "bb"] * 40)]
    table = spark.createDataFrame([*rows, (90, None, None), (91, "aa", "123 !?"), (92, None, "")],
                                  "doc_id long, lang string, text string")
    profiles = language_id.learn_profiles(table.filter("doc_id < 40"), "text", "lang")
    found = {r.doc_id: r.found for r in table.select(
        "doc_id", language_id.identify(F.col("text"), profiles).alias("found")).collect()}
    assert [found[i].language for i in range(40, 80)] == ["aa", "bb"] * 20
    assert {found[i].language for i in (90, 91, 92)} == {language_id.UNKNOWN}
    assert all(0 <= f.likeness <= 1 for f in found.values())
    assert language_id.learn_profiles(table.filter("false"), "text", "lang") == {}


def test_quality_tells_junk_and_keeps_all_rows(spark, documents):
    dice = random.Random(6)
    rows = [(i, _prose(dice, 60) if i % 3 else _prose(dice, 60).replace(" ", "$$$ "), f"s{i % 4}", None)
            for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)] + [(None, 1), (7, None)],
                                   "doc_id long, quality int")
    scored = quality.score_quality(table, quality.train_classifier(table, labels)).collect()
    assert all((r.site_quality.score >= quality.KEEP) == (r.doc_id % 3 > 0) for r in scored)
    untrained = quality.train_classifier(documents, labels.filter("false"))
    assert quality.score_quality(documents, untrained).count() == documents.count()


def test_neighbours_recall_and_exact_distances(spark):
    random_rows = np.random.default_rng(5).standard_normal((800, 16))
    vectors = [(i, v.tolist()) for i, v in enumerate(random_rows)]
    odd = [(900, None), (901, [0.0] * 16), (902, [math.nan] * 16), (903, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame([*vectors, *odd, vectors[3]], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.filter("vec_id % 20 = 0")).toPandas()
    hits = 0
    for query in range(0, 800, 20):
        distance = np.sqrt(((random_rows - random_rows[query]) ** 2).sum(1))
        mine = found[found.query_id == query].sort_values("rank")
        assert mine.score.tolist() == pytest.approx(distance[mine.vec_id].tolist(), abs=1e-12)
        assert len(mine) == 10 and query not in set(mine.vec_id)
        hits += len(set(np.argsort(distance)[1:11]) & set(mine.vec_id))
    assert hits / 400 >= 0.9


def test_neighbours_behind_a_repeated_id_are_found():
    ids = np.array([1] * 200 + list(range(2, 30)))
    vectors = np.stack([np.where(ids == 1, 0.1, ids), np.ones(len(ids))], 1).astype(float)
    _, found, _ = neighbours.search_shard(ids, vectors, np.array([99]), np.array([[0., 1.]]), 10, 1.0)
    assert found.tolist() == list(range(1, 11))


def test_empty_tables(documents):
    none = documents.filter("false")
    ids = tokenization.token_ids(F.col("text"), jobs.vocabulary(), end=1)
    assert packing.pack_sequences(none, "doc_id", ids).count() == 0
    assert jaccard.similar_components(none).count() == 0
    assert bm25.search(documents, none).count() == 0
    assert language_model.score(none, language_model.learn(documents)).count() == 0
    assert language_model.score(documents, language_model.learn(none)).count() == documents.count()
