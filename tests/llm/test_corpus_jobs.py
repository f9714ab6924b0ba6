"""Corpus operators against plain statements of what they return, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vintage.llm import jobs, mixing, near_duplicates, neighbours, repeated_text, term_search
from vintage.llm.byte_pair import SPLIT_PATTERN, BytePairEncoder, encode_column, read_ranks
from vintage.llm.licences import scan_licences
from vintage.llm.mixing import fair_places, mix_sources
from vintage.llm.near_duplicates import near_duplicate_groups
from vintage.llm.neighbours import nearest_neighbours
from vintage.llm.preferences import format_preferences
from vintage.llm.quality import CompressionClassifier, labelled_sample
from vintage.llm.suffixes import suffix_array
from vintage.llm.term_search import top_matches
from vintage.llm.toxicity import fit_toxicity, score_toxicity

DOCS = "doc_id long, text string, source string, row string"


def words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choices("aeioubcdlnrst", k=rng.randint(2, 8))) for _ in range(count))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Copies, near copies, a shared passage, periodic text, short texts, and nulls."""
    rng = random.Random(3)
    passage, page = words(rng, 90), words(rng, 300)
    near = page.split(" ")
    near[7] = "changed"
    return [
        page, page, " ".join(near), f"{words(rng, 60)} {passage} {words(rng, 60)}", f"{passage} {words(rng, 40)}",
        "é" * 500, "ab " * 400, "one two", "One  TWO", "", None, None, " \n ", words(rng, 200),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def tokens():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))


def test_suffix_array_sorts_all_suffixes():
    rng = random.Random(1)
    for _ in range(300):
        raw = bytes(rng.choices(b"ab\0\xff", k=rng.randint(1, 50)))
        got = suffix_array(np.frombuffer(raw, np.uint8), len(raw) + 1)
        assert got.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])


@pytest.mark.parametrize("together", [1024, 1])
def test_repeated_text_as_brute_force(docs, texts, monkeypatch, together):
    monkeypatch.setattr(repeated_text, "BLOCKS_TOGETHER", together)
    size, seen = 400, {}
    raw = [(t or "").encode() for t in texts]
    for body in raw:
        for i in range(len(body) - size + 1):
            seen[body[i : i + size]] = seen.get(body[i : i + size], 0) + 1
    want = {}
    for i, body in enumerate(raw):
        gone = set()
        for j in range(len(body) - size + 1):
            if seen[body[j : j + size]] > 1:
                gone.update(range(j, j + size))
        want[i] = bytes(b for j, b in enumerate(body) if j not in gone)
    cut = repeated_text.remove_repeated_text(docs, size, whole_characters=False)
    assert {r.doc_id: bytes(r.kept) for r in cut.select("row.doc_id", "kept").collect()} == want


def near_duplicates_by_brute_force(texts: list[str | None]) -> dict[int, tuple[int, int, bool]]:
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(found[i : i + 4]) for i in range(max(1, len(found) - 3))} if found else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


@pytest.mark.parametrize("block", [1024, 1])
def test_near_duplicate_groups_as_brute_force(docs, texts, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    got = near_duplicate_groups(docs, words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == near_duplicates_by_brute_force(texts)


@pytest.mark.parametrize("block", [1024, 4])
def test_near_duplicates_linked_only_through_others(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(8)
    page = words(rng, 240).split(" ")
    texts = []
    for step in range(30):  # each text differs a little from the one before, and soon a lot from the first
        for k in range(2):
            page[(step * 16 + k * 8) % 240] = f"edit{step}x{k}"
        texts.append(" ".join(page))
    rng.shuffle(texts)
    got = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=4)
    want = near_duplicates_by_brute_force(texts)
    assert len({component for _, component, _ in want.values()}) == 1
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got.collect()} == want


def test_token_ids_as_tiktoken_and_back(docs, texts, tokens):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = {t: i for i, t in enumerate(tokens)}
    known = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = BytePairEncoder(tokens)
    for row in encode_column(docs, tokens).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == known.encode_ordinary(text)
        assert encoder.decode(np.array(row.ids, np.int64)) == text.encode()


def test_mixture_keeps_all_rows_and_every_share(docs):
    for weights in ({"a": 5, "b": 3, "c": 0.01}, {f"s{i}": 1 for i in range(20)}):
        total, length = sum(weights.values()), 40_000
        share = {s: w / total for s, w in weights.items()}
        places = fair_places({s: np.arange(int(length * share[s]) + 2) / share[s] for s in weights})
        for source, own in places.items():
            own = own[own < length]
            block = np.arange(len(own))
            assert (np.floor(block / share[source] + 1e-6) <= own).all()
            assert (own < np.ceil((block + 1) / share[source] - 1e-6)).all()
    mixed = mix_sources(docs, {"s1": 2.0, "s2": 1.0}, block_chars=500).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(docs.count()))


def test_five_hundred_sources_each_keep_within_a_block(spark):
    rows = [(f"s{s}", i) for s in range(500) for i in range(30 + s % 7)]
    docs = spark.createDataFrame(rows, "source string, i long")
    weights = {f"s{s}": 1.0 + s % 3 for s in range(500)}
    mixed = mix_sources(docs, weights, size=F.lit(99), block_chars=1000).orderBy("mix_block", "mix_order").collect()
    seen = Counter()
    for place, row in enumerate(mixed[:7000], 1):  # no source is through yet
        seen[row.source] += 1
        if place % 1000 == 0:
            total = sum(weights.values())
            assert all(abs(seen[s] - place * w / total) <= 20 for s, w in weights.items())  # a block is ten rows


def test_blocks_grow_instead_of_the_timetable(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_BLOCKS", 50)
    docs = spark.range(4000).select("id", F.when(F.col("id") % 3 > 0, F.lit("a")).alias("source"))
    mixed = mix_sources(docs, size=F.lit(99), block_chars=100).select("id", "mix_block").collect()
    assert sorted(r.id for r in mixed) == list(range(4000)) and max(r.mix_block for r in mixed) <= 52


def test_small_sources_follow_their_own_weights(spark):
    sizes = {"a": 4000, "b": 3000, **{f"t{i}": 1000 for i in range(20)}, **{f"u{i}": 10 for i in range(300)}}
    rows = [(s, i) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "source string, i long")
    mixed = mix_sources(docs, size=F.lit(99), block_chars=2000).orderBy("mix_block", "mix_order").collect()
    assert len(mixed) == len(rows)
    # Until the small sources run dry, each advances at the square root of its size.
    speed = {s: n**0.5 for s, n in sizes.items()}
    for end in (3000, 6000, 12000):
        time = next(t for t in np.arange(0, 99, 0.01) if sum(min(n, t * speed[s]) for s, n in sizes.items()) >= end)
        seen = Counter(r.source for r in mixed[:end])
        for source, n in sizes.items():
            assert abs(seen[source] - min(n, time * speed[source])) <= 25
        tail = sum(seen[f"u{i}"] for i in range(300))
        assert abs(tail - 300 * min(10, time * speed["u0"])) <= 120


def test_token_table_keeps_the_order_of_the_mixture(spark, tokens, scratch):
    rng = random.Random(4)
    rows = [(i, words(rng, rng.randint(1, 4000)), f"s{i % 3}", "extra") for i in range(90)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = corpus_pipeline.mix(spark, docs, "")
    want = [r.doc_id for r in mixed.collect()]
    # One file for each partition.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mixed.write.parquet(f"{scratch}/mixed")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = spark.read.parquet(f"{scratch}/mixed")
    assert len(stored.inputFiles()) > 1
    ids = corpus_pipeline.encode(spark, stored, "")
    assert [r.doc_id for r in ids.orderBy("place").collect()] == want


def test_searches_as_brute_force(spark):
    rng = np.random.default_rng(5)
    points = rng.integers(-90, 90, (300, 16))
    points[7] = points[3]
    rows = [(i, v.tolist()) for i, v in enumerate(points)]
    exact = spark.createDataFrame(rows, "id long, vector array<long>")
    got = {(r.query_id, r["rank"]): (r.id, r.score) for r in top_matches(exact.where("id < 20"), exact, 5).collect()}
    want = {}
    for q in range(20):
        scores = points @ points[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want |= {(q, k + 1): (int(i), int(scores[i])) for k, i in enumerate(order)}
    assert got == want
    near = exact.withColumn("vector", F.col("vector").cast("array<float>"))
    found = {(r.query_id, r["rank"]): (r.id, int(r.score)) for r in nearest_neighbours(near.where("id < 20"), near, 5).collect()}
    assert found == want


def test_search_of_large_whole_numbers_is_exact(spark):
    rng = np.random.default_rng(6)
    points = rng.integers(-(2**29), 2**29, (60, 8))
    points[1:4] = points[0] + np.eye(8, dtype=np.int64)[:3]
    rows = [(i, v.tolist()) for i, v in enumerate(points)]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    got = {(r.query_id, r["rank"]): (r.id, r.score) for r in top_matches(table.where("id < 9"), table, 4).collect()}
    for q in range(9):
        scores = {i: sum(a * b for a, b in zip(rows[q][1], v)) for i, v in rows if i != q}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:4]
        assert [got[q, k + 1] for k in range(4)] == [(i, scores[i]) for i in best]


def test_searches_in_several_shards(spark, monkeypatch):
    """Each shard holds more vectors than a search starts from, so links must lead to the rest."""
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 2500)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 512)
    monkeypatch.setattr(term_search, "SHARD_ROWS", 500)
    points = np.random.default_rng(9).normal(size=(6000, 24)).astype("f4")
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "id long, vector array<float>").cache()
    asked = table.where("id % 20 = 0")
    scores = points[::20].astype("f8") @ points.T.astype("f8")
    scores[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    nearest = {20 * q: set(np.argpartition(-row, 20)[:20].tolist()) for q, row in enumerate(scores)}
    found = nearest_neighbours(asked, table, 20).collect()
    assert len(found) == 300 * 20
    assert sum(r.id in nearest[r.query_id] for r in found) >= 0.9 * len(found)

    def whole(df):
        return df.select("id", F.transform("vector", lambda x: F.floor(x * 64)).alias("vector"))

    steps = np.floor(points * 64).astype(np.int64)
    got = {(r.query_id, r["rank"]): (r.id, r.score) for r in top_matches(whole(asked), whole(table), 5).collect()}
    for q in range(0, 6000, 20):
        exact = steps @ steps[q]
        order = [i for i in np.lexsort((np.arange(6000), -exact))[:6].tolist() if i != q][:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, exact[i]) for i in order]


def test_searches_without_rows_or_of_other_lengths(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [3, 1]), (3, [1, 1, 1])], "id long, vector array<long>")
    near = table.withColumn("vector", F.col("vector").cast("array<float>"))
    assert top_matches(table.where("id < 0"), table, 5).count() == 0
    assert top_matches(table, table.where("id < 0"), 5).count() == 0
    assert nearest_neighbours(near, near.where("id < 0"), 5).count() == 0
    assert {(r.query_id, r.id) for r in top_matches(table, table, 5).collect()} == {(1, 2), (2, 1)}
    assert {(r.query_id, r.id) for r in nearest_neighbours(near, near, 5).collect()} == {(1, 2), (2, 1)}


def test_licence_sentences_in_order(spark):
    notice = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    hope = "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
    rows = [(0, f"Some text.\nReleased under the MIT License.\n{hope}"), (1, None), (2, "licensed to drive."), (3, f"{notice}\n\n{hope}"), (4, f"{hope}\n\n{notice}")]
    got = {r.doc_id: r.licences for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {0: ["MIT"], 1: [], 2: [], 3: ["GPL-3.0"], 4: []}


def test_licence_notice_beside_lines_without_a_mark(spark):
    # Invented texts around real notices.
    notice = "Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file except in compliance\n# with the License."
    rows = [
        (0, "All of *the.***\nLicensed under CC BY-NC 4.0."),
        (1, "A heading\nReleased under the MIT License\nimport os"),
        (2, f"#!/bin/sh\n# {notice}\n# You may obtain a copy of the License at\n#\n#   somewhere"),
        (3, "Not everything here is licensed under the MIT License."),
        (4, "Licensed under CC BY 4.0\nLicensed under the\nMIT License\nReleased under the MIT License"),
    ]
    got = {r.doc_id: r.sentences for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {
        0: ["licensed-cc-by-nc-4"], 1: ["released-mit"], 2: ["apache-2-notice", "apache-2-copy"], 3: [],
        4: ["licensed-cc-by-4", "licensed-mit", "released-mit"],
    }


def test_preference_pairs_share_one_prompt(spark):
    # An invented exchange; only the last reply differs.
    turns = [(0, "user", "Hi"), (1, "assistant", "Hello"), (2, "user", "Why?")]
    rows = [(1, side, *t) for side in ("chosen", "rejected") for t in turns]
    rows += [(1, "chosen", 3, "assistant", "Because."), (1, "rejected", 3, "assistant", None)]
    table = spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")
    got = {r.section: r for r in format_preferences(table).collect()}
    assert set(got) == {"prompt", "chosen", "rejected"}
    assert got["prompt"].text.count("<|end|>") == 3 and got["prompt"].trained == []
    start, length = got["chosen"].trained[0]
    assert got["chosen"].text[start : start + length] == "Because.<|end|>\n"
    long = spark.range(1500).select(F.lit(1).alias("pair_id"), F.explode(F.array(F.lit("chosen"), F.lit("rejected"))).alias("side"),
                                    F.col("id").alias("turn"), F.lit("user").alias("role"), F.col("id").cast("string").alias("text"))
    assert [r.text.count("<|end|>") for r in format_preferences(long).collect()] == [1500]
    assert format_preferences(long, part_turns=512).count() == 3


def test_scores_on_unseen_texts(spark):
    # Invented sentences with one telling word.
    rng = random.Random(2)
    plain = [words(rng, 30) for _ in range(300)]
    toxic = [f"{words(rng, 15)} zzrubbish {words(rng, 15)}" for _ in range(100)]
    named = [f"{t} women" for t in toxic[:50]]
    weights = fit_toxicity(plain[:200] + toxic[:80] + named, [0] * 200 + [1] * 130)
    rows = [(i, t) for i, t in enumerate([*plain[200:], "women and men", None, *toxic[80:]])]
    scored = score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), weights).collect()
    assert all((r.score >= 0.5) == (r.doc_id >= 102) for r in scored)

    good, bad = plain[:200], ["$$ %% " * rng.randint(5, 60) + words(rng, 4) for _ in range(200)]
    model = CompressionClassifier.fit([t.encode() for p in zip(good, good[1:], bad, bad[1:]) for t in p], [1, 1, 0, 0] * 199)
    assert model.score(plain[250].encode()) > 0.5 > model.score(b"$$ %% " * 40)
    assert model.score(None) == model.prior


def test_training_reads_texts_to_their_end(spark):
    # Invented texts that differ only after 40,000 characters.
    rng = random.Random(5)
    rows = [(i, f"{words(rng, 7000)} {'zzrubbish ' * 200 if i % 4 > 1 else ''}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 4 // 2) for i in range(60)], "doc_id long, mark int")
    texts, marks = labelled_sample(docs, labels, "mark", 1000)
    assert min(map(len, texts)) > 35_000
    weights = fit_toxicity([t.decode() for t in texts], marks)
    asked = spark.createDataFrame([(1, "zzrubbish"), (2, words(rng, 50))], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_toxicity(asked, weights).collect()}
    assert scores[1] > 0.5 > scores[2]
    quality = CompressionClassifier.fit(texts, marks)
    assert quality.difference(b"zzrubbish " * 50) > quality.difference(words(rng, 80).encode())


def test_empty_tables_give_empty_results(spark, tokens):
    none = spark.createDataFrame([], DOCS)
    assert near_duplicate_groups(none).count() == 0
    assert repeated_text.remove_repeated_text(none).count() == 0
    assert mix_sources(none).count() == 0
    assert encode_column(none, tokens).count() == 0
    assert scan_licences(none).count() == 0


def test_repeated_text_removal_returns_the_text_that_is_left(spark, tmp_path):
    """Texts made up for the test: two share a long passage, which goes from both."""
    shared = "".join(f"shared {i} " for i in range(80))
    rows = [(1, f"first {shared}"), (2, f"second {shared}"), (3, "alone é"), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    left = {r.doc_id: r for r in jobs.repeated_text_removal(spark, str(tmp_path)).collect()}
    assert {i: r.text for i, r in left.items()} == {1: "first", 2: "second", 3: "alone é", 4: ""}
    assert all(hashlib.sha256(r.text.encode()).hexdigest() == r.kept_sha256 for r in left.values())
