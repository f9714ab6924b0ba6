"""Whitening, secret scans and collocations against plain statements of what they return."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from vintage.llm import phrases
from vintage.llm.counting_filter import FilterLayout
from vintage.llm.phrases import collocations
from vintage.llm.secret_scan import BASE58, BASE62, RULES, SecretScanner, scan_secrets
from vintage.llm.whitening import fit_whitening, leading_axes, whiten


# -- whitening ---------------------------------------------------------------------
@pytest.mark.parametrize("spread", [0.0, 1e-3, 1.0])
def test_leading_axes_as_full_decomposition(spread):
    rng = np.random.default_rng(4)
    data = rng.standard_normal((900, 70)) * np.logspace(0, -3 * spread, 70)
    covariance = np.cov(data.T, bias=True)
    values, axes = leading_axes(lambda block: covariance @ block, 70, 5)
    want, vectors = np.linalg.eigh(covariance)
    assert np.allclose(values, want[::-1][:5], rtol=1e-12)
    assert np.allclose(np.abs((vectors[:, ::-1][:, :5] * axes).sum(0)), 1, atol=1e-9)


def test_whitening_counts_each_distinct_vector_once(spark):
    rng = np.random.default_rng(5)
    rows = (rng.standard_normal((80, 6)) * [9, 7, 5, 3, 2, 1]).round().astype(int) + 1_000_000
    copies = rows.tolist() + [rows[0].tolist()] * 200
    table = spark.createDataFrame(list(enumerate(copies)), "id long, vector array<long>").repartition(7)
    got = {r.id: r for r in whiten(table, fit_whitening(table, 4)).collect()}
    distinct = np.unique(rows, axis=0)
    count, sums = len(distinct), distinct.sum(0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    want = (rows - distinct.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(got) == 280 and {r["count"] for r in got.values()} == {count}
    assert np.allclose(np.abs([got[i].whitened for i in range(80)]), np.abs(want), atol=1e-8)
    assert [got[i].deviation for i in range(80)] == ((count * rows - sums) ** 2).sum(1).tolist()
    assert np.allclose(got[0].explained, values[::-1][:4] / values.sum())
    assert got[0].identity_error < 1e-10 and got[279].whitened == got[0].whitened


def test_whitening_of_odd_tables(spark):
    kind = "id long, vector array<long>"
    empty = spark.createDataFrame([], kind)
    assert whiten(empty, fit_whitening(empty)).count() == 0
    same = spark.createDataFrame([(1, [5, 5]), (2, [5, 5]), (3, [1, 2, 3]), (4, [2, 4, 6]), (5, [2**45, 0, -(2**45)])], kind)
    got = {r.id: r for r in whiten(same, fit_whitening(same)).collect()}
    assert got[1].whitened == [] and got[1].deviation == 0
    assert len(got[3].whitened) == 2 - (got[3].explained[0] > 1 - 1e-9)
    assert got[5].deviation is None  # too large for 64 bits


# -- secrets -----------------------------------------------------------------------
def test_general_secrets_as_plain_patterns():
    patterns = [
        (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
        (re.compile("AKIA[A-Z0-9]+"), 0, 16),
        (re.compile("[0-9a-f]+"), 0, 32),
    ]
    scanner, rng = SecretScanner(RULES[:3]), random.Random(2)
    # Made-up pieces of credentials.
    bits = ["token", "TOKEN", "api_key", "apiKey", "passwd", "password", "secret", " ", "=", ":", '"', "'", "0123456789abcdef" * 2]
    bits += ["AKIA", "AKIA0123456789AB", "A" * 16, "é", "ſ", "K", "x", ".", "a", "f" * 13, "e", "\n"]
    for _ in range(4000):
        text = "".join(rng.choices(bits, k=rng.randint(0, 14)))
        found = [(m.start(), n, m.end()) for n, (p, g, least) in enumerate(patterns) for m in p.finditer(text) if len(m[g]) >= least]
        assert scanner.spans(text.encode()) == sorted(found)


def test_checksums_tell_real_tokens(spark):
    def digits(value: int, alphabet: bytes, size: int) -> str:
        text = ""
        while value or len(text) < size:
            value, rest = divmod(value, len(alphabet))
            text = chr(alphabet[rest]) + text
        return text

    # Tokens made up for this test, with right checksums.
    body = "abcdefghijABCDEFGHIJ0123456789"
    token = f"ghp_{body}{digits(zlib.crc32(body.encode()), BASE62, 6)}"
    raw = bytes.fromhex("0488ade4") + bytes(range(74))
    wallet = digits(int.from_bytes(raw + hashlib.sha256(hashlib.sha256(raw).digest()).digest()[:4], "big"), BASE58, 1)
    assert wallet.startswith("xprv")
    texts = [f"é {token}, {wallet}", token[:-1] + "!", token.replace("a", "b"), wallet[:-1] + "x", "", None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in scan_secrets(docs).collect()}
    assert got[0] == [("github", 2, 42), ("wallet", 44, 44 + len(wallet))]
    assert not any(got[i] for i in range(1, 6)) and len(got) == 6
    assert scan_secrets(docs.limit(0)).count() == 0


# -- collocations ------------------------------------------------------------------
@pytest.mark.parametrize("half, shard_bits", [(16, 0), (16, 6), (34, 5), (62, 20)])
def test_filters_count_keys_exactly(half, shard_bits):
    layout, rng = FilterLayout(half, shard_bits), np.random.default_rng(1)
    shared = rng.integers(0, 1 << half, (50, 2), dtype=np.uint64)
    total, filters = Counter(), {}
    for _ in range(4):
        keys = np.concatenate([shared, rng.integers(0, 1 << half, (200, 2), dtype=np.uint64)])[rng.geometric(0.02, 5000) % 250]
        total.update(map(tuple, keys.tolist()))
        for shard, parts in layout.count(keys[:, 0], keys[:, 1]):
            filters.setdefault(shard, []).append(parts)
    got = {}
    for shard, parts in filters.items():
        (high, low, counts), held = layout.merge(shard, parts, 260)
        got.update(zip(zip(high.tolist(), low.tolist()), counts.tolist()))
        assert len(held) == len(parts)
    assert got == {k: n for k, n in total.items() if n >= 260}


def plain_collocations(rows: list[tuple], least: int, limit: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            found.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    result = []
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        inner = {
            p[i : i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
            if 100 * a >= 80 * found[p[i : i + k]]
        }
        scored = []
        for p in phrases.keys() - inner:
            score, k = min((2_000_000 * found[p] // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -found[p], " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        size = sum(a for p, a in found.items() if len(p) == 1)
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:limit], 1):
            result.append((lang, rank, p.decode(), -a, left, right, size, -score))
    return result


@pytest.mark.parametrize("shard_words, limit", [(1 << 20, 2000), (64, 40)])
def test_collocations_as_plain_count(spark, monkeypatch, shard_words, limit):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard_words)
    rng = random.Random(6)
    pool = ["the", "The", "of", "new york", "new york city hall", "a", "é", "ß,", "x.", "\t", "  ", "ha ha ha ha", "end\n", "no;"]
    rows = [(rng.choice(["en", "en", "en", "fr", None]), " ".join(rng.choices(pool, k=rng.randint(0, 40)))) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("de", "one two"), (None, " . ")] + [("en", "of the new york city hall")] * 40
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, ids string").repartition(5)
    got = sorted(map(tuple, collocations(docs, 12, limit).collect()))
    assert got == sorted(plain_collocations(rows, 12, limit))


def test_collocations_of_an_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
