"""Credentials in texts: a keyword search finds where to look, anchored patterns and checksums decide.

One Aho-Corasick automaton over the keywords of all rules reads each text once.
A rule's pattern is tried only where one of its keywords stands, and tokens that
carry a checksum of their own count only when it is right.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintage.llm.arrays import ragged_positions

BASE58 = b"123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
SPANS = T.ArrayType(T.StructType().add("kind", T.StringType()).add("start", T.LongType()).add("end", T.LongType()))


def _number(digits: bytes, alphabet: bytes) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value


def crc_suffix(found: re.Match) -> bool:
    """The last six base-62 digits of a token are the CRC-32 of those after its prefix."""
    body = found[0].split(b"_", 1)[1]
    return _number(body[-6:], BASE62) == zlib.crc32(body[:-6])


def base58_checksum(found: re.Match) -> bool:
    """The last four bytes begin the doubled SHA-256 of all others."""
    raw = _number(found[0], BASE58).to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def _long(found: re.Match, group: int, least: int) -> bool:
    return len(found[group]) >= least


@dataclass(frozen=True)
class Rule:
    """One kind of secret.

    ``pattern`` is tried at each keyword (lower case here, any case in the text)
    and ``valid`` judges what it matches; a match that fails still uses up its
    text.  Without keywords, ``pattern`` must match exactly the runs of ``run``
    or more of the bytes ``letters``.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    valid: Callable[[re.Match], bool]
    letters: bytes = b""
    run: int = 0


RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I),
        partial(_long, group=2, least=8),
    ),
    Rule("access", ("akia",), re.compile(rb"AKIA[A-Z0-9]+"), partial(_long, group=0, least=16)),
    Rule("hex", (), re.compile(rb"[0-9a-f]+"), partial(_long, group=0, least=32), b"0123456789abcdef", 32),
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        re.compile(rb"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
        crc_suffix,
    ),
    Rule("npm", ("npm_",), re.compile(rb"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), crc_suffix),
    Rule("wallet", ("xprv",), re.compile(rb"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![1-9A-HJ-NP-Za-km-z])"), base58_checksum),
)


class SecretScanner:
    """Finds the spans of all ``rules`` in one text; of each rule leftmost first, none overlapping."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self._automaton = ahocorasick.Automaton()
        owners: dict[str, list[int]] = {}
        for number, rule in enumerate(rules):
            for keyword in rule.keywords:
                owners.setdefault(keyword, []).append(number)
        for keyword, numbers in owners.items():
            self._automaton.add_word(keyword, (len(keyword), numbers))
        self._automaton.make_automaton()

    def spans(self, text: bytes) -> list[tuple[int, int, int]]:
        """(start, rule number, end) in characters, in this order."""
        places: list[list[int]] = [[] for _ in self.rules]
        if len(self._automaton):
            for last, (length, numbers) in self._automaton.iter(text.lower().decode("latin-1")):
                for number in numbers:
                    places[number].append(last - length + 1)
        found = []
        for number, rule in enumerate(self.rules):
            used = 0
            for place in sorted(places[number]) if rule.keywords else _runs(text, rule.letters, rule.run):
                match = rule.pattern.match(text, place) if place >= used else None
                if match:
                    used = match.end()
                    if rule.valid(match):
                        found.append((match.start(), number, used))
        if found and not text.isascii():
            heads = np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
            found = [(int(a), n, int(b)) for (_, n, _), (a, b) in zip(found, np.searchsorted(heads, [f[::2] for f in found]))]
        return sorted(found)


def _runs(text: bytes, letters: bytes, least: int) -> list[int]:
    """Where all runs of at least ``least`` bytes out of ``letters`` begin, and some shorter ones.

    Such a run fills so many neighbouring places of a grid over the text that one
    byte in eight of its length tells where to look.
    """
    step = max(1, least // 8)
    inside = np.zeros(256, bool)
    inside[list(letters)] = True
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside[data[::step]], [False]]).astype(np.int8)))
    begins, lengths = edges[::2], edges[1::2] - edges[::2]
    filled = lengths >= least // step
    places = ragged_positions(begins[filled], lengths[filled]) * step
    back = places[:, None] - np.arange(1, step + 1)
    before = inside[data[np.maximum(back, 0)]] & (back >= 0) if len(places) else np.zeros((0, step), bool)
    first = ~before.all(1)  # the others stand further on in a run
    return (places - before.argmin(1))[first].tolist()


def scan_secrets(
    docs: DataFrame, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",), rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Add ``secrets`` to the ``keep`` columns: kind, start and end of each span found.

    Positions count characters from 0 and ``end`` is the one after the last.
    Spans are in order of start, then of the rules.  Whole texts are read, a null
    or empty one has no spans, and nothing is shuffled.
    """
    schema = T.StructType([docs.schema[c] for c in keep]).add("secrets", SPANS)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = SecretScanner(rules)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            texts = batch.column(len(keep)).cast(pa.large_binary())
            found = [[(rules[n].kind, a, b) for a, n, b in scanner.spans(t.as_py() or b"")] for t in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(found, kind)], names=schema.names)

    columns = [F.col(f"`{c}`") for c in keep] + [F.col(f"`{text_column}`").cast("string").alias("__text")]
    return docs.select(*columns).mapInArrow(scan, schema)
