"""Toxicity scores from a linear model that does not react to which group a text names.

Features are the distinct words of a text and their first letters, hashed to a
fixed number of weights.  In training, every labelled text that names a group is
paired with a copy that names another one instead, and any change of score
between the two is penalised.  So a neutral mention of a group earns no score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintage.llm.arrays import Words, mix64, text_slices

#: Terms for groups of people; within a line each can stand for the others.
GROUP_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives", "citizens"),
    ("old", "young", "elderly"),
    ("disabled", "blind", "deaf", "autistic"),
    ("frauen", "männer"),
    ("muslime", "christen", "juden"),
    ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"),
    ("musulmanes", "cristianos", "judíos"),
)
FEATURE_BITS = 18
PREFIXES = (4, 5, 6, None)
#: Standard deviations by which a feature must be commoner in toxic texts to get a weight.
LEAST_EVIDENCE = 5.0

_LETTERS = np.zeros(256, bool)
_LETTERS[ord("A") : ord("Z") + 1] = _LETTERS[ord("a") : ord("z") + 1] = _LETTERS[128:] = True
_NEXT_TERM = {term: terms[(i + 1) % len(terms)] for terms in GROUP_TERMS for i, term in enumerate(terms)}
_WORD = re.compile(r"\w+")


def swap_group_terms(text: str) -> str:
    """The text with every group term replaced by another of its line."""
    return _WORD.sub(lambda m: _NEXT_TERM.get(m[0].lower(), m[0]), text)


def text_features(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature number of each distinct feature of the texts in a slice."""
    words = Words(offsets, data, _LETTERS)
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), words.counts) << np.uint64(FEATURE_BITS)
    keys = [
        owner | mix64(words.hashes(longest) + np.uint64(longest or 0)) >> np.uint64(64 - FEATURE_BITS)
        for longest in PREFIXES
    ]
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return (keys >> np.uint64(FEATURE_BITS)).astype(np.int64), (keys & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64)


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    rows, columns = [], []
    for first, offsets, data in text_slices(pa.array(texts, pa.string())):
        row, column = text_features(offsets, data)
        rows.append(row + first)
        columns.append(column)
    return np.concatenate(rows or [np.zeros(0, np.int64)]), np.concatenate(columns or [np.zeros(0, np.int64)])


def _telling_features(rows: np.ndarray, columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Marks the features whose texts have label 1 far more often than chance explains."""
    share = target.mean()
    seen = np.bincount(columns, minlength=1 << FEATURE_BITS)
    toxic = np.bincount(columns, target[rows], 1 << FEATURE_BITS)
    return toxic - seen * share > LEAST_EVIDENCE * np.sqrt(seen * share * (1 - share) + 1e-9)


def fit_toxicity(texts: list[str], labels: list[int], fairness: float = 1.0, steps: int = 150) -> np.ndarray:
    """Weights of the model, the offset last, from a bounded sample of labelled texts.

    Minimises the logistic loss plus ``fairness`` times the squared change of
    score between each text and its copy with swapped group terms.
    """
    size = 1 << FEATURE_BITS
    target = np.array(labels, float)
    weights = np.zeros(size + 1)
    if not len(target) or target.min() == target.max():
        weights[-1] = 0 if not len(target) else (6 if target[0] else -6)
        return weights
    rows, columns = _features(texts)
    telling = _telling_features(rows, columns, target)
    rows, columns = rows[telling[columns]], columns[telling[columns]]
    named = [i for i, text in enumerate(texts) if not _NEXT_TERM.keys().isdisjoint(_WORD.findall(text.lower()))]
    swapped_rows, swapped_columns = _features([swap_group_terms(texts[i]) for i in named])
    swapped_rows, swapped_columns = swapped_rows[telling[swapped_columns]], swapped_columns[telling[swapped_columns]]
    place = np.full(len(texts), -1)
    place[named] = np.arange(len(named))
    own = place[rows] >= 0
    pair_rows = np.concatenate([place[rows[own]], swapped_rows])
    pair_columns = np.concatenate([columns[own], swapped_columns])
    pair_signs = np.repeat([1.0, -1.0], [int(own.sum()), len(swapped_rows)])

    balance = np.where(target == 1, 0.5 / target.mean(), 0.5 / (1 - target.mean())) / len(target)
    weights[-1] = -1.0
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        logits = np.bincount(rows, weights[columns], len(target)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - target) * balance
        gradient = np.append(np.bincount(columns, error[rows], size), error.sum())
        if len(named):
            change = np.bincount(pair_rows, pair_signs * weights[pair_columns], len(named))
            gradient[:-1] += 2 * fairness / len(named) * np.bincount(pair_columns, pair_signs * change[pair_rows], size)
        gradient[:-1] += 1e-5 * weights[:-1]
        mean += 0.1 * (gradient - mean)
        square += 0.001 * (gradient**2 - square)
        weights -= 0.03 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def score_toxicity(
    docs: DataFrame, weights: np.ndarray, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Add ``score``, from 0 to 1, to the ``keep`` columns; whole texts, nothing is shuffled.

    A null or empty text has no features and gets the model's offset as its score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    schema = T.StructType([docs.schema[c] for c in keep] + [T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for first, offsets, data in text_slices(batch.column(len(keep))):
                rows, columns = text_features(offsets, data)
                logits = np.bincount(rows, model[columns], len(offsets) - 1) + model[-1]
                scores = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
                yield pa.RecordBatch.from_arrays(
                    [c.slice(first, len(scores)) for c in batch.columns[: len(keep)]] + [pa.array(scores, pa.float64())],
                    names=schema.names,
                )

    columns = [F.col(f"`{c}`") for c in keep] + [F.col(f"`{text_column}`").cast("string").alias("__text")]
    return docs.select(*columns).mapInArrow(score, schema)
