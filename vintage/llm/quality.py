"""Quality scores from compression: text packs best with a dictionary of its own kind."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DICTIONARY_BYTES = 110 * 1024
PIECE_BYTES = 1024
LEVEL = 3


class CompressionClassifier:
    """Two zstandard dictionaries and a logistic curve over the difference they make.

    ``fit`` takes a bounded sample of labelled texts.  The score of a text is the
    chance of label 1; an empty text gets the share of label 1 in the sample.
    """

    def __init__(self, bad: bytes, good: bytes, slope: float, offset: float, prior: float):
        self.bad, self.good = bad, good
        self.slope, self.offset, self.prior = slope, offset, prior
        self._packers: list | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_packers": None}

    def difference(self, text: bytes) -> float:
        """Bytes by which the good dictionary packs a text smaller, for each byte of text."""
        if self._packers is None:
            self._packers = []
            for content in (self.bad, self.good):
                dictionary = zstandard.ZstdCompressionDict(content)
                dictionary.precompute_compress(level=LEVEL)
                self._packers.append(
                    zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False)
                )
        bad, good = (sum(len(packer.compress(piece)) for piece in _pieces(text)) for packer in self._packers)
        return (bad - good) / (len(text) + 50)

    def score(self, text: bytes | None) -> float:
        if not text:
            return self.prior
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.difference(text) + self.offset, -30, 30))))

    @classmethod
    def fit(cls, texts: list[bytes], labels: list[int]) -> CompressionClassifier:
        """Build the dictionaries from one half of the sample and the curve from the other.

        A sample that lacks one of the labels gives that label's share as every score.
        """
        marks = np.array(labels)
        prior = float(marks.mean()) if len(marks) else 0.5
        parts = [[p for t, y in zip(texts[::2], labels[::2]) if y == label for p in _pieces(t) if len(p) > 8] for label in (0, 1)]
        if min(map(len, parts)) < 8:
            return cls(b"", b"", 0.0, float(np.log((prior + 1e-6) / (1 - prior + 1e-6))), prior)
        model = cls(*(_dictionary(part) for part in parts), 1.0, 0.0, prior)
        held = [(model.difference(t), y) for t, y in zip(texts[1::2], labels[1::2]) if t]
        x, y = (np.array(c, float) for c in zip(*held))
        scale = x.std() or 1.0
        design = np.stack([x / scale, np.ones(len(x))], 1)
        weights = np.zeros(2)
        for _ in range(50):  # Newton steps of a lightly damped logistic regression
            p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
            gradient = design.T @ (p - y) + 1e-2 * weights
            curvature = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
            step = np.linalg.solve(curvature, gradient)
            weights -= step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        model.slope, model.offset = float(weights[0] / scale), float(weights[1])
        return model


def _pieces(text: bytes) -> list[bytes]:
    return [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the plain texts where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> tuple[list[bytes], list[int]]:
    """At most ``rows`` labelled texts, whole, chosen by a hash of the id so that reruns agree.

    Rows with a null id or label are left out.
    """
    wanted = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    sample = (
        docs.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
        .join(F.broadcast(wanted), "doc_id")
        .orderBy("doc_id", "text")
        .limit(rows)
        .collect()
    )
    return [bytes(r.text) for r in sample], [int(r.label) for r in sample]


def score_quality(
    docs: DataFrame, model: CompressionClassifier, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Add the model's ``score`` to the ``keep`` columns; whole texts, nothing is shuffled."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([docs.schema[c] for c in keep] + [T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(keep)).cast(pa.large_binary())
            scores = pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], scores], names=schema.names)

    columns = [F.col(f"`{c}`") for c in keep] + [F.col(f"`{text_column}`").cast("string").alias("__text")]
    return docs.select(*columns).mapInArrow(score, schema)
