"""Whitening: vectors of whole numbers on the leading axes of their covariance, each axis scaled to variance 1.

The axes come from a Chebyshev-filtered subspace iteration.  Spark computes only
products of the covariance with a block of a few columns, one pass over the
stored vectors each; the covariance itself is never formed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintage.llm.storage import WorkTables
from vintage.llm.vectors import matrix

#: Largest remainder of V q - e q that certifies an axis q, for each unit of the largest variance e.
CERTIFIED = 1e-14
#: An axis with less than this share of the largest variance is rounding noise and is left out.
FLAT = 1e-11
#: One filter may stretch the first axis against the unwanted ones by this factor at most.
STRETCH = 1e8


@dataclass(frozen=True)
class Whitening:
    """What whitens vectors of one length; ``axes`` are the columns of a matrix.

    The mean is kept exactly, as a whole part ``base`` and ``rest / count``.
    """

    count: int
    base: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.base) - self.rest / self.count

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.axes / np.sqrt(self.variances))

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Sum of squares of ``count`` times the distance to the mean; null where 64 bits can't hold it.

        Whole-number arithmetic wraps around, so a total that fits comes out exact.
        """
        apart = self.count * (vectors - self.base) - self.rest
        about = (self.count * self.centred(vectors)) ** 2
        return pa.array((apart * apart).sum(1), pa.int64(), mask=about.sum(1) >= 2.0**63)


def fit_whitening(vectors: DataFrame, components: int = 16) -> dict[int, Whitening]:
    """Learn from each distinct vector of column ``vector`` (whole numbers) once.

    Returns one :class:`Whitening` for each length of vector that occurs, so an
    empty table gives none.  Copies weigh nothing: they merge before anything is
    summed.  Equal vectors throughout have no variance and so no axes.
    """
    work = WorkTables(vectors.sparkSession)
    distinct = work.write(vectors.select("vector").distinct())
    counts = distinct.groupBy(F.size("vector").alias("width")).count().collect()
    models = {r.width: _fit(distinct.where(F.size("vector") == r.width), r.width, r["count"], components) for r in counts}
    work.drop()
    return models


def _fit(vectors: DataFrame, width: int, count: int, components: int) -> Whitening:
    sums = [int(s) for s in _total(vectors, lambda x: x.sum(0)[:, None], (width, 1), exact=True)[:, 0]]
    mean = Whitening(
        count, np.array([s // count for s in sums]), np.array([s % count for s in sums]), *[np.zeros(0)] * 3
    )

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = mean.centred(x)
            return x.T @ (x @ block)

        return _total(vectors, part, block.shape) / count

    variances, axes = leading_axes(product, width, components)
    kept = variances > FLAT * variances.max(initial=0)
    squares = _total(vectors, lambda x: (mean.centred(x) ** 2).sum(0)[:, None], (width, 1)).sum() / count
    fitted = Whitening(count, mean.base, mean.rest, axes[:, kept], variances[kept], variances[kept] / (squares or 1))
    size = int(kept.sum())

    def spread(x: np.ndarray) -> np.ndarray:
        x = fitted.whitened(x)
        return x.T @ x

    error = np.abs(_total(vectors, spread, (size, size)) / count - np.eye(size)).max(initial=0) if size else 0.0
    return Whitening(*list(vars(fitted).values())[:-1], float(error))


def leading_axes(
    product: Callable[[np.ndarray], np.ndarray], width: int, components: int
) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and eigenvectors of a matrix V without negative ones.

    ``product`` gives V times a block of columns.  Each round takes the best axes
    inside the block (Rayleigh-Ritz) and ends when all wanted ones are certified.
    Else a Chebyshev polynomial of V, small on the unwanted part of the spectrum,
    turns the block towards the wanted part.  Where eigenvalues lie too close for
    that to gain much, the block is widened, at last to the whole space.
    """
    draw = np.random.default_rng(0).standard_normal
    components = min(components, width)
    block = np.linalg.qr(draw((width, min(width, 2 * components))))[0]
    before = np.inf
    while True:
        image = product(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        remainder = np.linalg.norm(image - block * values, axis=0)[:components].max()
        if remainder <= CERTIFIED * values[0] or block.shape[1] == width:
            return values[:components], block[:, :components]
        if remainder > before / 1000:
            more = draw((width, min(width - block.shape[1], block.shape[1])))
            block, before = np.linalg.qr(np.hstack([block, more]))[0], np.inf
            continue
        before = remainder
        block = np.linalg.qr(_filtered(product, block, image, values))[0]


def _filtered(
    product: Callable[[np.ndarray], np.ndarray], block: np.ndarray, image: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """A Chebyshev polynomial of V times ``block``; it damps eigenvalues from 0 to the block's smallest.

    ``image`` is V times ``block``.  The recurrence is scaled to 1 at the largest value.
    """
    half = max(values[-1], 1e-6 * values[0]) / 2
    degree = int(np.clip(np.arccosh(STRETCH) / np.arccosh(max(values[0] / half - 1, 1.0001)), 2, 16))
    first = scale = half / (values[0] - half)
    old, new = block, (image - half * block) * (scale / half)
    for _ in range(degree - 1):
        after = 1 / (2 / first - scale)
        old, new = new, (product(new) - half * new) * (2 * after / half) - scale * after * old
        scale = after
    return new


def _total(
    vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int], exact: bool = False
) -> np.ndarray:
    """The sum over all rows of a matrix that ``part`` computes for some of them.

    Each task sums its own rows, and Spark adds the tasks' matrices in a tree, so
    that neither the driver nor a task ever holds more than a few of them.
    """
    dtype = np.int64 if exact else np.float64

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            if batch.num_rows:
                total += part(matrix(batch.column(0), np.int64))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["total"])

    def read(row) -> np.ndarray:
        return np.frombuffer(row.total, dtype).reshape(shape).astype(object if exact else dtype)

    return vectors.select("vector").mapInArrow(sums, "total binary").rdd.map(read).treeReduce(np.add)


def whiten(vectors: DataFrame, models: dict[int, Whitening], id_column: str = "id") -> DataFrame:
    """``whitened`` components of every row of ``id_column`` and ``vector``, with the figures of its model.

    Nothing is shuffled.  ``explained`` is each component's share of all variance.
    A length that ``models`` lacks gives no row.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(models)
    numbers = T.ArrayType(T.DoubleType())
    schema = T.StructType([vectors.schema[id_column]]).add("count", T.LongType()).add("deviation", T.LongType())
    schema = schema.add("whitened", numbers).add("explained", numbers).add("identity_error", T.DoubleType())

    def lists(values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.diff(batch.column(1).offsets.to_numpy())
            for width in np.unique(widths):
                model = shared.value.get(int(width))
                if model is None:
                    continue
                some = batch.filter(pa.array(widths == width))
                x, rows = matrix(some.column(1), np.int64), some.num_rows
                columns = [some.column(0), pa.array(np.full(rows, model.count)), model.deviations(x), lists(model.whitened(x))]
                columns += [lists(np.tile(model.explained, (rows, 1))), pa.array(np.full(rows, model.identity_error))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return vectors.select(id_column, "vector").mapInArrow(apply, schema)
