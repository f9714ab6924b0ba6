"""Interleave sources so that every stretch of the corpus follows target weights.

All sources start together and each advances at the speed of its weight until it
has no text left; the others then share its weight.  Sources are cut into blocks
of about equal size.  A block may take a place from the moment on at which its
source reaches it, and must have one before its source would be through with it;
places go to the released block with the earliest deadline (Pfair scheduling).  No
source is then ever a whole block ahead of or behind its share, however long the
corpus is.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintage.llm.storage import stored

BLOCK_CHARS = 1 << 16
#: Blocks grow with the corpus beyond this number, which bounds the timetable.
MOST_BLOCKS = 1 << 20
BUCKET_ROWS = 4096
#: Longer timetables are not sent to every executor.
BROADCAST_ROWS = 1 << 22
#: The lane of all sources that don't fill a block, and what a missing source is called.
REST, NONE = "(rest)", "(none)"


def fair_places(times: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The place of every block, by earliest deadline among released blocks.

    ``times`` has for each lane the moments at which its blocks begin, and last the
    moment at which the lane ends.
    """
    if not times:
        return {}
    # Blocks that all lanes together are through with at each moment: each block adds its speed while it lasts.
    moments = np.concatenate([t[:-1] for t in times.values()] + [t[1:] for t in times.values()])
    speeds = np.concatenate([1 / np.diff(t) for t in times.values()]).astype(np.longdouble)
    order = np.argsort(moments, kind="stable")
    moments, speeds = moments[order], np.cumsum(np.concatenate([speeds, -speeds])[order])
    through = np.append(0, np.cumsum(speeds[:-1] * np.diff(moments))).astype(float)
    at = [np.interp(t, moments, through) for t in times.values()]
    release = np.concatenate([np.floor(a[:-1] + 1e-6) for a in at]).astype(np.int64)
    deadline = np.concatenate([np.ceil(a[1:] - 1e-6) for a in at]).astype(np.int64).tolist()
    order = np.argsort(release, kind="stable")
    upto = np.searchsorted(release[order], np.arange(len(order)), side="right").tolist()
    order = order.tolist()
    places = np.zeros(len(order), np.int64)
    released: list[tuple[int, int]] = []
    pushed = 0
    for place, last in enumerate(upto):
        for block in order[pushed : max(last, place + 1)]:
            heapq.heappush(released, (deadline[block], block))
        pushed = max(pushed, last, place + 1)
        places[heapq.heappop(released)[1]] = place
    return dict(zip(times, np.split(places, np.cumsum([len(a) - 1 for a in at])[:-1])))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    source_column: str = "source",
    size: Column | None = None,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Give every document a place in a mixture that follows the target weights.

    Adds ``lane``, ``block`` (number within the lane), ``mix_block`` (place of that
    block in the mixture) and ``mix_order`` (order within the block).  No row is
    dropped or repeated: when a source runs dry, the others share its weight.

    ``weights`` maps sources to positive numbers; any other source weighs as much
    as the smallest of them.  Without ``weights`` a source weighs the square root
    of its size, so that one large source does not crowd out the others.  Every
    source that fills a block has a lane of its own.  Smaller ones share a lane, in
    which each advances at its own weight.  A missing source is a source too.
    Within a source, documents come in a random order that reruns repeat.
    Blocks hold ``block_chars``, and more where there would be over ``MOST_BLOCKS``.
    ``size`` is a document's size (default: length of ``text``).
    """
    taken = set(docs.columns)
    made = {"mix_source", "mix_bucket", "mix_size", "mix_hash", "mix_unit", "mix_time"}
    if clash := taken & {"lane", "block", "mix_block", "mix_order", *made}:
        raise ValueError(f"columns {sorted(clash)} are names of results")
    if weights is not None and min(weights.values(), default=1) <= 0:
        raise ValueError("weights must be positive")
    names = [F.col(f"`{c}`") for c in docs.columns]
    sized = docs.withColumns(
        {
            "mix_size": F.coalesce(size if size is not None else F.length("text"), F.lit(0)).cast("long") + 1,
            "mix_hash": F.xxhash64(*names),
            "mix_source": F.coalesce(F.col(f"`{source_column}`").cast("string"), F.lit(NONE)),
        }
    )
    rows = sized.count()
    buckets = max(1, -(-rows // BUCKET_ROWS))
    dealt = sized.withColumn("mix_bucket", F.pmod("mix_hash", F.lit(buckets)))

    # Running size within a source: inside each bucket, plus all buckets before it.
    sums = stored(dealt.groupBy("mix_source", "mix_bucket").agg(F.sum("mix_size").alias("bucket_size")))
    totals = sums.groupBy("mix_source").agg(F.sum("bucket_size").alias("size"))
    block_chars = max(block_chars, -(-(totals.agg(F.sum("size")).first()[0] or 0) // MOST_BLOCKS))

    def weight(source: Column, total: Column) -> Column:
        if weights is None:
            return F.sqrt(total)
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))]) if weights else F.create_map()
        return F.coalesce(given[source] if weights else F.lit(None), F.lit(float(min(weights.values(), default=1.0))))

    totals = totals.withColumn("weight", weight(F.col("mix_source"), F.col("size")))
    large = totals.where(F.col("size") >= block_chars).collect()  # no more of them than there are blocks
    rest = totals.where(F.col("size") < block_chars).agg(F.sum("size").alias("size"), F.max(F.col("size") / F.col("weight")).alias("span")).first()
    own = F.col("total") >= block_chars
    before = Window.partitionBy("mix_source").orderBy("mix_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        "mix_source",
        "mix_bucket",
        F.coalesce(F.sum("bucket_size").over(before), F.lit(0)).alias("offset"),
        F.sum("bucket_size").over(Window.partitionBy("mix_source")).alias("total"),
    )
    inside = Window.partitionBy("mix_source", "mix_bucket").orderBy("mix_hash").rowsBetween(Window.unboundedPreceding, -1)
    running = F.coalesce(F.sum("mix_size").over(inside), F.lit(0))
    placed = dealt.withColumn("running", running).join(offsets, ["mix_source", "mix_bucket"])
    at = F.col("running") + F.col("offset")

    times = {r.mix_source: np.arange(-(-r["size"] // block_chars) + 1) * (block_chars / r.weight) for r in large}
    units = {lane: np.arange(len(t) - 1) for lane, t in times.items()}
    blocks = dict(units)
    unit, order = F.floor(at / block_chars), at % block_chars
    if rest["size"]:
        # A document's moment lies at random in the time that its source spends on it, as a share of the lane's time.
        chance = (F.pmod(F.xxhash64("mix_hash", "running"), F.lit(1 << 52)) + 1) / float(1 << 52)
        time = (at + chance * F.col("mix_size")) / weight(F.col("mix_source"), F.col("total"))
        placed = placed.withColumn("mix_time", F.least(time / rest.span, F.lit(1.0)))
        # Sources only ever run dry, so a cell that is short beside the time before it holds less than half a block.
        cells = 2 * -(-rest["size"] // block_chars)
        octave = F.floor(F.log2("mix_time"))
        cell = octave * cells + F.floor((F.col("mix_time") / F.pow(F.lit(2.0), octave) - 1) * cells)
        unit, order = F.when(own, unit).otherwise(cell), F.when(own, order).otherwise((F.col("mix_time") * float(1 << 52)).cast("long"))
        found = placed.where(~own).groupBy(cell.alias("cell")).agg(F.sum("mix_size").alias("size"), F.max("mix_time").alias("until"))
        table = found.orderBy("cell").toArrow()
        ends = np.cumsum(np.asarray(table["size"]))
        starts = np.arange(-(-int(ends[-1]) // block_chars) + 1) * block_chars
        times[REST] = np.interp(starts, np.append(0, ends), np.append(0, np.asarray(table["until"]))) * rest.span
        units[REST], blocks[REST] = np.asarray(table["cell"]), (ends - np.asarray(table["size"])) // block_chars

    places = fair_places(times)
    lanes = [pa.array([lane] * len(u), pa.string()) for lane, u in units.items()]
    columns = [np.concatenate([np.zeros(0, np.int64), *c]) for c in (units.values(), blocks.values(), [places[x][blocks[x]] for x in units])]
    timetable = docs.sparkSession.createDataFrame(
        pa.table([pa.chunked_array(lanes, pa.string()), *map(pa.array, columns)], names=["lane", "mix_unit", "block", "mix_block"])
    )
    if len(columns[0]) <= BROADCAST_ROWS:
        timetable = F.broadcast(timetable)
    lane = F.when(own, F.col("mix_source")).otherwise(REST)
    placed = placed.withColumns({"lane": lane, "mix_unit": unit, "mix_order": order})
    return placed.join(timetable, ["lane", "mix_unit"]).select(*names, "lane", "block", "mix_block", "mix_order")
