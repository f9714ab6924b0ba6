"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintage.sources.storage import _hadoop_path


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are; a single
    file through a one-file glob (the source needs a folder or a pattern)."""
    fs, hpath = _hadoop_path(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_source_path(spark, path))


def run_until_caught_up(
    stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str
) -> None:
    """Process every batch available now, then stop."""
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` replacing only the partitions it holds rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def bucket(col: Column | str, buckets: int) -> Column:
    """Stable hash bucket of a key, the same on every executor and run."""
    c = F.col(col) if isinstance(col, str) else col
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")
