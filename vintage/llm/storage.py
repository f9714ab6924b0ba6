"""Intermediate results that outlive a lost executor."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vintage.sources.storage import shared_root


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder and go on from there."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


class WorkTables:
    """Tables that one computation needs until its result is stored.

    They lie as Parquet in a new folder beside the checkpoints.  Unlike a
    checkpoint, a table is read in as few tasks as its size asks for, and Spark
    knows that size when it chooses a join.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = f"{shared_root(spark)}/work-{uuid.uuid4().hex}"
        self._tables = 0

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the stored table."""
        self._tables += 1
        path = f"{self._folder}/{self._tables}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self) -> None:
        """Remove the folder with all tables; nothing may read them any more."""
        folder = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._folder)
        folder.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
