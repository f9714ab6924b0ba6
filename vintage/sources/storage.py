"""Stored warehouse tables in the cluster's shared folder.

Every table is written whole as Parquet under ``<root>/<key>/<table>``.  The key
covers only the input files that this table is made from (path, size,
modification time), the build settings and ``LAYOUT``, so a table is reused until
one of its own inputs changes.  Spark's ``_SUCCESS`` marker, written only after every task committed,
tells a complete table from one cut short by a stop; an incomplete table is
replaced whole on the next run.

The root defaults to the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared by all executors.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.config import DEFAULT_SETTINGS, Settings
from vintage.sources.tables import table_path

#: Raise this when a change of code changes the rows or columns of a stored table.
LAYOUT = 4
#: Rows that a task gets on average, at most, where it has to hold them.
ROWS_PER_TASK = 500_000


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when a cluster session names none: a machine-local folder would lose
    tables written by executors on other hosts.  A ``local[...]`` session gets
    a fresh scratch folder instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no other executors to share with.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vintage-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from that copy, so that
    everything computed from it sees the same partitions and row order."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def tasks_for(table: DataFrame) -> int:
    """How many tasks to deal the rows of a Parquet table to, so that each can hold its share in memory.

    Shares by size would not do: rows that compress well take little room until they are read.
    Parquet files know their number of rows, so counting them reads no values.
    """
    return table.count() // ROWS_PER_TASK + table.sparkSession.sparkContext.defaultParallelism


def _table_name(path: str) -> str:
    return f"vintage_{hashlib.md5(path.encode()).hexdigest()}"


def write_dealt(df: DataFrame, path: str, tasks: int, keys: Sequence[str]) -> DataFrame:
    """Store ``df`` in ``tasks`` buckets by ``keys`` and return the stored table.

    Steps that need equal ``keys`` together then read it without moving rows.  ``df``
    should be dealt to as many tasks by the same keys, or each task writes every bucket.
    """
    name = _table_name(path)
    df.write.mode("overwrite").format("parquet").bucketBy(tasks, *keys).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def read_dealt(spark: SparkSession, path: str) -> DataFrame | None:
    """The table that this session's catalog knows as stored by :func:`write_dealt`, or None."""
    name = _table_name(path)
    return spark.table(name) if spark.catalog.tableExists(name) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def file_signature(spark: SparkSession, paths: Iterable[str]) -> str:
    """Digest of the path, size and modification time of every file under ``paths``."""
    digest = hashlib.md5()
    for path in paths:
        fs, hpath = _hadoop_path(spark, path)
        if not fs.exists(hpath):
            digest.update(f"{path}:missing".encode())
            continue
        files = fs.listFiles(hpath, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        for entry in sorted(entries):
            digest.update(entry.encode())
    return digest.hexdigest()


class Warehouse:
    """Stored tables built from one input folder with one set of settings."""

    # Input tables that a stored table is made from, where it isn't all of BUILD_INPUTS.
    FACT_INPUTS = ("reported_facts", "concept_map", "predecessor_registrants")
    BUILD_INPUTS = (*FACT_INPUTS, "company_universe")
    INPUTS = {
        **dict.fromkeys(
            ("staging", "mapped_facts", "fact_versions", "derived_q4",
             "fundamentals", "annual_monthly"),
            FACT_INPUTS,
        ),
        "calendar": ("reported_facts",),
        "raw_facts": ("filing_documents", "concept_map"),
        "raw_quarantine": ("filing_documents",),
    }

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        root: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self.root = (root or f"{shared_root(spark)}/vintage-warehouse").rstrip("/")
        self._signatures: dict[str, str] = {}

    def path(self, name: str) -> str:
        """Folder of a stored table or report, by the inputs that it depends on."""
        table = name.split("-")[0]
        inputs = self.INPUTS.get(table, self.BUILD_INPUTS)
        for source in inputs:
            if source not in self._signatures:
                self._signatures[source] = file_signature(self.spark, [table_path(self.data_dir, source)])
        parts = [self._signatures[s] for s in inputs]
        key = hashlib.md5(f"{parts}|{self.settings.fingerprint()}|{LAYOUT}".encode()).hexdigest()[:16]
        return f"{self.root}/{key}/{name}"

    def stream_path(self, name: str) -> str:
        """Home of a stream's progress and output: stays the same when files arrive."""
        key = hashlib.md5(f"{self.data_dir.rstrip('/')}|{self.settings.fingerprint()}".encode()).hexdigest()[:16]
        return f"{self.root}/streams/{key}/{name}"

    def is_complete(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(
        self,
        df: DataFrame,
        name: str,
        sort_by: Sequence[str] | None = None,
        partition_by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the stored table.

        ``sort_by`` sorts the rows of each file, so that Parquet's page statistics
        let later filters on the leading columns skip most of it.  The rows stay in
        the tasks that made them.
        """
        out = df
        if sort_by:
            out = out.sortWithinPartitions(*[F.col(c).asc_nulls_last() for c in sort_by])
        writer = out.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name)

    def table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        sort_by: Sequence[str] | None = None,
        partition_by: Sequence[str] | None = None,
        deal: tuple[int, Sequence[str]] | None = None,
    ) -> DataFrame:
        """The stored table ``name``, built and written first unless already complete.

        ``deal`` gives the tasks and keys of :func:`write_dealt`."""
        if self.is_complete(name):
            return self.read(name)
        if deal:
            write_dealt(build(), self.path(name), *deal)
            return self.read(name)
        return self.write(build(), name, sort_by=sort_by, partition_by=partition_by)
