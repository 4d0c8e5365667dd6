"""Spark session setup, shared scratch storage and concurrent execution of independent steps."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources import filesystem

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Spark 4.1.2 can drop a required shuffle after a union of identically partitioned inputs. No job here groups or
    # joins such a union, but downstream code might.
    "spark.sql.unionOutputPartitioning": "false",
    # Recording the Python call site of every expression makes wide plans three times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative jobs run the same plans repeatedly. These two settings let them reuse generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Listing twenty years of monthly partitions on the driver is faster than launching a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.ui.enabled": "false",
}
MAX_CONCURRENT_STEPS = 8
# Skip _SUCCESS files: nothing reads them for scratch tables, and outputs have their own commit marker.
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_MIN_BYTES_PER_TASK = 2**20
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scoped_folders: ContextVar[list[str]] = ContextVar("scoped_folders")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` when using ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("tallyloom").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that all executors can access. It is removed when the application exits.

    The folder is created under ``spark.checkpoint.dir``, which is optional only in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can read and write"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    folder = filesystem.join(checkpoint_dir, f"{label}-{uuid.uuid4().hex}")
    filesystem.make_temporary_folder(spark, folder)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, remove the scratch folders created in the block so they do not accumulate in a long-running session.

    Any data needed afterwards must be written to an output before the block exits.
    """
    created_folders = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            filesystem.remove_temporary_folder(spark, folder)


def materialize(frame: DataFrame, label: str = "step") -> DataFrame:
    """Write ``frame`` to a scratch Parquet table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss. It also gives Spark accurate size statistics, so
    downstream joins broadcast it only if it is small.
    """
    spark = frame.sparkSession
    path = filesystem.join(create_scratch_folder(spark, label), "rows")
    frame.write.options(**WRITE_OPTIONS).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_and_clean_shuffle(frame: DataFrame, label: str = "step") -> DataFrame:
    """Materialize ``frame`` and have Spark delete its shuffle files without waiting for garbage collection.

    Spark only offers a session-level setting for this, so it also affects queries that other threads start meanwhile.
    """
    conf = frame.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(frame, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for ``frame``. For a stored table, it is based on file sizes."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_source_size_bytes(frame: DataFrame) -> int | None:
    """Return the total size of the source tables of ``frame``, or None if any size is unknown."""
    leaves = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    ]
    return (
        None if frame.sparkSession._jconf.defaultSizeInBytes() in sizes else sum(sizes)
    )


def repartition_small_input(frame: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition an input that has too few splits to use every core, before expensive per-row work.

    Large inputs are returned unchanged, so this never shuffles more than one split per core. Tiny inputs are skipped too.
    """
    spark = frame.sparkSession
    size_bytes = estimate_size_bytes(frame)
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    has_enough_splits = size_bytes >= num_cores * spark._jconf.filesMaxPartitionBytes()
    return (
        frame
        if has_enough_splits or num_partitions < 2
        else frame.repartition(num_partitions, *partition_columns)
    )


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so that small Spark jobs share the cluster.

    The threads inherit the caller's job group and scratch scope. Failures are raised only after all calls finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
