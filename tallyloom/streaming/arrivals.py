"""Read input tables as streams and run streaming queries on them."""

import hashlib
import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyloom.session import estimate_size_bytes
from tallyloom.sources import filesystem
from tallyloom.sources.schemas import INPUT_TABLES
from tallyloom.sources.store import (
    COMPLETE_MARKER,
    READ_OPTIONS,
    Outputs,
    VersionedTable,
)
from tallyloom.sources.tables import (
    select_declared_columns,
    read_table,
    find_versioned_table,
    get_table_path,
)

DEFAULT_NUM_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

# State has an entry for every key ever seen, so keep it on disk and checkpoint only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Writing a small batch is dominated by opening one file per month, which is worth parallelising across cores.
BATCH_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k"}

# By default Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"
_POLL_SECONDS = 1
_query_start_lock = Lock()


class SourceReplacedError(ValueError):
    """Raised when source rows that a stream may already have processed were overwritten or deleted."""


class StreamRun:
    """The streaming queries of one job, with checkpoints stored alongside the job's outputs.

    By default the queries process the available data in about ``batches`` micro-batches and terminate. With
    ``follow`` they keep waiting for new data. In both modes, a later run with the same outputs resumes from the
    checkpoints.
    """

    def __init__(
        self, outputs: Outputs, batches: int = DEFAULT_NUM_BATCHES, follow: bool = False
    ):
        self.spark = outputs.spark
        self.outputs = outputs
        self.batches = batches
        self.follow = follow
        self._partitions = self.spark.sparkContext.defaultParallelism
        self._writers: list[DataStreamWriter] = []
        self._versions_read: list[tuple[VersionedTable, list[str]]] = []

    def read(self, input_dir: str, name: str) -> DataFrame:
        """Read an input table as a stream with its declared schema.

        Folders (which may start out empty) and versioned tables are streamed in place, so appended data arrives as
        new rows. A single file cannot grow, so it is split into one file per batch and replayed. Resuming after that
        file has changed, or after a versioned table's rows were overwritten or deleted, raises ``SourceReplacedError``.
        """
        if versioned_table := find_versioned_table(self.spark, input_dir, name):
            return self._read_stored(versioned_table, name)
        path = get_table_path(input_dir, name)
        if filesystem.is_folder(self.spark, path):
            self._require_same_source(name, "a folder")
            return self._read_files(path, name)
        source_df = read_table(self.spark, input_dir, name)
        replay_folder = self.outputs.folder(f"replay/{name}")
        self._require_same_source(name, filesystem.get_file_signature(self.spark, path))
        if not replay_folder.exists():
            replay_folder.publish(
                source_df.write.option(
                    "maxRecordsPerFile", math.ceil(source_df.count() / self.batches)
                ).parquet
            )
        return self._read_files(replay_folder.location(), name)

    def write(
        self,
        name: str,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Register a query for output ``name`` that calls ``write_batch`` with each micro-batch and its batch ID.

        Aggregations emit only updated rows. After a restart, ``write_batch`` may receive the last batch again.
        """
        checkpoint_path = self.outputs.path(f"checkpoints/{name}")
        if filesystem.exists(
            self.spark, self.outputs.path(name)
        ) and not filesystem.exists(self.spark, checkpoint_path):
            raise FileNotFoundError(
                f"{name} cannot be continued without its checkpoint {checkpoint_path}"
            )
        writer = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_path)
            .foreachBatch(write_batch)
        )
        self._writers.append(
            writer if self.follow else writer.trigger(availableNow=True)
        )

    def run_to_end(self) -> bool:
        """Run the queries, stopping all of them if one fails.

        Return ``True`` once they terminate, or ``False`` if a followed table has a new version to read.
        """
        # Spark never coalesces state store partitions, so size their number to the cores and the batch size.
        defaults = {
            **STATE_STORE_SETTINGS,
            **BATCH_SETTINGS,
            "spark.sql.shuffle.partitions": str(self._partitions),
        }
        queries = []
        try:
            with _query_start_lock, _temporary_defaults(self.spark, defaults):
                for writer in self._writers:
                    queries.append(writer.start())
            while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
                if self.follow and any(
                    table.current_folders() != known_folders
                    for table, known_folders in self._versions_read
                ):
                    return False
            return True
        finally:
            for query in queries:
                query.stop()

    def _read_stored(self, table: VersionedTable, name: str) -> DataFrame:
        """Stream a versioned table, listing committed versions explicitly so that uncommitted files are never read."""
        folders = table.current_folders()
        markers = [
            filesystem.join(folder, COMPLETE_MARKER)
            for folder in (folders[0], *table.removals(folders))
        ]
        self._require_same_source(
            name,
            " ".join(
                filesystem.get_file_signature(self.spark, marker) for marker in markers
            ),
        )
        self._versions_read.append((table, folders))
        version_names = ",".join(folder.rpartition("/")[2] for folder in folders)
        stream_df = self._read_files(
            filesystem.join(table.path, f"{{{version_names}}}"), name, **READ_OPTIONS
        )
        return table.without_removed(stream_df, folders)

    def _read_files(self, path: str, name: str, **options: str) -> DataFrame:
        existing_df = (
            self.spark.read.schema(INPUT_TABLES[name]).options(**options).parquet(path)
        )
        if num_files := len(existing_df.inputFiles()):
            select_declared_columns(
                self.spark.read.options(**options).parquet(path), name
            )
        files_per_batch = min(
            max(math.ceil(num_files / self.batches), 1), MAX_FILES_PER_BATCH
        )
        self._partitions = max(
            self._partitions,
            min(files_per_batch, estimate_size_bytes(existing_df) // 2**20),
        )
        reader = self.spark.readStream.schema(INPUT_TABLES[name]).options(**options)
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", _MAX_FILE_AGE)
            .parquet(path)
        )

    def _require_same_source(self, name: str, signature: str) -> None:
        digest_folder = self.outputs.path(f"sources/{name}")
        digest = hashlib.sha256(signature.encode()).hexdigest()
        recorded_digests = filesystem.list_child_names(self.spark, digest_folder)
        if not recorded_digests:
            filesystem.create_marker(self.spark, filesystem.join(digest_folder, digest))
        elif recorded_digests != [digest]:
            raise SourceReplacedError(
                f"{name} has changed other than by additions; stream it to a new output folder"
            )


def iter_stream_runs(
    spark: SparkSession,
    output_dir: str | None,
    batches: int = DEFAULT_NUM_BATCHES,
    follow: bool = False,
) -> Iterator[StreamRun]:
    """Yield a ``StreamRun`` for the loop body to register its queries on, then run them.

    The loop body executes once, and again whenever a followed versioned table is appended to.
    """
    outputs = Outputs(spark, output_dir)
    is_finished = False
    while not is_finished:
        yield (run := StreamRun(outputs, batches, follow))
        is_finished = run.run_to_end()


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings not already set on the session. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
