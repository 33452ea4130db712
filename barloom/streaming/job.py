"""Base class for streaming jobs: file source, checkpointing and idempotent micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barloom.plans.scratch import scratch_path, scratch_scope
from barloom.schema import TABLE_SCHEMAS, Keys
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.parquet import save_parquet
from barloom.sources.tables import write_table

# State is unbounded without a watermark, so keep it on disk and checkpoint it incrementally.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_BATCH_COLUMN = "batch_no"


class StreamJob(ABC):
    """Streams Parquet files from an input directory and maintains output tables under `folder`.

    Spark may retry a micro-batch after a failure. To stay idempotent, every write is versioned by
    batch ID, and each batch reads the job's tables as they were before that ID.
    """

    source_table: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self) -> None:
        """Write any initial data that the first micro-batch needs. Called before every start."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before the `foreachBatch` sink."""
        return stream_df

    @abstractmethod
    def save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one transformed micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output table as of the last completed micro-batch."""

    def start(
        self,
        input_dir: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. `1 minute`), else `availableNow`."""
        self.prepare()
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[self.source_table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = (
            self.transform(reader.parquet(input_dir))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        with _streaming_defaults(self.spark, keeps_running=every is not None):
            return writer.start()

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(input_dir, files_per_batch=files_per_batch).awaitTermination()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.save_batch(batch_df, batch_id)

    def _keyed_table(self, name: str, keys: Keys) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", keys)

    def _append(self, name: str, df: DataFrame, batch_id: int) -> DataFrame:
        return write_table(df, f"{self.folder}/{name}/{_BATCH_COLUMN}={batch_id}")

    def _appended(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}").drop(_BATCH_COLUMN)

    def _detached(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a stateful micro-batch so that later actions don't repeat state updates."""
        path = scratch_path(self.spark, "batch")
        save_parquet(batch_df, path)
        return self.spark.read.schema(batch_df.schema).parquet(path)


def filter_to_batch_symbols(batch_df: DataFrame, df: DataFrame) -> DataFrame:
    """Return the rows of `df` whose symbol appears in the micro-batch."""
    return df.join(batch_df.select("symbol").distinct(), "symbol", "semi")


@contextmanager
def _streaming_defaults(spark: SparkSession, keeps_running: bool) -> Iterator[None]:
    """Temporarily apply defaults for unset configs; a query copies them when it starts."""
    defaults = dict(_STATE_DEFAULTS)
    sc = spark.sparkContext
    if not keeps_running:
        # An `availableNow` job should not leave its state stores loaded on the executors.
        defaults["spark.sql.streaming.stateStore.unloadOnCommit"] = "true"
    if sc.master.startswith("local"):
        # State partitions are never coalesced, and Spark's default of 200 overloads one machine.
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
