"""Helpers for reading file streams and running micro-batch jobs against the warehouse."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from alicerce.sources.files import Location
from alicerce.sources.scratch import materialize, scratch_scope
from alicerce.sources.warehouse import Warehouse

# Cap the micro-batch size so that little work is lost if a job stops partway through a backlog.
MAX_BYTES_PER_BATCH = 16 * 2**30

_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream with an explicit schema."""
    if Location(spark, path).is_file():
        # The file source only accepts directories and globs, so match a single file with a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    # By default, the source ignores files more than a week older than the latest file it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(path)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its micro-batch handler.

    ``handle`` receives the batch and a label that is stable when the batch is replayed after a
    restart. The checkpoint is stored in the warehouse to keep it with the tables it tracks.
    """

    warehouse: Warehouse
    name: str
    stream: DataFrame
    handle: Callable[[DataFrame, str], object]
    output_mode: str = "append"

    def drain(self) -> None:
        """Process all data that has arrived since the last run, then return."""
        self._start(availableNow=True).awaitTermination()

    def follow(self, interval: str) -> StreamingQuery:
        """Start a query that polls for new files every ``interval``, e.g. ``"1 minute"``."""
        return self._start(processingTime=interval)

    def _handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Materialize the batch and pass it to ``handle``.

        Materializing ensures state is updated only once, even if the handler rereads the batch.
        The handler uses the warehouse's session because a stateful stream's own session disables
        adaptive query execution (AQE), and therefore skew handling.
        """
        with scratch_scope():
            self.handle(
                materialize(batch, self.warehouse.spark), f"{self.name}#{batch_id}"
            )

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        with _use_state_store_defaults(self.stream.sparkSession):
            return (
                self.stream.writeStream.outputMode(self.output_mode)
                .option(
                    "checkpointLocation",
                    f"{self.warehouse.root}/checkpoints/{self.name}",
                )
                .foreachBatch(self._handle_batch)
                .trigger(**trigger)
                .start()
            )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs while a query starts.

    State is never evicted, so it is stored on disk with RocksDB. The state partition count is fixed
    on the first run. It defaults to one per core, and to at least Spark's default of 200 on a
    cluster, which may scale out later.
    """
    sc = spark.sparkContext
    min_partitions = 1 if sc.master.startswith("local") else 200
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE,
        "spark.sql.shuffle.partitions": str(max(sc.defaultParallelism, min_partitions)),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
