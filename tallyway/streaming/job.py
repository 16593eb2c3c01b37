"""Base classes and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when
from pyspark.sql.streaming import StreamingQuery

from tallyway.functions.times import exceeds_hours_after
from tallyway.plans.ranking import get_first_per_group
from tallyway.plans.scratch import short_lived_tables, stage
from tallyway.session import session_settings
from tallyway.sinks.versioned import AppendTable

MAX_DELAY_HOURS = 24

# Use RocksDB to keep vocabulary-sized state on disk. No job has a watermark, so no-data micro-batches are unneeded.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def deduplicate_batch(
    batch_df: DataFrame, seen_df: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Return the earliest-arriving row for each key in `batch_df` that is not already in `seen_df`."""
    deduplicated_df = get_first_per_group(batch_df, key_columns, "arrived_at")
    staged = stage(
        deduplicated_df,
        seen_df.sparkSession,
        low=F.min(key_columns[0]),
        high=F.max(key_columns[0]),
    )
    # Ids are mostly increasing, so filtering on the batch's id range lets the scan skip nearly all earlier keys.
    seen_in_range_df = seen_df.filter(
        col(key_columns[0]).between(staged.metrics["low"], staged.metrics["high"])
    )
    return staged.rows.join(seen_in_range_df, key_columns, "left_anti")


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and results in one shared directory.

    Spark retries interrupted micro-batches. Each batch is written under a label that a table commits only once,
    which makes writes idempotent and gives exactly-once results.
    """

    output_mode = "append"
    keeps_state = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. Set `keeps_state` if any of them are stateful."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, label: str) -> None:
        """Update the stored results with one micro-batch of `prepare`'s output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(
        self,
        stream_df: DataFrame,
        trigger_interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. It stops after processing all available data unless `trigger_interval` is set.

        `partitions` sets the state partition count, which is fixed on first start. It defaults to the session's
        shuffle partition count.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        settings = {
            name: value
            for name, value in _STREAM_DEFAULTS.items()
            if not self.spark.conf.get(name, None)
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        with session_settings(self.spark, settings):
            return writer.foreachBatch(self._handle).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )

    def run(
        self,
        stream_df: DataFrame,
        trigger_interval: str | None = None,
        partitions: int | None = None,
    ) -> None:
        """Start the job and block until it terminates; see `start`."""
        self.start(stream_df, trigger_interval, partitions).awaitTermination()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_tables():
            # Staging runs the stateful operators exactly once, even if `process` skips or rereads the batch.
            self.process(
                stage(batch_df, self.spark).rows if self.keeps_state else batch_df,
                f"batch-{batch_id}",
            )


class EventTimeStreamJob(StreamJob):
    """Base class for event-time jobs that deduplicate rows and quarantine late or incomplete ones.

    Lateness compares a row's own `arrived_at` with its event time, and duplicates are detected against the stored
    keys of all earlier rows. There is no watermark, so results do not depend on delivery order or batch boundaries.
    """

    schema: str
    row_key: list[str]
    event_time: str
    required: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.set_aside = AppendTable(
            spark, f"{folder}/set_aside", f"{self.schema}, reason string"
        )
        self.seen = AppendTable(
            spark, f"{folder}/seen", ", ".join(f"{name} long" for name in self.row_key)
        )

    @abstractmethod
    def count(self, on_time_df: DataFrame, label: str) -> None:
        """Aggregate one batch of new, on-time rows into the stored results."""

    def process(self, batch_df: DataFrame, label: str) -> None:
        new_df = deduplicate_batch(batch_df, self.seen.read(), self.row_key).withColumn(
            "reason", self._reason()
        )
        self.set_aside.append(new_df.filter(isnotnull("reason")), label)
        self.count(new_df.filter(isnull("reason")), label)
        # Commit the keys last so that a batch retried before this point treats the same rows as new.
        self.seen.append(new_df, label)

    def _reason(self) -> Column:
        null_reasons = (
            when(isnull(name), f"no_{name}")
            for name in (*self.required, self.event_time)
        )
        return coalesce(
            *null_reasons,
            when(
                exceeds_hours_after("arrived_at", self.event_time, MAX_DELAY_HOURS),
                "late",
            ),
        )
