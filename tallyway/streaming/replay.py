"""Read directories as streams and replay stored tables through streaming jobs."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx, unix_micros
from pyspark.sql.types import StructType

from tallyway import filesystem
from tallyway.plans.scratch import new_scratch_path
from tallyway.sources.tables import repartition_small_scan
from tallyway.streaming.job import StreamJob


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in `folder` or its subdirectories, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    ).parquet(folder)


def replay(df: DataFrame, batches: int = 3) -> Iterator[DataFrame]:
    """Replay a table into a new directory in `arrived_at` order, yielding a stream over it after each batch.

    Batches are roughly equal in size and may contain any number of files. Rows with the same `arrived_at`
    stay in the same batch.
    """
    spark = df.sparkSession
    staging_dir = new_scratch_path(spark, "waiting")
    input_dir = new_scratch_path(spark, "inbox")
    arrival_micros = unix_micros("arrived_at")
    boundaries = df.agg(
        percentile_approx(arrival_micros, [i / batches for i in range(1, batches + 1)])
    ).first()[0]
    batch_column = sum(
        (
            (arrival_micros > boundary).cast("int")
            for boundary in (boundaries or [])[:-1]
        ),
        lit(0),
    )
    batched_df = repartition_small_scan(df, "arrived_at", long_rows=True).withColumn(
        "part", batch_column
    )
    batched_df.write.partitionBy("part").parquet(staging_dir)
    for batch_index in range(batches):
        if filesystem.exists(spark, f"{staging_dir}/part={batch_index}"):
            filesystem.move(
                spark, f"{staging_dir}/part={batch_index}", f"{input_dir}/{batch_index}"
            )
            yield read_parquet_stream(spark, input_dir, df.schema)


def backfill(
    job: StreamJob,
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Replay a table through a job, stopping and resuming it after each batch, and return the job's result.

    `transform` converts the replayed stream to the job's expected input. The state partition count scales with
    the table.
    """
    partitions = max(
        job.spark.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    )
    for stream_df in replay(df):
        job.run(transform(stream_df) if transform else stream_df, partitions=partitions)
    return job.result()
