"""Step counts per step name and month, kept up to date by a stream.

Step detail rows are read as they arrive.  Exact repeats are dropped by
``detail_id`` across the whole stream (also when the copies arrive in
different files), so a row counts once however often it is delivered.  Rows
for any past month are accepted: there is no watermark, and a late row
simply updates its month's count.

The running result (one row per step name and month) is small -- step names
times months -- so each micro-batch rewrites it whole.  The checkpoint
records the stream's progress and state; after a stop the stream resumes
from the last committed batch and replays the one in flight, which rewrites
the same result, so no row is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions.scalars import step_name
from switchyard.sources import files
from switchyard.streaming.source import stream_home, stream_table, use_rocksdb_state

RESULT_SCHEMA = "step_name string, month string, n bigint, last_written timestamp_ntz"


def step_counts(details: DataFrame) -> DataFrame:
    """Distinct step rows per step name and creation month, with the latest write time."""
    rows = details.select("detail_id", "process", "step", "created_at", "written_at").dropDuplicates(["detail_id"])
    return rows.groupBy(
        step_name("process", "step").alias("step_name"),
        F.date_format("created_at", "yyyy-MM").alias("month"),
    ).agg(F.count("*").cast("bigint").alias("n"), F.max("written_at").alias("last_written"))


def run_step_counts(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over ``path`` until it has caught up; return the current counts."""
    use_rocksdb_state(spark)
    home = stream_home(spark, "step_counts", path)
    result = f"{home}/result"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    query = (
        step_counts(stream_table(spark, path, "step_details", files_per_batch))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{home}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not files.exists(spark, result):
        return spark.createDataFrame([], RESULT_SCHEMA)
    return spark.read.schema(RESULT_SCHEMA).parquet(result)
