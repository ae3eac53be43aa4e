"""The latest step of every case, kept up to date by a stream.

Step detail rows are read as they arrive and exact repeats dropped by
``detail_id`` across the stream.  A streaming aggregation keeps, for every step
header, the number of its distinct details and the step of the one with the
smallest id.  The headers' own times and cases are joined when the case state is
read, so a detail that arrives before its header is kept and counts as soon as the
header is there.

Each micro-batch emits the headers it changed with their full, cumulative state;
the rows are upserted by appending them to an update log under the batch's id (a
replayed batch rewrites its own entry with the same values).  The newest entry of a
header counts, so after a stop the stream resumes from its checkpoint and the result
stays exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions.scalars import step_name
from switchyard.sources import files
from switchyard.sources.tables import load_tables
from switchyard.streaming.source import stream_home, stream_table, use_rocksdb_state

STATE_SCHEMA = "case_id bigint, last_header_id bigint, last_step string, last_at timestamp_ntz, n_steps bigint"


def header_states(details: DataFrame) -> DataFrame:
    """Per step header: distinct details and the step name of the smallest one (streaming or batch input)."""
    rows = details.select("detail_id", "header_id", "process", "step").dropDuplicates(["detail_id"])
    first = F.min(F.struct("detail_id", step_name("process", "step").alias("step_name"))).alias("first")
    return rows.groupBy("header_id").agg(first, F.count("*").cast("bigint").alias("n_details")).select(
        "header_id", F.col("first.step_name").alias("step_name"), "n_details"
    )


def case_states(states: DataFrame, headers: DataFrame) -> DataFrame:
    """Per case: the step of its latest header that has a detail (ties: the larger id) and its number of details."""
    placed = states.join(headers.select("header_id", "case_id", "created_at"), "header_id")
    latest = F.max(F.struct("created_at", "header_id", "step_name")).alias("last")
    return placed.groupBy("case_id").agg(latest, F.sum("n_details").alias("n_steps")).select(
        "case_id",
        F.col("last.header_id").alias("last_header_id"),
        F.col("last.step_name").alias("last_step"),
        F.col("last.created_at").alias("last_at"),
        "n_steps",
    )


def newest_states(updates: DataFrame) -> DataFrame:
    """The newest logged state of each header."""
    newest = F.max(F.struct("batch_id", "step_name", "n_details")).alias("s")
    return updates.groupBy("header_id").agg(newest).select("header_id", "s.step_name", "s.n_details")


def run_case_state(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over ``path`` until it has caught up; return the case state table."""
    use_rocksdb_state(spark)
    home = stream_home(spark, "header_state", path)
    log = f"{home}/updates"
    headers = load_tables(spark, path).headers("case_id", "created_at")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")

    query = (
        header_states(stream_table(spark, path, "step_details", files_per_batch))
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{home}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not files.exists(spark, log):
        return spark.createDataFrame([], STATE_SCHEMA)
    return case_states(newest_states(spark.read.parquet(log)), headers)
