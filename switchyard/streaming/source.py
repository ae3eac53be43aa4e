"""Streaming reads of the step exports and the places streams keep their state.

New step rows land as new Parquet files in the step details folder; a file
stream source picks up each file once.  A table exported as a single file
is streamed from its folder with a file-name filter.

Every stream keeps its progress (offsets and operator state) under the
shared folder the cluster names in ``spark.checkpoint.dir``, in a subfolder
derived from the job and its source, so a stopped stream restarts where it
left off.  Operator state lives in the RocksDB state store, which spills to
local disk and snapshots to the checkpoint, so de-duplication state of any
size fits.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from switchyard import schemas
from switchyard.session import checkpoint_dir
from switchyard.sources import files

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"


def stream_table(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """``<path>/<name>.parquet`` as a stream with the table's fixed schema."""
    schema = schemas.TABLES[name][0]
    location = f"{path.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_dir(spark, location):
        return reader.parquet(location)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(path.rstrip("/"))


def stream_home(spark: SparkSession, job: str, source: str) -> str:
    """Checkpoint and output folder of ``job`` reading ``source``."""
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{job}-{digest}"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a store."""
    current = spark.conf.get(STATE_STORE_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB)
