"""Single-file outputs on a Hadoop-compatible file system.

Spark writes a folder of part files.  A report that must be one named file
is written to a scratch folder beside the target and its single part file is
then renamed into place, so a reader never sees a half-written report.  An
existing target is never replaced (the caller picks a new sequence number,
or a restarted backfill skips it); only the scratch folder made by the same
call is removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def promote_part_files(spark: SparkSession, folder: str, targets: dict[str, str]) -> None:
    """Rename the one part file under each ``folder/<sub>`` to ``targets[sub]``."""
    fs, root = _fs(spark, folder)
    jvm = spark._jvm
    for sub, target in targets.items():
        src_dir = jvm.org.apache.hadoop.fs.Path(root, sub) if sub else root
        parts = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file under {src_dir}, found {len(parts)}")
        dst = jvm.org.apache.hadoop.fs.Path(target)
        if fs.exists(dst):
            raise FileExistsError(f"{dst} already exists; choose another name or sequence number")
        fs.mkdirs(dst.getParent())
        if not fs.rename(parts[0], dst):
            raise RuntimeError(f"could not move {parts[0]} to {dst}")


def remove_own_scratch(spark: SparkSession, folder: str) -> None:
    fs, p = _fs(spark, folder)
    if fs.exists(p):
        fs.delete(p, True)


def scratch_beside(target_dir: str) -> str:
    return f"{target_dir.rstrip('/')}/_scratch-{uuid.uuid4().hex}"


def write_single_text(df: DataFrame, target: str, scratch: str) -> None:
    """Write the one-column, already ordered ``df`` as the single text file ``target``."""
    spark = df.sparkSession
    df.coalesce(1).write.mode("overwrite").text(scratch)
    promote_part_files(spark, scratch, {"": target})
    remove_own_scratch(spark, scratch)


def write_single_tsv(df: DataFrame, target: str, scratch: str, order: list) -> None:
    """Write ``df``, sorted by ``order``, as one tab-separated file with a header line."""
    spark = df.sparkSession
    (
        df.repartition(1)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("sep", "\t")
        .option("header", "true")
        .option("encoding", "UTF-8")
        .csv(scratch)
    )
    promote_part_files(spark, scratch, {"": target})
    remove_own_scratch(spark, scratch)
