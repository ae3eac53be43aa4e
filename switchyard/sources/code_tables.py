"""Tab-separated code lists (province and rejection reason codes).

The lists ship as two-column text files, code then description, with an
optional header line.  Codes are read as text so leading zeros survive.  A line
without a code is kept with a null code, so that a broken list shows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CODE_TABLE_SCHEMA = T.StructType(
    [T.StructField("code", T.StringType(), True), T.StructField("description", T.StringType(), True)]
)


def code_table(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Read a tab-separated code list into ``code, description`` rows."""
    df = (
        spark.read.option("sep", "\t")
        .option("header", str(header).lower())
        .option("encoding", "UTF-8")
        .schema(CODE_TABLE_SCHEMA)
        .csv(path)
    )
    return df.select(F.nullif(F.trim("code"), F.lit("")).alias("code"), F.trim("description").alias("description"))


def code_rows(lines: DataFrame, *kept: Column, line: str = "line") -> DataFrame:
    """``code, description`` of lines held in a table, after the columns ``kept``; empty lines are left out."""
    part = lambda n: F.trim(F.get(F.split(line, "\t"), F.lit(n)))
    return lines.where(F.trim(line) != "").select(*kept, F.nullif(part(0), F.lit("")).alias("code"), part(1).alias("description"))
