"""Reading the raw switching exports.

``load_tables`` binds one folder of exports (one Parquet dataset per table)
to a :class:`SwitchingTables` bundle.  Each table is read with its fixed
schema, so Catalyst can prune columns and push filters into the scan.  The
growing tables may carry exact repeats of a row; ``clean`` and the
``cases``, ``headers`` and ``details`` accessors drop them after the
query's own filters and column choice, so the optimiser still pushes both
into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from switchyard import schemas


class SchemaMismatch(ValueError):
    """A table's stored schema differs from the fixed export schema."""


def _same_shape(actual: T.DataType, expected: T.DataType) -> bool:
    if isinstance(expected, T.StructType):
        if not isinstance(actual, T.StructType) or len(actual.fields) != len(expected.fields):
            return False
        return all(
            a.name == e.name and _same_shape(a.dataType, e.dataType)
            for a, e in zip(actual.fields, expected.fields)
        )
    if isinstance(expected, T.ArrayType):
        return isinstance(actual, T.ArrayType) and _same_shape(actual.elementType, expected.elementType)
    return actual == expected


def read_table(spark: SparkSession, path: str, name: str, strict: bool = False) -> DataFrame:
    """Read one export with its fixed schema; with ``strict`` compare the stored schema first."""
    schema = (schemas.TABLES | schemas.OPTIONAL_TABLES)[name][0]
    location = f"{path.rstrip('/')}/{name}.parquet"
    if strict:
        stored = spark.read.parquet(location).schema
        if not _same_shape(stored, schema):
            raise SchemaMismatch(
                f"{name}: stored schema {stored.simpleString()} "
                f"differs from {schema.simpleString()}"
            )
    return spark.read.schema(schema).parquet(location)


@dataclass
class SwitchingTables:
    """The raw exports of one folder, read lazily, plus repeat-free views."""

    spark: SparkSession
    path: str
    strict: bool = False
    _frames: dict = field(default_factory=dict, repr=False)

    def raw(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.path, name, self.strict)
        return self._frames[name]

    def clean(self, name: str, *columns: str, where=None, by: str | None = None) -> DataFrame:
        """Rows of ``name`` matching ``where`` with exact repeats removed, restricted to ``columns`` if given.

        The filter is applied before the de-duplication: copies of a row
        agree on every column, so the result is the same, and the filter
        then reaches the Parquet scan instead of waiting above a shuffle.
        """
        _, key, may_repeat = (schemas.TABLES | schemas.OPTIONAL_TABLES)[name]
        df = self.raw(name)
        if where is not None:
            df = df.filter(where)
        if columns:
            df = df.select(key, *[c for c in columns if c != key])
        if not may_repeat:
            return df
        # Copies of a row are equal in every column, so distinct rows over
        # the selected columns (the id among them) are the rows by id; a
        # hash aggregate on all columns avoids the sort that keeping the
        # first value of each text column would need.  The rows are
        # shuffled on ``by`` (default: the id), which the distinct accepts
        # as it is, so a following join or grouping on ``by`` shuffles no
        # more.
        return df.repartition(by or key).distinct()

    # The reference tables never repeat rows.
    provinces = property(lambda self: self.raw("provinces"))
    municipalities = property(lambda self: self.raw("municipalities"))
    tariffs = property(lambda self: self.raw("tariffs"))
    distributors = property(lambda self: self.raw("distributors"))
    processes = property(lambda self: self.raw("processes"))
    reject_reasons = property(lambda self: self.raw("reject_reasons"))
    contracts = property(lambda self: self.raw("contracts"))
    contract_versions = property(lambda self: self.raw("contract_versions"))
    supply_points = property(lambda self: self.raw("supply_points"))

    def cases(self, *columns: str, where=None, by: str | None = None) -> DataFrame:
        return self.clean("switch_cases", *columns, where=where, by=by)

    def headers(self, *columns: str, where=None, by: str | None = None) -> DataFrame:
        return self.clean("step_headers", *columns, where=where, by=by)

    def details(self, *columns: str, where=None, by: str | None = None) -> DataFrame:
        return self.clean("step_details", *columns, where=where, by=by)

    def visits(self, *columns: str, where=None, by: str | None = None) -> DataFrame:
        return self.clean("intervention_steps", *columns, where=where, by=by)


def load_tables(spark: SparkSession, path: str, strict: bool = False) -> SwitchingTables:
    """Bind the exports under ``path`` (``<path>/<table>.parquet``)."""
    return SwitchingTables(spark, path, strict)
