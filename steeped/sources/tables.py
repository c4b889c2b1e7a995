"""Stored tables: one Parquet folder (or file) per table, ``<root>/<name>.parquet``.

Reads always apply the declared schema, so a file that drifted from it is an
error rather than a silent NULL column.  Writes never overwrite files that the
written DataFrame still reads: a replacement is checkpointed first.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException, PySparkException as SparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steeped import schema as S


class SchemaMismatch(ValueError):
    """A stored file's columns differ from the table's declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _shape(struct) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in struct.fields]


# A value near the lower end of each type.  It stands in for the column in files that lack it.
_STAND_INS = {
    "bigint": "-9223372036854775807L",
    "int": "-2147483647",
    "string": "'\u0001no such column\u0001'",
    "timestamp_ntz": "TIMESTAMP_NTZ'0001-01-01 00:00:00.000001'",
}


def _stand_in(field: T.StructField) -> str:
    kind = field.dataType
    if isinstance(kind, T.DecimalType):
        return f"CAST(-{'9' * (kind.precision - kind.scale)}.{'9' * kind.scale} AS {kind.simpleString()})"
    return _STAND_INS[kind.simpleString()]


def _file_lacking_columns(spark: SparkSession, path: str, declared: T.StructType) -> tuple[str, list[str]] | None:
    """A file with rows but without some declared column, and the columns that it lacks.

    Spark fills a column that a file lacks with the column's default, so the
    scan asks for rows that hold a default no real row is likely to hold.
    The filter is pushed down: files that have all columns are skipped by
    their footers' statistics.  A file that does hold such a value is cleared
    by its own schema.
    """
    defaults = {f.name: _stand_in(f) for f in declared}
    filled = T.StructType([T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": defaults[f.name]}) for f in declared])
    is_filled = reduce(or_, [F.col(name) == F.expr(value) for name, value in defaults.items()])
    suspects = spark.read.schema(filled).parquet(path).where(is_filled).select("_metadata.file_path").distinct()
    for (file,) in suspects.toLocalIterator():
        lacking = sorted(set(declared.fieldNames()) - set(spark.read.parquet(file).columns))
        if lacking:
            return file, lacking
    return None


# Paths whose stored schema was already checked.  Writing a table through this module checks it again.
_CHECKED: set[str] = set()


def read_table(spark: SparkSession, root: str, name: str, declared=None) -> DataFrame:
    """Scan a stored table with its declared schema, every stored row once per copy.

    The columns and types of all its files together are compared with the
    declared ones, by Spark's executors; any difference, and any file that
    lacks a column, raises ``SchemaMismatch``.  A path is checked once per process and after each write.
    """
    declared = declared if declared is not None else S.TABLES[name]
    path = table_path(root, name)
    if path not in _CHECKED:
        try:
            stored = spark.read.option("mergeSchema", "true").parquet(path).schema
        except SparkException as error:
            if error.getCondition() != "CANNOT_MERGE_SCHEMAS":
                raise
            raise SchemaMismatch(f"{path}: its files differ in their columns' types") from error
        if _shape(stored) != _shape(declared):
            raise SchemaMismatch(f"{path}: stored {_shape(stored)} != declared {_shape(declared)}")
        incomplete = _file_lacking_columns(spark, path, declared)
        if incomplete:
            raise SchemaMismatch(f"{incomplete[0]} lacks {', '.join(incomplete[1])}")
        _CHECKED.add(path)
    return spark.read.schema(declared).parquet(path)


def read_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    try:
        spark.read.parquet(table_path(root, name)).schema
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def table_is_empty(spark: SparkSession, root: str, name: str) -> bool:
    return read_table(spark, root, name).isEmpty()


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], S.TABLES[name])


def create_tables(spark: SparkSession, root: str, names: Iterable[str] = tuple(S.MODEL_TABLES)) -> list[str]:
    """Create, empty and typed, whichever of the named tables are missing; returns those created."""
    created = []
    for name in names:
        if not table_exists(spark, root, name):
            _CHECKED.discard(table_path(root, name))
            empty_table(spark, name).write.mode("ignore").parquet(table_path(root, name))
            created.append(name)
    return created


def drop_tables(spark: SparkSession, root: str, names: Iterable[str] = tuple(S.MODEL_TABLES)) -> None:
    """Drop the named tables' rows by overwriting each with an empty typed table.

    The library deletes no folders: Spark's overwrite replaces the table's
    files.  Together with ``create_tables`` this is the drop-and-create of a
    schema reset.
    """
    for name in names:
        _CHECKED.discard(table_path(root, name))
        empty_table(spark, name).write.mode("overwrite").parquet(table_path(root, name))


def append_table(df: DataFrame, root: str, name: str) -> None:
    """Add the rows of ``df`` as new files of the table; existing files are untouched."""
    _CHECKED.discard(table_path(root, name))
    df.select(*S.TABLES[name].fieldNames()).write.mode("append").parquet(table_path(root, name))


def replace_table(df: DataFrame, root: str, name: str) -> None:
    """Replace a table's rows with ``df``, even when ``df`` is computed from that table.

    ``df`` is first written to the shared checkpoint folder, so the overwrite
    never deletes files the new rows are still read from.
    """
    from steeped.session import materialize

    frozen = materialize(df.select(*S.TABLES[name].fieldNames()), f"{name}-next")
    _CHECKED.discard(table_path(root, name))
    frozen.write.mode("overwrite").parquet(table_path(root, name))


def write_table(df: DataFrame, root: str, name: str) -> None:
    """Write a table that does not exist yet (or is not read by ``df``)."""
    _CHECKED.discard(table_path(root, name))
    df.select(*S.TABLES[name].fieldNames()).write.mode("overwrite").parquet(table_path(root, name))
