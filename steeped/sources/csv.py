"""CSV interchange: raw menu files and staging files of a batch load.

Menus are read as text with every header column they have, so cleaning can
decide what each cell means.  File order matters (product ids are line
positions), so each row keeps its file, split offset and position within the
split, and ``source_pos`` is a distributed dense numbering over those.
Staging files are read strictly: typed by position, the header checked, and
any value that does not parse fails the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steeped import schema as S
from steeped.operators.sequence import assign_dense_ids
from steeped.session import materialize

# Reader options that keep cells exactly as written: no trimming, empty
# fields, quoted or not, as NULL.
_TEXT_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
}


# A quoted cell that begins and ends on the same line.
_WHOLE_QUOTED_CELL = r'(?<![^,])"(?:[^"\\]++|\\.|"")*+"(?![^,])'


def has_line_breaks_in_cells(spark: SparkSession, path: str) -> bool:
    """Whether some line has a quote outside of its whole quoted cells, as a cell with a line break leaves one."""
    rest = F.regexp_replace("value", _WHOLE_QUOTED_CELL, "")
    return not spark.read.text(path).where(F.col("value").contains('"') & rest.contains('"')).isEmpty()


def read_menu_csv(spark: SparkSession, path: str, multiline: bool | None = None) -> DataFrame:
    """Read a headed menu CSV with whatever columns it has, as strings, in file order.

    ``multiline`` lets quoted cells hold CR and LF; such files are read one
    task per file.  Without it, large files are split, and the split offset
    keeps rows in order.  By default, the files are scanned for such cells.
    """
    if multiline is None:
        multiline = has_line_breaks_in_cells(spark, path)
    raw = (
        spark.read.options(**_TEXT_OPTIONS)
        .option("multiLine", "true" if multiline else "false")
        .csv(path)
    )
    located = raw.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"),
    )
    numbered = assign_dense_ids(located, ["_file", "_block", "_line"], id_col="source_pos")
    cols = [c for c in raw.columns]
    return numbered.select("source_pos", *cols)


def write_stage_csv(df: DataFrame, path: str) -> None:
    """Write rows as UTF-8 CSV files, each with one header line.

    Timestamps are written to the second, money with exactly two decimals and
    no thousands separators; NULL is an empty field; strings are not trimmed.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        elif isinstance(f.dataType, T.DecimalType):
            c = c.cast(T.DecimalType(38, f.dataType.scale)).cast("string")
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    (
        df.select(*cols)
        .write.mode("overwrite")
        .options(header="true", nullValue="", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV files back as text columns, exactly as written."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return spark.read.schema(schema).options(**_TEXT_OPTIONS).csv(path)


def read_stage_csv(spark: SparkSession, path: str, stage: str = "staged_order_items") -> DataFrame:
    """Bulk-load a staging CSV into the typed columns of the table or staging file ``stage``, bound by position.

    The header must name the columns in order, and any non-empty field that
    does not parse as its type fails the load; empty fields become NULL.  The
    typed rows are written once, since a query that reads some of the columns
    would leave the others unparsed.
    """
    typed = (
        spark.read.schema((S.TABLES | S.STAGE_FILES)[stage])
        .options(header="true", mode="FAILFAST", enforceSchema="false", nullValue="")
        .csv(path)
    )
    return materialize(typed, "stage-csv")
