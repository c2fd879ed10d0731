"""File I/O for external tools: spreadsheet-compatible CSV, JSON Lines for browsers, and Parquet."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from stallwatch.cluster import filesystem
from stallwatch.functions import fields, finite_or_null, literal
from stallwatch.sources.schemas import ColumnTypes, to_ddl

# Strings that upstream systems use for null, in addition to an empty field.
NULL_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Multiline files are not splittable and are each read by a single task, so cap their size.
RECORDS_PER_FILE = 1_000_000

# Makes Spark write a ``_SUCCESS`` marker to the output directory when the job commits.
MARK_SUCCESS_CONFIG_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_MAX_HEADER_BYTES = 2**20

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    columns: ColumnTypes,
    *,
    null_tokens: Sequence[str] = (),
    optional: Collection[str] = (),
    multiline: bool = True,
    file_column: str | None = None,
) -> DataFrame:
    """Read a CSV file or directory with headers, using the schema declared in ``columns``.

    Spark applies a CSV schema by position, so fields are read as strings under their header names
    and cast afterwards. Column order and extra columns therefore do not matter. All files in a
    directory must share the same header and line ending. Values that fail to cast become null.

    Args:
        null_tokens: Strings to treat as null. Empty fields are always null.
        optional: Columns to fill with null if missing from the header. Any other missing column
            raises an error.
        multiline: Whether quoted fields may contain line breaks. Disabling it lets Spark split
            a large file across tasks.
        file_column: If set, the name of an added column holding each record's source file name.
    """
    raw_df = scan_csv(spark, path, multiline)
    return cast_fields(raw_df, path, columns, null_tokens, optional, file_column)


def scan_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a CSV file or directory with headers, keeping every column as a string."""
    filesystem.require_paths(spark, [path])
    # Without an explicit lineSep, the parser also normalizes line endings inside quoted fields.
    options = {"lineSep": _detect_line_ending(spark, path)} if multiline else {}
    return spark.read.csv(
        path, multiLine=multiline, enforceSchema=False, **options, **_CSV_DIALECT
    )


def cast_fields(
    raw_df: DataFrame,
    path: str,
    columns: ColumnTypes,
    null_tokens: Sequence[str] = (),
    optional: Collection[str] = (),
    file_column: str | None = None,
) -> DataFrame:
    """Cast ``raw_df``, scanned from ``path``, to the declared schema. See ``read_csv``."""
    source_columns = set(raw_df.columns)
    missing_columns = [
        name for name in columns if name not in source_columns and name not in optional
    ]
    if missing_columns:
        raise ValueError(f"{path} has no column named {', '.join(missing_columns)}")

    select_exprs = {
        name: _parse_field_sql(
            f"`{name}`" if name in source_columns else "string(NULL)",
            dtype,
            null_tokens,
        )
        for name, dtype in columns.items()
    }
    if file_column:
        select_exprs[file_column] = "_metadata.file_name"
    return raw_df.selectExpr(*fields(**select_exprs))


def write_csv(
    rows: DataFrame,
    path: str,
    order_by: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Write ``rows`` to a directory of CSV files with headers, overwriting any previous export.

    With ``order_by``, rows are globally sorted across the part files in file name order. Files
    written with ``compression``, such as ``gzip``, are decompressed automatically on read.
    """
    _build_writer(rows, path, order_by).options(
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS", **_CSV_DIALECT
    ).csv(path, compression=compression)


def write_json(rows: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Write ``rows`` to a directory of JSON Lines files, overwriting any previous export.

    Null fields are included. JSON does not support NaN or infinity, so those are written as null.
    """
    select_exprs = {
        name: (
            finite_or_null(f"`{name}`") if dtype in ("double", "float") else f"`{name}`"
        )
        for name, dtype in rows.dtypes
    }
    _build_writer(rows.selectExpr(*fields(**select_exprs)), path, order_by).json(
        path, ignoreNullFields=False
    )


def read_json(spark: SparkSession, path: str, columns: ColumnTypes) -> DataFrame:
    """Read JSON Lines into the declared ``columns``, keeping each raw line in ``record``."""
    filesystem.require_paths(spark, [path])
    parse_expr = (
        f"from_json(value, {literal(to_ddl(columns))}, map('mode', 'FAILFAST'))"
    )
    lines = spark.read.text(path).selectExpr(*fields(parsed=parse_expr, record="value"))
    return lines.select("parsed.*", "record")


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting any previous export, and read the result back."""
    _build_writer(rows, path, order_by=()).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _detect_line_ending(spark: SparkSession, path: str) -> str:
    """Return the line ending of the header row: LF, CRLF or CR."""
    first_row = (
        spark.read.text(path, lineSep="\n")
        .selectExpr(f"left(value, {_MAX_HEADER_BYTES})")
        .head()
    )
    _, carriage_return, rest = (first_row[0] if first_row else "").partition("\r")
    return "\r" if rest else f"{carriage_return}\n"


def _parse_field_sql(expr: str, dtype: str, null_tokens: Sequence[str]) -> str:
    value = (
        f"if({expr} IN ({', '.join(map(literal, ['', *null_tokens]))}), NULL, {expr})"
    )
    if dtype in ("int", "bigint"):
        # pandas writes integers as floats (1.0) in any column that contains nulls.
        value = f"if(endswith({expr}, '.0'), left({expr}, length({expr}) - 2), {value})"
    return f"try_cast({value} AS {dtype})"


def _build_writer(
    rows: DataFrame, path: str, order_by: Sequence[str]
) -> DataFrameWriter:
    _validate_overwrite_target(rows.sparkSession, path)
    ordered = rows.orderBy(*order_by) if order_by else rows
    options = {"maxRecordsPerFile": RECORDS_PER_FILE, MARK_SUCCESS_CONFIG_KEY: True}
    return ordered.write.mode("overwrite").options(**options)


def _validate_overwrite_target(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` holds anything but a previous export, so a typo cannot cause data loss."""
    fs, hadoop_path = filesystem.resolve(spark, path)
    if not fs.exists(hadoop_path):
        return
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    unexpected_files = [
        name
        for name in names
        if not name.startswith(("part-", "_SUCCESS", "_temporary"))
    ]
    if unexpected_files:
        raise FileExistsError(
            f"{path} holds {unexpected_files[0]}, which is not part of an earlier export"
        )
