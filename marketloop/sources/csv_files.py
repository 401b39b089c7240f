"""Lossless reading and writing of UTF-8 CSV files with a header row."""

from __future__ import annotations

import csv
import io
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_csv,
    lit,
    raise_error,
    udf,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from marketloop.operators.ordering import with_row_number
from marketloop.session import run_concurrently
from marketloop.sources import files
from marketloop.sources.csv_ranges import split_records
from marketloop.sources.datasets import to_struct_type, create_local_df

# Escape quotes by doubling them, treat backslashes as literals and preserve whitespace in fields.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# By default, the reader parses a quoted empty field as null and treats NUL as an escape character.
# The null sentinel uses Unicode noncharacters, which are reserved for internal use.
LOSSLESS_READ_OPTIONS = {"nullValue": "\uffff\ufffe", "charToEscapeQuoteEscaping": '"'}

PRECISE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSxxx"

# Strings that represent a missing number, date or timestamp in exports.
MISSING_VALUES = ("", "None")

# Headers of up to this many files are read on the driver, without launching a Spark job.
FEW_FILES = 256

SPLIT_BYTES = 32 << 20

# Gzip files are not splittable, so cap the number of records per file.
COMPRESSION_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 1_000_000,
}


def write_csv(
    df: DataFrame,
    folder: str,
    null_value: str = "",
    timestamp_format: str = PRECISE_TIMESTAMP_FORMAT,
    compressed: bool = False,
) -> int:
    """Write CSV files with headers and UTC timestamps to a new folder and return the row count.

    Use :func:`read_compressed` to read files written with ``compressed=True``.
    """
    observation = Observation()
    options = {**CSV_OPTIONS, **(COMPRESSION_OPTIONS if compressed else {})}
    writer = df.observe(observation, expr("count(*) AS rows")).write.options(
        **options, timeZone="UTC"
    )
    writer.csv(
        folder, lineSep="\n", nullValue=null_value, timestampFormat=timestamp_format
    )
    return observation.get["rows"]


def find_csv_files(
    spark: SparkSession, folder: str, prefix: str = ""
) -> list[files.FileStatus]:
    """List files matching ``<folder>/<prefix>*.csv``, falling back to ``<folder>/<prefix>/*.csv``."""
    glob_prefix = files.escape_glob(f"{folder}/{prefix}")
    return files.list_files(spark, f"{glob_prefix}*.csv") or files.list_files(
        spark, f"{glob_prefix}/*.csv"
    )


def read_csv(
    spark: SparkSession,
    folder: str,
    prefix: str = "",
    multiline: bool = True,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read a dataset's CSV files as string columns, matching columns by name.

    An unquoted empty field is null and a quoted one is ''. Files larger than ``split_bytes`` are read with one task per
    byte range, yielding the same rows; :mod:`marketloop.sources.csv_ranges` finds the record boundaries in an extra pass.
    If no field contains a line break, set ``multiline=False`` to skip that pass.
    """
    return _read_with_position(spark, folder, prefix, multiline, split_bytes).drop(
        "_place"
    )


def read_records(
    spark: SparkSession,
    folder: str,
    prefix: str = "",
    multiline: bool = True,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read like :func:`read_csv`, with a ``line_no`` column that defines the record order.

    If the files have no such column, records are numbered by file name and position within the file.
    """
    raw_df = _read_with_position(spark, folder, prefix, multiline, split_bytes)
    if "line_no" in raw_df.columns:
        return raw_df.withColumn("line_no", col("line_no").cast("bigint")).drop(
            "_place"
        )
    return with_row_number(raw_df, ["_place"], "line_no").drop("_place")


def read_typed(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read an export and cast it to ``schema``. Strings are unchanged; a value that cannot be cast raises an error."""
    return read_csv(spark, folder).select(
        [_cast_column(field) for field in to_struct_type(schema)]
    )


def read_compressed(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read like :func:`read_typed`, from compressed files that :func:`write_csv` wrote with exactly this schema."""
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(schema.names)
    return _scan_csv(spark, header.getvalue(), [folder], multiline=True).select(
        [_cast_column(field) for field in schema]
    )


def _read_with_position(
    spark: SparkSession, folder: str, prefix: str, multiline: bool, split_bytes: int
) -> DataFrame:
    """Scan files separately for each distinct header, since Spark would apply one file's column order to all."""
    files_by_path = {file.path: file for file in find_csv_files(spark, folder, prefix)}
    paths_by_header = defaultdict(list)
    for path, header in _read_headers(spark, list(files_by_path)):
        if header:
            paths_by_header[header.removeprefix("\ufeff")].append(path)
    if not paths_by_header:
        raise FileNotFoundError(f"No headed CSV file matches {folder}/{prefix}*.csv")

    dfs = []
    for header, paths in paths_by_header.items():
        large_files = [
            files_by_path[path]
            for path in paths
            if files_by_path[path].size > split_bytes
        ]
        if large_files and multiline and header.endswith("\n"):
            records_df, unsplittable_paths = split_records(
                spark, large_files, header, split_bytes
            )
            dfs.append(_parse_records(records_df, header))
            paths = [
                path
                for path in paths
                if files_by_path[path].size <= split_bytes or path in unsplittable_paths
            ]
        if paths:
            dfs.append(_scan_csv(spark, header, paths, multiline))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _read_headers(
    spark: SparkSession, paths: Sequence[str]
) -> Iterable[tuple[str, str]]:
    """Return (path, first line) pairs for files in one folder, reading on executors when there are many files."""
    if len(paths) <= FEW_FILES:
        return zip(
            paths, run_concurrently(spark, partial(files.first_line, spark), paths)
        )
    filesystem, folder = files.resolve_arrow_path(spark, paths[0].rpartition("/")[0])

    @udf("string", useArrow=True)
    def read_header(path):
        with filesystem.open_input_stream(
            f"{folder}/{path.rpartition('/')[2]}"
        ) as stream:
            return io.TextIOWrapper(stream, "utf-8", "replace", newline="").readline()

    paths_df = create_local_df(spark, zip(paths), "path string").repartition(
        spark.sparkContext.defaultParallelism
    )
    return paths_df.select("path", read_header("path")).collect()


def _schema_from_header(header: str) -> StructType:
    return StructType(
        [
            StructField(name, StringType())
            for name in next(csv.reader([header.rstrip("\r\n")]))
        ]
    )


def _parse_records(records_df: DataFrame, header: str) -> DataFrame:
    """Parse raw records, padding both ends with a dummy field because the parser special-cases the ends of its input."""
    options = {
        name: str(value)
        for name, value in {
            **CSV_OPTIONS,
            **LOSSLESS_READ_OPTIONS,
            "header": False,
        }.items()
    }
    padded_schema = _schema_from_header(f"_before,{header}").add("_after", StringType())
    parsed = from_csv(
        expr("'0,' || string(record) || ','"), padded_schema.toDDL(), options
    )
    position = expr(
        "struct(uri AS file_path, start AS file_block_start, 0L AS record) AS _place"
    )
    return (
        records_df.select(parsed.alias("cells"), position)
        .select("cells.*", "_place")
        .drop("_before", "_after")
    )


def _scan_csv(
    spark: SparkSession, header: str, paths: Sequence[str], multiline: bool
) -> DataFrame:
    stripped_header = header.rstrip("\r\n")
    reader = spark.read.schema(_schema_from_header(header)).options(
        **CSV_OPTIONS, **LOSSLESS_READ_OPTIONS
    )
    if multiline:
        reader = reader.options(
            multiLine=True, lineSep=header[len(stripped_header) :] or "\n"
        )
    position_expr = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id() AS record)"
    return reader.csv([files.escape_glob(path) for path in paths]).withColumn(
        "_place", expr(position_expr)
    )


def _cast_column(field: StructField) -> Column:
    column = col(field.name)
    if isinstance(field.dataType, StringType):
        return column
    normalized = column
    if isinstance(field.dataType, TimestampType):
        normalized = when(
            column.rlike(r"[ T][\d:.]+\z"), concat(column, lit("Z"))
        ).otherwise(column)
    cast_error = raise_error(
        concat(lit(f"{field.name} is not a {field.dataType.simpleString()}: "), column)
    )
    return when(
        ~column.isin(*MISSING_VALUES),
        coalesce(normalized.try_cast(field.dataType), cast_error),
    ).alias(field.name)
