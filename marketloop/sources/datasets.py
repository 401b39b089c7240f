"""Helpers for reading Parquet input tables and building small DataFrames for job reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketloop import schemas


def to_struct_type(schema: StructType | str) -> StructType:
    """Parse a DDL string into a ``StructType``, or return an existing ``StructType`` unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def dataset_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the named table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, using its declared schema if it has one."""
    reader = (
        spark.read.schema(schemas.SCHEMAS_BY_TABLE[name])
        if name in schemas.SCHEMAS_BY_TABLE
        else spark.read
    )
    return reader.parquet(dataset_path(data_dir, name))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as one status row per table, without using Python workers."""
    struct_type = to_struct_type(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
