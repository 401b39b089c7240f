"""Read CRM response pages from JSON, and write records and reports as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, posexplode

from marketloop import schemas
from marketloop.operators.ordering import with_row_number

PAGE_SCHEMA = f"value array<struct<{schemas.CRM_OPPORTUNITIES_SCHEMA}>>"


def read_crm_pages(
    spark: SparkSession, folder: str, page_per_file: bool = False, numbered: bool = True
) -> DataFrame:
    """Read the records in the ``value`` array of CRM response pages, stored one page per line or per file.

    A malformed page fails the read instead of silently dropping its records. Use ``numbered=False`` for records
    without a ``seq``; it is then generated from the file name, page and position within the page.
    """
    pages_df = spark.read.schema(PAGE_SCHEMA).json(
        folder, multiLine=page_per_file, mode="FAILFAST"
    )
    if numbered:
        return pages_df.select(inline("value"))
    page_expr = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id() AS line) AS page"
    records_df = pages_df.selectExpr(page_expr, "value").select(
        "page", posexplode("value").alias("place", "record")
    )
    numbered_df = with_row_number(records_df, ["page", "place"], "seq")
    return numbered_df.select(
        col("record").withField("seq", col("seq")).alias("record")
    ).select("record.*")


def write_json(df: DataFrame, folder: str) -> None:
    """Write a DataFrame to a new folder as JSON Lines, keeping null fields and formatting timestamps in UTC."""
    df.write.option("timeZone", "UTC").json(folder, ignoreNullFields=False)
