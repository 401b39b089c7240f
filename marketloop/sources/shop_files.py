"""File naming and readers for the six CSV datasets that a shop delivers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketloop.sources.csv_files import find_csv_files, read_records


@dataclass(frozen=True)
class ShopFiles:
    """The file name prefix for each dataset."""

    orders: str = "raw_orders"
    items: str = "raw_order_items"
    payments: str = "raw_payments"
    products: str = "raw_products"
    translations: str = "category_translations"
    reviews: str = "raw_reviews"

    def read_catalogue(
        self, spark: SparkSession, folder: str
    ) -> tuple[DataFrame, DataFrame | None]:
        """Read the raw products and category translations from a folder. Translations are None if absent."""
        translation_files = find_csv_files(spark, folder, self.translations)
        translations_df = (
            read_records(spark, folder, self.translations)
            if translation_files
            else None
        )
        return read_records(spark, folder, self.products), translations_df
