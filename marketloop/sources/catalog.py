"""Spark catalog tables, for teams that keep their analytical tables in the catalog instead of a store."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketloop.sources.files import unique_folder_path


@dataclass(frozen=True)
class Catalog:
    """A catalog namespace whose tables are written under ``folder`` in ``file_format``."""

    spark: SparkSession
    namespace: str
    folder: str
    file_format: str = "parquet"

    def __getitem__(self, name: str) -> CatalogTable:
        return CatalogTable(self, name)


@dataclass(frozen=True)
class CatalogTable:
    """A table in a :class:`Catalog`."""

    catalog: Catalog
    name: str

    @property
    def full_name(self) -> str:
        """The namespace-qualified table name used in SQL."""
        return f"{self.catalog.namespace}.{self.name}"

    def exists(self) -> bool:
        """Return whether a table or view with this name exists in the catalog."""
        return self.catalog.spark.catalog.tableExists(self.full_name)

    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""
        return self.catalog.spark.table(self.full_name)

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` to a new directory and register it as an external table under this name.

        Raises ``ValueError`` for a managed table, because Spark would delete its files before writing the new ones.
        """
        if (
            self.exists()
            and self.catalog.spark.catalog.getTable(self.full_name).tableType
            == "MANAGED"
        ):
            raise ValueError(
                f"{self.full_name} is a managed table; drop it first or choose another namespace"
            )
        table_path = unique_folder_path(self.catalog.folder, self.name)
        df.write.saveAsTable(
            self.full_name, self.catalog.file_format, "overwrite", path=table_path
        )
