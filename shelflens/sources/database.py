"""Save results as catalog tables so they can be queried with SQL."""

from pyspark.sql import DataFrame, SparkSession

from shelflens.sources.storage import qualify_path, unique_name


class TableExistsError(RuntimeError):
    """Raised when a table already exists and overwrite is not enabled."""


class Database:
    """A database in the session's catalog, created if missing, that stores new tables under `folder`."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self.spark = spark
        self.name = name
        self.folder = qualify_path(spark, folder)
        location = self.folder.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION '{location}'",
            {"name": name},
        )

    def check_free(self, table: str, overwrite: bool) -> None:
        """Raise `TableExistsError` if `table` exists and `overwrite` is false. Call this before expensive work."""
        if not overwrite and self.spark.catalog.tableExists(f"{self.name}.{table}"):
            raise TableExistsError(
                f"table {self.name}.{table} exists; pass overwrite=True to replace it"
            )

    def save(self, df: DataFrame, table: str, overwrite: bool = False) -> DataFrame:
        """Write `df` as `table` and return the saved table. Each write goes to a new folder."""
        self.check_free(table, overwrite)
        writer = df.write.format("parquet").option(
            "path", f"{self.folder}/{unique_name(table)}"
        )
        writer.mode("overwrite" if overwrite else "errorifexists").saveAsTable(
            f"{self.name}.{table}"
        )
        return self.spark.table(f"{self.name}.{table}")
