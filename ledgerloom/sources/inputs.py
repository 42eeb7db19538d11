"""Read the input tables, each stored as a Parquet file or folder named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import schemas
from ledgerloom.folders import escape_glob

SCHEMAS = {
    "gl_lines": schemas.GL_LINES,
    "billing_lines": schemas.BILLING_LINES,
    "erp_pages": schemas.ERP_PAGES,
    "workbook_files": schemas.WORKBOOK_FILES,
    "stored_balances": schemas.STORED_BALANCES,
    "customer_master": schemas.CUSTOMER_MASTER,
    "materials": schemas.MATERIALS,
    "sales_targets": schemas.SALES_TARGETS,
    "staff_lines": schemas.STAFF_LINES,
    "cost_accounts": schemas.COST_ACCOUNTS,
    "stock_lines": schemas.STOCK_LINES,
    "gl_accounts": schemas.GL_ACCOUNTS,
    "billing_rules": schemas.BILLING_RULES,
}


@dataclass(frozen=True)
class Inputs:
    """Read-only access to the tables in `folder`, using their declared schemas."""

    spark: SparkSession
    folder: str

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            f"{self._escaped_folder}/{table}.parquet"
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream that also picks up newly arriving files."""
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # By default, Spark skips files more than a week older than the newest file it has seen.
        reader = reader.option("maxFileAge", "36500d")
        # A file stream requires a folder or a glob; the braces make the path a glob, so a single file works too.
        return reader.parquet(f"{self._escaped_folder}/{{{table}}}.parquet")

    def balances(self, book: str) -> DataFrame:
        """Read the stored balances for one book: `trial` or `receivable`."""
        balances_df = self["stored_balances"]
        return balances_df.filter(balances_df.book == book)

    @property
    def _escaped_folder(self) -> str:
        return escape_glob(str(self.folder).rstrip("/"))
