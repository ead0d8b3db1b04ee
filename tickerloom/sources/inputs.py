"""Read the input tables of a data directory with their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import schemas
from tickerloom.operators.cleaning import add_formatted_date, clean_table
from tickerloom.session import map_concurrently
from tickerloom.sources.files import (
    Location,
    find_first_file_missing_columns,
    get_input_uris,
)
from tickerloom.sources.store import Table, TableStore
from tickerloom.sources.watchlist_file import read_watchlist


def validate_columns(df: DataFrame, table_name: str) -> None:
    """Raise if a table has no files or any file is missing a column, which would read as null."""
    uris = get_input_uris(df)
    if not uris:
        raise FileNotFoundError(f"{table_name} has no files")
    if mismatch := find_first_file_missing_columns(df.sparkSession, uris, df.columns):
        file, missing = mismatch
        raise ValueError(
            f"the files of {table_name} lack the columns {missing}: see {file.uri}"
        )


@dataclass(frozen=True)
class MarketData:
    """A directory that holds each landing and staging table as ``<table>.parquet``.

    The directory may also be the daily run's table store, whose tables then take precedence.
    ``watchlist_file`` is a CSV file of symbols that overrides the directory's watchlist.
    """

    spark: SparkSession
    folder: str
    watchlist_file: str | None = None

    def read(self, table_name: str) -> DataFrame:
        """Read a table exactly as stored. Fails if its files are missing a column."""
        stored_table = self._stored(table_name)
        if stored_table.exists():
            return stored_table.read()
        schema = schemas.SCHEMAS[table_name]
        df = self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )
        validate_columns(df, table_name)
        return df.selectExpr(*schema.names)

    def cleaned(self, table_name: str) -> DataFrame:
        """Return the latest cleaned version of a staging table.

        Prefers the maintained history table, then the stored cleaned copy, and otherwise cleans
        the table on read. History rows are assigned unique but arbitrary surrogate IDs.
        """
        history_table = self._stored(schemas.STAGED_TO_HISTORY_TABLE[table_name])
        if history_table.exists():
            df = history_table.read()
            if table_name in schemas.FREQUENCIES:
                df = df.filter(F.col("freq") == schemas.FREQUENCIES[table_name])
            with_ids_df = df.withColumn("id", F.monotonically_increasing_id())
            return add_formatted_date(
                with_ids_df.select(*schemas.SCHEMAS[table_name].names)
            )
        table = self._stored(schemas.cleaned_name(table_name))
        return table.read() if table.exists() else clean_table(self.read(table_name))

    @property
    def watchlist(self) -> DataFrame:
        if self.watchlist_file:
            return read_watchlist(self.spark, self.watchlist_file)
        return self.read(schemas.WATCHLIST)

    @property
    def bars(self) -> DataFrame:
        return self.read(schemas.PRICE_BARS)

    @property
    def facts(self) -> DataFrame:
        return self.read(schemas.INCOME_FACTS)

    @property
    def pages(self) -> DataFrame:
        return self.read(schemas.QUOTE_PAGES)

    @property
    def errors(self) -> DataFrame:
        return self.read(schemas.FETCH_ERRORS)

    @property
    def staged(self) -> dict[str, DataFrame]:
        """The four uncleaned staging tables, keyed by name."""
        table_names = schemas.STAGED_TABLES
        return dict(
            zip(table_names, map_concurrently(self.spark, self.read, table_names))
        )

    @property
    def prices(self) -> DataFrame:
        """Cleaned daily prices."""
        return self.cleaned(schemas.HISTORY)

    @property
    def yearly(self) -> DataFrame:
        """Cleaned yearly statements."""
        return self.cleaned(schemas.YEARLY_INCOME)

    @property
    def quarterly(self) -> DataFrame:
        """Cleaned quarterly statements."""
        return self.cleaned(schemas.QUARTERLY_INCOME)

    @property
    def quotes(self) -> DataFrame:
        """Cleaned quote snapshots."""
        return self.cleaned(schemas.QUOTES)

    def _stored(self, table_name: str) -> Table:
        return TableStore(Location(self.spark, self.folder)).table(table_name)
