"""Read the health-record extracts that are the input to every job."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.session import apply_defaults, run_concurrently
from wardlens.sources import schemas
from wardlens.sources.files import Location
from wardlens.sources.store import TableStore
from wardlens.sources.validation import conform_to_schema

# Bank holidays of England and Wales in 2019 and 2020, used when the folder has no holiday table.
DEFAULT_HOLIDAYS = [
    "2019-01-01",
    "2019-04-19",
    "2019-04-22",
    "2019-05-06",
    "2019-05-27",
    "2019-08-26",
    "2019-12-25",
    "2019-12-26",
    "2020-01-01",
    "2020-04-10",
    "2020-04-13",
    "2020-05-08",
    "2020-05-25",
    "2020-08-31",
    "2020-12-25",
    "2020-12-28",
]


class Extracts:
    """Lazily loads input tables and validates each against its declared schema.

    A table is either ``<name>.parquet`` (a single file or a folder) or a table saved to this folder
    by CSV ingestion.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = apply_defaults(spark)
        self.folder = Location(spark, data_dir)
        self._ingested = TableStore(spark, data_dir)
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._open(name)
        return self._tables[name]

    def check(self, names: Iterable[str]) -> None:
        """Load the given tables concurrently, failing fast on a missing table or a schema mismatch."""
        run_concurrently(self.spark, self.table, names)

    def fingerprint(self, names: Iterable[str]) -> str:
        """Return a digest that changes when any file in the given tables is added, removed or rewritten."""
        paths = [path for name in names for path in self.paths(name)]
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )
        digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        return str(files_df.agg(F.hex(digest)).first()[0])

    def paths(self, name: str) -> list[str]:
        """Return a table's Parquet paths, or an empty list if it does not exist."""
        parquet_location = self.folder / f"{name}.parquet"
        return (
            [parquet_location.path]
            if parquet_location.exists()
            else self._ingested.paths(name)
        )

    def replace(self, name: str, df: DataFrame) -> None:
        """Override an input table with ``df`` for this instance."""
        self._tables[name] = conform_to_schema(df, schemas.SCHEMAS[name], name)

    def _open(self, name: str) -> DataFrame:
        paths = self.paths(name)
        if paths:
            return conform_to_schema(
                self.spark.read.parquet(*paths), schemas.SCHEMAS[name], name
            )
        if name == schemas.HOLIDAYS:
            dates = F.lit(DEFAULT_HOLIDAYS).cast("array<date>")
            return self.spark.range(1, numPartitions=1).select(
                F.explode(dates).alias("holiday_date")
            )
        raise FileNotFoundError(f"No extract {name} in {self.folder.path}")

    @property
    def admissions(self) -> DataFrame:
        return self.table(schemas.ADMISSIONS)

    @property
    def episodes(self) -> DataFrame:
        return self.table(schemas.EPISODES)

    @property
    def orders(self) -> DataFrame:
        return self.table(schemas.ORDERS)

    @property
    def doses(self) -> DataFrame:
        return self.table(schemas.DOSES)

    @property
    def theatre(self) -> DataFrame:
        return self.table(schemas.THEATRE)

    @property
    def demographics(self) -> DataFrame:
        return self.table(schemas.DEMOGRAPHICS)

    @property
    def legacy_admissions(self) -> DataFrame:
        return self.table(schemas.LEGACY_ADMISSIONS)

    @property
    def amendments(self) -> DataFrame:
        return self.table(schemas.AMENDMENTS)

    @property
    def holidays(self) -> DataFrame:
        return self.table(schemas.HOLIDAYS)
