"""File stream sources and streaming query execution."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wardlens.sources.extracts import Extracts
from wardlens.sources.schemas import SCHEMAS
from wardlens.sources.store import TableStore
from wardlens.sources.validation import conform_to_schema


@dataclass(frozen=True)
class FeedOptions:
    """Batch size and trigger options for a streaming job.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch, which bounds its size.
        poll_interval: Processing-time trigger interval for a long-running job, such as ``"5 minutes"``. If unset,
            the job processes all available files and stops; the next run resumes from the checkpoint.
    """

    files_per_batch: int = 1000
    poll_interval: str | None = None


DEFAULT_FEED = FeedOptions()


class Feeds:
    """The input tables of a streaming job, and the ``store`` for its results and checkpoints.

    Each table must exist and have its declared columns. ``<table>.parquet`` may be a file or a growing directory.
    Ingested tables are overwritten rather than appended to, so after a new ingestion the job does a full refresh
    and overwrites its results too.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        tables: Sequence[str],
        options: FeedOptions,
    ) -> None:
        self.extracts = Extracts(spark, data_dir)
        self.options = options
        self.extracts.check(tables)
        self._paths = {
            table: self.extracts.paths(table)[0].rpartition("/") for table in tables
        }
        basenames = " ".join(name for _, _, name in self._paths.values())
        self.store = TableStore(
            spark,
            output_dir,
            origin=hashlib.sha256(basenames.encode()).hexdigest()[:12],
        )

    def read(self, table: str) -> DataFrame:
        """Read a table as a stream with its declared schema."""
        parent_dir, _, name = self._paths[table]
        spark = self.extracts.spark
        reader = spark.readStream.schema(
            spark.read.parquet(f"{parent_dir}/{name}").schema
        )
        # The file source requires a directory or a glob pattern, so wrap the name in braces to make it a glob.
        stream = reader.option(
            "maxFilesPerTrigger", self.options.files_per_batch
        ).parquet(f"{parent_dir}/{{{name}}}")
        return conform_to_schema(stream, SCHEMAS[table], table)

    def folder(self, name: str) -> str:
        """Return a path for Spark-managed files. The path changes on each full refresh."""
        return (self.store.root / f"{name}-{self.store.origin}").path

    def run(self, writer: DataStreamWriter, name: str) -> None:
        """Run a streaming query until it terminates, checkpointing progress so that the next run resumes from it."""
        interval = self.options.poll_interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        query = (
            writer.option("checkpointLocation", self.folder(f"_progress/{name}"))
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
