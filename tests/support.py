"""Helpers for building small inputs and comparing tables."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.definitions import definition
from wardlens.functions.columns import ColumnOrName
from wardlens.sources.files import Location
from wardlens.sources.schemas import SCHEMAS

# Very small p-values must still match in their significant digits; other columns allow floating-point error near 0.
_ABSOLUTE_TOLERANCE = {"p_value": 1e-300}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def day(text: str) -> date:
    return date.fromisoformat(text)


def _to_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    arrow_schema = to_arrow_schema(schema)
    parsers = {pa.timestamp("us"): at, pa.date32(): day}

    def parse_value(name: str, value):
        parser = parsers.get(arrow_schema.field(name).type)
        return parser(value) if parser and isinstance(value, str) else value

    return pa.Table.from_pylist(
        [
            {name: parse_value(name, value) for name, value in row.items()}
            for row in rows
        ],
        arrow_schema,
    )


def frame(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. Dates and timestamps may be ISO strings."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        _to_arrow_table(schema, (dict(zip(schema.names, row)) for row in rows)), schema
    )


def create_input_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from dicts using an input table's schema. Missing columns default to null."""
    return spark.createDataFrame(_to_arrow_table(SCHEMAS[table], rows), SCHEMAS[table])


def append_input_file(
    folder: Path, table: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append one Parquet part file to an input table."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else _to_arrow_table(SCHEMAS[table], rows)
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def write_extracts(
    folder: Path, tables: Mapping[str, Iterable[Mapping] | pa.Table]
) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        append_input_file(folder, table, tables.get(table, []))
    return str(folder)


def create_duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``folder``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_reference_sql(name: str, folder: str) -> pa.Table:
    """Run the named reference SQL query against the input tables in ``folder``."""
    return create_duckdb_connection(folder).sql(definition(name)).to_arrow_table()


def sorted_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls last."""
    return sorted(map(tuple, rows), key=lambda row: [(v is None, v) for v in row])


def collect_sorted_rows(df: DataFrame, *columns: ColumnOrName) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    return sorted_rows((df.select(*columns) if columns else df).collect())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats use a relative tolerance of 1e-7."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        abs_tol = _ABSOLUTE_TOLERANCE.get(name, 1e-10)
        for index, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            use_tolerance = name in float_columns and None not in (
                actual_value,
                expected_value,
            )
            is_equal = (
                math.isclose(
                    actual_value, expected_value, rel_tol=1e-7, abs_tol=abs_tol
                )
                if use_tolerance
                else actual_value == expected_value
            )
            assert (
                is_equal
            ), f"{name}: {actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def task_totals(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Collect Spark task metrics for the enclosed block from an event log.

    The yielded counter is populated on exit with total row counts (``read``, ``shuffled``, ``wrote``), total
    ``shuffled_bytes``, and per-task maxima for peak execution memory (``most_memory``) and shuffle records
    read (``most_received``).
    """
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_name = f"events-{uuid4().hex}"
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), log_conf
    )
    totals = Counter()
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield totals
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / log_name).read_text().splitlines()):
        if metrics := event.get("Task Metrics"):
            totals["read"] += metrics["Input Metrics"]["Records Read"]
            totals["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            totals["wrote"] += metrics["Output Metrics"]["Records Written"]
            totals["shuffled_bytes"] += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            shuffle_records_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
            totals |= Counter(
                most_received=shuffle_records_read,
                most_memory=metrics["Peak Execution Memory"],
            )


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def interrupted_before_commit(table: str, version: int | None = None) -> Iterator[None]:
    """Inject a crash between writing a table's files and committing them, and assert that the block raises it."""
    original_publish = Location.publish_text
    commit_path_fragment = f"/{table}/_commits/" + (
        f"{version:010d}" if version else ""
    )

    def publish_or_crash(file: Location, text: str) -> None:
        if commit_path_fragment in file.path:
            raise SimulatedCrash("made to stop here")
        original_publish(file, text)

    with patch.object(Location, "publish_text", publish_or_crash), pytest.raises(
        Exception, match="made to stop here"
    ):
        yield
