"""Helpers for comparing Spark results with DuckDB query results and plain Python values."""

import math
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.sinks.base import BatchId, Sink


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_frame(spark: SparkSession, ddl: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame as a local relation, which has a known size and needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_batch_id(batch_number: int) -> BatchId:
    """Create a batch id for the single simulated test stream."""
    return BatchId("test", batch_number)


def feed_batches(sink: Sink, *batches: DataFrame, times: int = 1) -> None:
    """Write micro-batches to a sink in order, each ``times`` times to simulate replays."""
    sink.prepare(batches[0].limit(0))
    for batch_number, batch_df in enumerate(batches):
        for _ in range(times):
            sink.write(batch_df, make_batch_id(batch_number))


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_glob = (
                table_path / "**" / "*.parquet" if table_path.is_dir() else table_path
            )
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{file_glob}'")
        return conn.sql(query).to_arrow_table()


def collect_dicts(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts in deterministic order, converting timezone-aware timestamps to UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sorted((_normalize_to_utc(row) for row in table.to_pylist()), key=_sort_key)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row.values()) for row in collect_dicts(selected_df)]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order. Only floats use a tolerance."""
    assert actual.schema.names == expected.schema.names
    actual_rows = collect_dicts(actual)
    expected_rows = collect_dicts(expected)
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows):
        assert all(_values_match(left[name], right[name]) for name in left), (
            left,
            right,
        )


def _normalize_to_utc(row: dict) -> dict:
    return {
        name: (
            value.astimezone(UTC)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )
        for name, value in row.items()
    }


def _sort_key(row: dict) -> list[tuple]:
    def to_sortable(value: object) -> tuple:
        if value is None:
            return (0,)
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (1, repr(value) if isinstance(value, list | dict) else value)

    return [to_sortable(value) for value in row.values()]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
