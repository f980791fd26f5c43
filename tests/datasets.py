"""Helpers for querying a dataset with both Spark and DuckDB and comparing the results."""

from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from saltsieve import schemas


class Dataset:
    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = str(folder)
        self._duckdb = duckdb.connect()
        self._duckdb.execute("SET TimeZone = 'UTC'")
        for name in schemas.SCHEMAS_BY_TABLE:
            path = folder / f"{name}.parquet"
            pattern = path / "*.parquet" if path.is_dir() else path
            self._duckdb.execute(f"CREATE VIEW {name} AS FROM '{pattern}'")

    def table(self, sql: str) -> pa.Table:
        return self._duckdb.sql(sql).to_arrow_table()

    def rows(self, sql: str) -> list[tuple]:
        return to_tuples(self.table(sql))


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Convert rows to hashable, comparable tuples with timezone-aware timestamps."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = (map(_normalize_value, column.to_pylist()) for column in table.columns)
    return list(zip(*columns))


def to_multiset(table: pa.Table | DataFrame) -> Counter:
    """Convert rows to a multiset, ignoring order but preserving duplicates."""
    return Counter(to_tuples(table))


@contextmanager
def computed_ahead(
    request: pytest.FixtureRequest, parameter: str, compute: Callable
) -> Iterator[dict[object, Future]]:
    """Precompute a module's selected cases concurrently, since small jobs leave most cores idle."""
    cases = dict.fromkeys(
        item.callspec.params[parameter]
        for item in request.session.items
        if item.module is request.module and parameter in item.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(compute, case) for case in cases}
        pool.shutdown(cancel_futures=True)


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    return round(value, 9) if isinstance(value, float) else value
