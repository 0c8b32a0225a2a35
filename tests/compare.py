"""Helpers for comparing Spark results with DuckDB results or explicit expected rows."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa

from threadmill import schemas
from threadmill.sources.tables import table_path


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in schemas.TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def sorted_rows(result, *columns):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()
        for column in table.select(columns or table.column_names).columns
    ]
    return sorted(zip(*values), key=_sort_key)


def sorted_values(result, column):
    """Return the sorted values of one column."""
    return [value for (value,) in sorted_rows(result, column)]


def read_data_files(table):
    """Read a table's data directory directly, bypassing its commit log."""
    reader = table.spark.read.format(table.layout.file_format).schema(
        table.layout.schema
    )
    return reader.load(f"{table.path}/data").drop("commit").select(table.read().columns)


def executed_plan(df):
    """Return the final physical plan as text, or the initial plan if the query has not run yet."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def assert_same_rows(actual, expected, json_columns=()):
    """Assert that column names and rows match, ignoring row order, floating-point rounding and JSON formatting."""
    actual, expected = (
        side if isinstance(side, pa.Table) else side.toArrow()
        for side in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in json_columns:
        actual, expected = (
            _with_canonical_json(side, name) for side in (actual, expected)
        )
    for left, right in zip(sorted_rows(actual), sorted_rows(expected)):
        assert left == right or _is_close(
            left, right
        ), f"{left!r:.600} != {right!r:.600}"


def _with_canonical_json(table, name):
    texts = [
        text and json.dumps(json.loads(text, parse_int=float), sort_keys=True)
        for text in table[name].to_pylist()
    ]
    return table.set_column(
        table.column_names.index(name), name, pa.array(texts, pa.string())
    )


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, tuple | list):
        return 1, [_sort_key(element) for element in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 7))
    return (0, 0) if value is None else (1, value)


def _is_close(left, right):
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
