"""Test helpers for building small input tables and comparing results against DuckDB."""

import math
import re
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from featurelab.sources.schemas import INPUTS
from featurelab.sources.tables import Table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
    "array<array<int>>": pa.list_(pa.list_(pa.int32())),
}


def write_tables(data_dir, **tables):
    """Append rows (tuples or dicts) to each named input table as a new Parquet file and return the directory."""
    for name, rows in tables.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in INPUTS[name].items()}
        )
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in rows
        ]
        table_path = Path(data_dir) / f"{name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            table_path / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)


def read_input_rows(data_dir, name):
    """Read an input table as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def read_parquet_export(spark, output_dir, name):
    """Read a job's Parquet export directly, as an external consumer would."""
    return spark.read.parquet(f"{output_dir}/{name}")


def read_csv_export(spark, output_dir, name):
    """Read a job's CSV export directly, as an external consumer would."""
    return spark.read.csv(f"{output_dir}/{name}", header=True, inferSchema=True)


def merged(spark, output_dir, name):
    """Read a table that a job appends to or merges into."""
    return Table(spark, f"{output_dir}/{name}").read()


@contextmanager
def damaged(paths):
    """Temporarily corrupt the given files to verify that they are not read."""
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path in original_contents:
        path.write_text("damaged on purpose for this test")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if re.search(rf"\b{table_path.stem}\b", sql):
                connection.from_arrow(pq.read_table(table_path)).create(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def _is_close(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return left == right or (
            len(left) == len(right)
            and all(_is_close(a, b, tolerance) for a, b in zip(left, right))
        )
    return left == right


def _sorted_rows(table):
    def sort_key(row):
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | list)
        ]
        return exact_values, [
            f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _normalised_types(table):
    return [
        (f.name, f.type.value_type if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]


def assert_matches_sql(df, data_dir, sql, tolerance=1e-9):
    """Assert that the DataFrame has the same column names, types and rows as the SQL result, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _normalised_types(actual) == _normalised_types(expected), (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"\n{actual.column_names}\n{actual_row}\n{expected_row}"


def rank_correlation(pdf, left_col, right_col):
    """Return the Spearman correlation between two columns of a pandas DataFrame."""
    return pdf[left_col].rank().corr(pdf[right_col].rank())


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def by_job(value):
    """Return the pytest id for a parameter of a (job, SQL) test case."""
    return getattr(value, "__name__", "sql")
