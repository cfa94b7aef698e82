"""Looking at results: comparing them with SQL run by DuckDB, and reading their plans and files."""

import csv
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from fleetvitals.sources.schemas import TABLES


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """The column names and rows of a statement over the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _sort_key(row: tuple) -> tuple[list[str], list[str]]:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Equal rows in any order; doubles may differ in their last digits."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    columns: list[str], rows: list[tuple], sql: str, data_dir: str
) -> None:
    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)


def final_plan(result: DataFrame) -> str:
    """The physical plan, as adaptive execution left it if the result has been collected."""
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def read_csv_folder(folder: Path) -> list[dict]:
    """The rows of a folder's CSV files as any other program would read them, in file-name order."""
    rows = []
    for part in sorted(folder.glob("*.csv")):
        with part.open(newline="", encoding="utf-8") as text:
            rows += csv.DictReader(text)
    return rows
