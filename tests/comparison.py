"""Run the reference SQL definitions in DuckDB and compare tables regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from emberlake.definitions import resolve_dependencies
from emberlake.sources.schemas import INPUT_SCHEMAS


class ReferenceResults:
    """Reference SQL results for one directory of input tables, computed on demand and cached."""

    def __init__(self, data_dir: Path | str) -> None:
        self.data_dir = str(data_dir)
        self.db = duckdb.connect()
        self.db.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            self.db.execute(f"CREATE VIEW {name} AS FROM '{files}'")

    def result(self, name: str) -> pa.Table:
        for table_name, query in resolve_dependencies(name).items():
            self.db.execute(f"CREATE TABLE IF NOT EXISTS {table_name} AS {query}")
        return self.db.sql(f"FROM {name}").to_arrow_table()

    def frame(self, name: str) -> pd.DataFrame:
        return self.result(name).to_pandas()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, with a tolerance only for floating-point values."""
    actual, expected = _to_sorted_table(actual), _to_sorted_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = pc.coalesce(
                pc.equal(actual_col, expected_col),
                pc.and_(actual_col.is_null(), expected_col.is_null()),
            ).to_numpy()
        mismatches = np.flatnonzero(~matches.astype(bool))
        assert not len(mismatches), (
            f"{len(mismatches)} rows differ in {name}: "
            f"got {actual.take(mismatches[:2]).to_pylist()}, expected {expected.take(mismatches[:2]).to_pylist()}"
        )


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    utc_fields = [
        (f.name, pa.timestamp("us", "UTC") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.cast(pa.schema(utc_fields)).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
