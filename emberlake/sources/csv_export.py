"""CSV exports for dashboards: one file per table, at a stable path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, initcap, monotonically_increasing_id
from pyspark.sql.types import StructType

from emberlake.runtime import scratch_folder
from emberlake.sources.files import Folder

_CSV_OPTIONS = {"encoding": "UTF-8", "escape": '"', "dateFormat": "yyyy-MM-dd"}


def write_csv(df: DataFrame, folder: str, file_name: str) -> DataFrame:
    """Write ``df`` to a single CSV file in row order, fully replacing any existing file, and read it back.

    The file is UTF-8 with a header, doubled embedded quotes and ``True``/``False`` booleans. Tasks
    write part files to scratch storage, which are then concatenated.
    """
    spark = df.sparkSession
    staging_dir = scratch_folder(spark, "csv")
    bool_cols = [column for column, dtype in df.dtypes if dtype == "boolean"]
    df.withColumns(
        {column: initcap(col(column).cast("string")) for column in bool_cols}
    ).write.csv(
        staging_dir,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )
    part_paths = [
        f"{staging_dir}/{part_name}"
        for part_name in Folder(spark, staging_dir).names("part-")
    ]
    Folder(spark, folder).concatenate(file_name, ",".join(df.columns), part_paths)
    return read_csv(spark, f"{folder}/{file_name}", df.schema)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read an exported CSV file. Columns are strings unless a schema is given."""
    # With Spark's default nullValue, a quoted empty string would be read as null.
    return spark.read.csv(
        path,
        schema,
        header=True,
        multiLine=True,
        mode="FAILFAST",
        nullValue="\0",
        **_CSV_OPTIONS,
    )


def with_row_number(csv_df: DataFrame, output_col: str) -> DataFrame:
    """Add each row's 1-based position in its file. Relies on a multiline CSV being read as one partition."""
    return csv_df.withColumn(output_col, monotonically_increasing_id() + 1)
