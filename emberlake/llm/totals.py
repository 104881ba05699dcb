"""Add up a NumPy table of fixed shape over all rows of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_over_batches(
    rows: DataFrame,
    tally: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """The sum of ``tally`` over all batches of ``rows``.

    The tasks' sums meet in an aggregation, so the caller receives one table however many tasks ran.
    """

    def sum_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(tally, batches), np.zeros(shape)).ravel()
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "amount": total[cells]})

    by_task = rows.mapInArrow(sum_task, "cell bigint, amount double")
    found = by_task.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    table = np.zeros(shape)
    table.flat[found["cell"].to_numpy()] = found["amount"].to_numpy()
    return table
