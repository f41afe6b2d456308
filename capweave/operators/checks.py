"""Data quality checks that run within a job's query plan, avoiding an extra pass over the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assert_unique_dates(
    df: DataFrame, ids: Sequence[str], date: str = "date", period: str | None = None
) -> DataFrame:
    """Return all rows unchanged, but fail the job if a series has duplicate dates.

    The check shares its shuffle and sort with any downstream window over the same series. If that
    window is ordered by a period derived from the date, pass that column as ``period``.
    """
    window = Window.partitionBy(*ids).orderBy(*([period] if period else []), date)
    key_cols = [*ids, date]
    key_values = F.concat_ws(", ", *(F.col(name).cast("string") for name in key_cols))
    error = F.raise_error(
        F.concat(F.lit(f"repeated {' and '.join(key_cols)}: "), key_values)
    )
    flagged = df.withColumn("_repeated", F.lag(date).over(window) == F.col(date))
    return flagged.filter(F.when(F.col("_repeated"), error).otherwise(True)).drop(
        "_repeated"
    )
