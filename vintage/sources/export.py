"""CSV reports for dashboards and spreadsheets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def export_csv(
    df: DataFrame,
    path: str,
    labels: Sequence[str],
    order_by: Sequence,
    one_file: bool = True,
) -> DataFrame:
    """Write ``df`` as headed CSV in report order and return the ordered report.

    Columns are renamed to ``labels`` in order; texts keep their outer spaces.
    ``one_file`` suits reports with a row for each company or metric.  A longer
    report is written as part files, each with a header, whose names sort in
    report order.
    """
    if len(labels) != len(df.columns):
        raise ValueError("one label per column is required")
    ordered = df.orderBy(*order_by)
    renamed = ordered.select([F.col(c).alias(lbl) for c, lbl in zip(df.columns, labels)])
    (
        (renamed.coalesce(1) if one_file else renamed)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return ordered
