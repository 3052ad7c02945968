"""Which batches a table holds.

A batch is a value of one column, such as a load date.  A target that holds any row of a batch counts it as loaded; late rows
for a loaded batch are not picked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def batch_values(df: DataFrame, batch_col: str) -> list:
    """Distinct values of one batch column, brought to the driver; NULL comes first.

    Only for batch columns with a small domain, such as a load date (one value per day).
    """
    rows = df.select(batch_col).distinct().collect()
    return sorted((r[0] for r in rows), key=lambda value: (value is not None, value))
