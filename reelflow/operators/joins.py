"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table that is broadcast to every executor.
MAX_BROADCAST_ROWS = 100_000
# The same for a table of ids alone.
MAX_BROADCAST_IDS = 2_000_000


def broadcast_if_small(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``dim`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The size is counted, not assumed, so a dimension that grows past the bound
    falls back to a shuffled join instead of overflowing executor memory.
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def rows_among(df: DataFrame, ids: DataFrame, col: str, found: bool = True) -> DataFrame:
    """Rows of ``df`` whose ``col`` is in ``ids``, or with ``found`` false those whose ``col`` is not.

    Few ids go to where the rows are, so that wide rows, such as texts, need no shuffle.
    """
    few = broadcast_if_small(ids.select(col).distinct(), MAX_BROADCAST_IDS)
    return df.join(few, col, "left_semi" if found else "left_anti")
