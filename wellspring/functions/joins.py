"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups and station dimensions at or under this many rows are broadcast;
# larger ones take a shuffled join.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``max_rows`` rows.

    The count runs on the (small) lookup side only, with a limit so that a
    table that turns out large is not scanned in full. Beyond the bound the
    frame is returned as is and the join falls back to a shuffled
    sort-merge join planned by Catalyst and adjusted by AQE.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
