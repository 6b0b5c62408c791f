"""Join helpers that broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast to every executor. The
# sides broadcast here (a price lookup, a run log) have rows of well under
# 100 bytes, so this bounds a broadcast at about 20 MB.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(side: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``side`` with a broadcast hint when it has at most ``max_rows`` rows.

    The count runs on ``side`` alone, partition by partition.
    A larger side keeps no hint and joins by shuffle, where adaptive
    execution can still split skewed keys.
    """
    if side.count() <= max_rows:
        return F.broadcast(side)
    return side
