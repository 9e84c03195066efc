"""Size-checked broadcasts.

Spark broadcasts tables by their size on disk. It knows no good size for what a
job derives, such as one exemplar per class, so that is measured here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest size, as text, of a table that is sent to every executor.
MAX_BROADCAST_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """`df` with a broadcast hint when it is measured small, else unchanged.

    `df` is read for the measurement, so pass a stored or checkpointed table.
    """
    size = df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= MAX_BROADCAST_BYTES else df
