"""Size checks before broadcasting a join side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What a broadcast may carry; beyond either bound the join shuffles both sides.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 200_000_000


def bounded_broadcast(side: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast ``side`` only if it provably stays within ``max_rows`` rows and ``max_bytes`` bytes.

    Each partition sums up its own rows, so only one line per partition moves. A larger side is
    returned unchanged, so Spark falls back to a shuffled join (with AQE skew handling).
    Streaming sides are never measured.
    """
    if side.isStreaming:
        return side
    written = F.octet_length(F.to_json(F.struct("*")))
    rows, size = side.agg(F.count(F.lit(1)), F.coalesce(F.sum(written), F.lit(0))).first()
    return F.broadcast(side) if rows <= max_rows and size <= max_bytes else side
