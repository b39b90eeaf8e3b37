"""Joins whose strategy depends on a measured size.

A side is broadcast only after it has been written to the shared checkpoint
folder and counted, so the decision rests on a proven bound; above the bound
the join falls back to a shuffle join. Checkpointing also cuts the lineage, so
a lost executor re-reads the checkpoint instead of recomputing the side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import require_checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and return the read-back frame."""
    require_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def join_checked(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str,
    max_broadcast_rows: int,
) -> tuple[DataFrame, int]:
    """Join ``big`` with ``small``; broadcast ``small`` only if its materialized row count is within the bound.

    Returns the joined frame and the measured size of ``small``.
    """
    small = materialize(small)
    n = small.count()
    side = F.broadcast(small) if n <= max_broadcast_rows else small
    return big.join(side, list(on), how), n
