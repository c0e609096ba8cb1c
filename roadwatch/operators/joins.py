"""Joins of the passage facts to the camera dimension.

The camera network is small and does not grow with traffic (about 1,500
devices), so its tables are replicated to every task instead of shuffling the
facts. The replication is guarded: a dimension that turns out larger than the
bound is joined with a regular shuffle join instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) that is replicated to every task.
MAX_BROADCAST_ROWS = 200_000


def is_small(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True if ``dim`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` of them."""
    return dim.limit(max_rows + 1).count() <= max_rows


def lookup(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    prefix: str = "",
    replicate: bool = False,
) -> DataFrame:
    """Left-joins the columns of ``dim`` (other than its key) onto ``facts``, renamed with ``prefix``.

    ``dim`` must hold one row per key; facts without a match get NULLs. With
    ``replicate`` (only for a dimension checked by :func:`is_small`) the
    dimension is broadcast and the facts are not shuffled.
    """
    renamed = dim.select(
        F.col(dim_key).alias("__k"),
        *[F.col(c).alias(prefix + c) for c in dim.columns if c != dim_key],
    )
    if replicate:
        renamed = F.broadcast(renamed)
    return facts.join(renamed, F.col(fact_key) == renamed["__k"], "left").drop("__k")
