"""Join helpers for data with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklingo.functions.names import column

# Maximum row count for broadcasting a key-only table (tens of megabytes).
MAX_BROADCAST_KEYS = 200_000


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which AQE can always split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. An aggregation on the same keys just
    before or after the join silently disables this. Null-safe keys are hashed differently from
    plain keys, so using them gives the join its own shuffles. A side that is under Spark's
    broadcast threshold is still broadcast.
    """
    if not nulls_match:
        right = right.filter(reduce(and_, (column(name).isNotNull() for name in on)))
    key_aliases = {name: f"_join_key_{index}" for index, name in enumerate(on)}
    join_condition = reduce(
        and_,
        (column(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(keys: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if `n_rows` is within the limit; larger key tables are shuffled."""
    return F.broadcast(keys) if n_rows <= MAX_BROADCAST_KEYS else keys
