"""Row-selection operators over post tables: dedupe and one row per post.

All of them are hash aggregations with a map-side partial step, so a post
fetched many times, or one hot key holding a large share of all rows, is
collapsed inside each input partition before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


SPREAD_SETTING = "spark.tonality.scanPartitions"


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread rows over as many partitions as :data:`SPREAD_SETTING` says.

    Off unless the session sets it.  It helps where a table has fewer file splits
    than there are cores, and costs a shuffle of the rows.
    """
    partitions = df.sparkSession.conf.get(SPREAD_SETTING, None)
    return df.repartition(int(partitions)) if partitions else df


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Exactly one copy of each distinct row (all columns; nulls compare equal)."""
    return df.distinct()


def distinct_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables where rows equal in ``keys`` are identical."""
    return df.dropDuplicates(list(keys))


def _pick_per_key(df: DataFrame, key: str, order: str, columns: Sequence[str] | None,
                  latest: bool) -> DataFrame:
    cols = [c for c in (columns or df.columns) if c != key]
    picker = F.max_by if latest else F.min_by
    packed = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(key)
            .agg(picker(packed, F.col(order)).alias("_row"))
            .select(key, *[F.col("_row")[c].alias(c) for c in cols]))


def latest_per_key(df: DataFrame, key: str = "post_id", order: str = "fetched_at",
                   columns: Sequence[str] | None = None) -> DataFrame:
    """The row with the greatest ``order`` for each ``key``.

    Rows tied on (key, order) must be identical, as they are for repeated
    fetches of a post, so the choice is deterministic.
    """
    return _pick_per_key(df, key, order, columns, latest=True)


def earliest_per_key(df: DataFrame, key: str = "post_id", order: str = "fetched_at",
                     columns: Sequence[str] | None = None) -> DataFrame:
    """The row with the smallest ``order`` for each ``key``."""
    return _pick_per_key(df, key, order, columns, latest=False)
