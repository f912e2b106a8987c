"""Reproducible splits, folds and samples keyed on a seeded hash of the id.

``randomSplit`` depends on how rows happen to be partitioned.  Here every
decision is a function of the row's id alone: ``u(salt)`` is the first eight
hex digits of ``md5(salt || id)`` read as an unsigned integer over 2^32.  Rows
with equal ids always fall on the same side, the result does not change with
partitioning or row order, and different salts give independent draws (so
folds and samples are not correlated with the train/test split).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_SALT = "100:"
FOLD_SALT = "fold:7:"
SAMPLE_SALT = "42:"
TRAIN_FRACTION = 0.7
NUM_FOLDS = 3


def hash_bits(id_col: Column | str, salt: str) -> Column:
    """First 8 hex digits of md5(salt || id) as an unsigned integer (bigint)."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(salt), c.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def unit_hash(id_col: Column | str, salt: str) -> Column:
    """``u(salt)`` in [0, 1)."""
    return hash_bits(id_col, salt) / F.lit(float(2 ** 32))


def split_side(id_col: Column | str = "post_id", salt: str = SPLIT_SALT,
               train_fraction: float = TRAIN_FRACTION) -> Column:
    """'train' when u(salt) < train_fraction, else 'test'."""
    return F.when(unit_hash(id_col, salt) < train_fraction, F.lit("train")).otherwise(F.lit("test"))


def train_rows(df: DataFrame, id_col: str = "post_id") -> DataFrame:
    return df.where(unit_hash(id_col, SPLIT_SALT) < TRAIN_FRACTION)


def test_rows(df: DataFrame, id_col: str = "post_id") -> DataFrame:
    return df.where(unit_hash(id_col, SPLIT_SALT) >= TRAIN_FRACTION)


def fold_of(id_col: Column | str = "post_id", salt: str = FOLD_SALT, folds: int = NUM_FOLDS) -> Column:
    """Cross-validation fold 0..folds-1 from u(salt)."""
    return F.floor(unit_hash(id_col, salt) * folds).cast("int")


def sample_exact(df: DataFrame, n: int, id_col: str = "post_id", salt: str = SAMPLE_SALT) -> DataFrame:
    """Exactly min(n, rows) rows: the first by (hash bits of salt||id, id).

    Rows are counted by the first 16 hash bits.  Whole prefixes are taken until the
    next would exceed n, and only the rows of that one are sorted.
    """
    prefix = F.coalesce(F.shiftright("_h", 16), F.lit(-1))
    hashed = df.withColumn("_h", hash_bits(id_col, salt)).withColumn("_prefix", prefix)
    taken, last = 0, None
    for value, rows in sorted(hashed.groupBy("_prefix").count().collect()):
        if taken + rows >= n:
            last = value
            break
        taken += rows
    if last is None:
        return df
    rest = hashed.where(F.col("_prefix") == last).orderBy("_h", id_col).limit(n - taken)
    return hashed.where(F.col("_prefix") < last).unionByName(rest).drop("_h", "_prefix")
