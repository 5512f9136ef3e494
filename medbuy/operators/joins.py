"""Join helpers: null-safe left joins and size-checked broadcasting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest estimated size of a side that is hinted for broadcast.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_size(df: DataFrame) -> int | None:
    """The optimizer's size estimate of `df` in bytes, or None when unavailable."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return int(str(size))
    except Exception:
        return None


def sized_broadcast(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint `df` for broadcast only when its estimated size is known and within `limit`.

    Beyond the limit, or without an estimate, the join is left to the planner
    and adaptive execution, which fall back to a shuffled sort-merge join.
    """
    size = estimated_size(df)
    if size is not None and size <= limit:
        return F.broadcast(df)
    return df


# Rows of a repeated key that one share of the left side is matched with, and the most shares of a key.
ROWS_PER_SHARE = 32
MOST_SHARES = 256


def left_join_null_safe(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, repeated: bool | Column = False
) -> DataFrame:
    """Left join on `left_key <=> right_key`, so a null key matches a null key.

    Unmatched left rows are kept once with nulls; a key repeated on the right
    multiplies the left row. The right key column is dropped from the output.

    The right side is hashed per partition, so the left side is streamed and
    never sorted, however many of its rows share a key. With `repeated`, a key
    that many right rows hold is dealt to several tasks: each takes a share of
    the left rows and all right rows of the key. A right row that stands for
    several says for how many in the column `repeated`.
    """
    r = right.withColumnRenamed(right_key, "__rkey")
    if repeated is False:
        joined = left.join(r.hint("shuffle_hash"), left[left_key].eqNullSafe(r["__rkey"]), "left")
        return joined.drop("__rkey")
    stands_for = F.lit(1) if repeated is True else repeated
    shares = F.least(F.ceil(F.sum(stands_for) / ROWS_PER_SHARE), F.lit(MOST_SHARES)).cast("int")
    # At most one key for every `ROWS_PER_SHARE` rows of the right side.
    many = F.broadcast(r.groupBy(F.col("__rkey").alias("__many")).agg(shares.alias("__shares")).where("__shares > 1"))
    dealt = left.join(many, left[left_key].eqNullSafe(many["__many"]), "left").withColumn(
        "__share", F.when(F.col("__shares") > 1, F.pmod(F.xxhash64(*[left[c] for c in left.columns]), "__shares").cast("int")).otherwise(0)
    ).drop("__many", "__shares")
    copies = r.join(many, F.col("__rkey").eqNullSafe(F.col("__many")), "left").withColumn(
        "__rshare", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("__shares"), F.lit(1)) - 1))
    ).drop("__many", "__shares").hint("shuffle_hash")
    same = F.col(left_key).eqNullSafe(F.col("__rkey")) & (F.col("__share") == F.col("__rshare"))
    return dealt.join(copies, same, "left").drop("__rkey", "__share", "__rshare")
