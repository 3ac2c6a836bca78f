"""Join helpers: size-checked broadcast and salting for hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Broadcast a dimension only up to this many rows; larger ones shuffle.
MAX_BROADCAST_ROWS = 200_000


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark would broadcast ``df`` in a join, by its own estimate of the size in bytes."""
    plan = df._jdf.queryExecution().optimizedPlan()
    most = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return int(str(plan.stats().sizeInBytes())) <= most


def keys_repeat(keys: DataFrame) -> bool:
    """Whether two rows of ``keys`` are equal; one small job over these columns alone."""
    most = keys.groupBy(*keys.columns).agg(F.count("*").alias("_n")).agg(F.max("_n")).first()[0]
    return (most or 0) > 1


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The row count is measured (with an early stop after ``max_rows + 1``),
    so the broadcast side has a proven size bound; a larger side falls back
    to a shuffle join that adaptive execution may still re-plan.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def salted_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
                how: str = "left", salts: int = 32) -> DataFrame:
    """Equi-join where a few keys of ``big`` may hold a large share of its rows.

    Rows of ``big`` get a salt from a hash of their content; each row of
    ``small`` is replicated once per salt.  A hot key is then spread over
    ``salts`` tasks instead of one.  The result equals the plain join.
    """
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]),
                                                F.lit(salts)).cast("int"))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    cond: Column = (salted_big[big_key] == salted_small[small_key]) & \
        (salted_big["_salt"] == salted_small["_salt"])
    out = salted_big.join(salted_small, cond, how)
    return out.drop(salted_big["_salt"]).drop(salted_small["_salt"])


def lookup_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
                how: str = "left", max_rows: int = MAX_BROADCAST_ROWS,
                salts: int = 32) -> DataFrame:
    """Join a dimension whose keys may be hot in ``big``.

    A dimension of proven small size is broadcast; a larger one is joined
    with salting so that a key holding a large share of ``big`` is spread
    over many tasks.
    """
    n = small.limit(max_rows + 1).count()
    if n <= max_rows:
        return big.join(F.broadcast(small), big[big_key] == small[small_key], how)
    return salted_join(big, small, big_key, small_key, how, salts)


def restrict_to_keys(big: DataFrame, keys: DataFrame, key: str,
                     max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``big`` whose integer ``key`` occurs in ``keys`` (a one-column table).

    One small job counts the keys and finds their range.  A key set of
    proven small size is broadcast, and its range is pushed into the scan
    of ``big`` so Parquet statistics can skip row groups; a larger one is a
    shuffle semi join.
    """
    n, lo, hi = keys.agg(F.count("*"), F.min(key), F.max(key)).first()
    if n <= max_rows:
        bounded = big.filter(F.col(key).between(lo, hi) if n else F.lit(False))
        return bounded.join(F.broadcast(keys), key, "left_semi")
    return big.join(keys, key, "left_semi")
