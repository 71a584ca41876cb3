"""Join helpers for scale: broadcasting dimensions only behind a size check, and
splitting hot keys of shuffle joins by salting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

# Largest number of rows a dimension may have to be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 200_000


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows, else leave it as is.

    Counting costs one small job over a dimension table; beyond the bound the
    join falls back to a shuffle join (with adaptive skew handling), so a
    dimension that grows never overloads executor memory.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


# Share of the big side's rows above which a key is treated as hot, the sample
# used to find such keys, and the number of ways a hot key is split.
HOT_KEY_SHARE = 0.01
HOT_KEY_SAMPLE = 0.01
SALT_WAYS = 32
# A key is only worth splitting once it has this many rows (estimated), and
# the estimate needs at least this many sampled rows of the key.
HOT_KEY_MIN_ROWS = 1_000_000
HOT_KEY_MIN_SAMPLED = 30


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE, sample: float = HOT_KEY_SAMPLE,
             min_rows: int = HOT_KEY_MIN_ROWS, seed: int = 17) -> list:
    """Keys holding at least ``share`` of the rows and about ``min_rows`` rows or
    more, estimated from a sample of the key column.

    At most 1/share keys can qualify, so the list is small by construction. The
    sample is read once, and a second time for its size only if a key is large.
    NULL counts as a key.
    """
    sampled = df.select(key).sample(fraction=sample, seed=seed)
    large = F.col("count") >= max(min_rows * sample, HOT_KEY_MIN_SAMPLED)
    limit = int(1 / share) + 1
    rows = sampled.groupBy(key).count().where(large).orderBy(F.col("count").desc()).limit(limit).collect()
    if not rows:
        return []
    need = share * sampled.count()
    return [r[0] for r in rows if r["count"] >= need]


def salted_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str, how: str = "left",
                ways: int = SALT_WAYS, hot: list | None = None, also: Mapping[str, str] | None = None) -> DataFrame:
    """Join ``big`` to ``small`` (one row per key on the small side is typical)
    with hot keys of ``big`` split ``ways`` ways.

    Rows of a hot key get a salt from a hash of their values; the matching ``small`` rows are copied
    once per salt, so each hot key is spread over ``ways`` tasks. Other keys use
    salt 0 and are joined as usual. A task that runs again gives its rows the same
    salts, so none is lost or doubled. ``also`` names further columns that must be
    equal, as {column of big: column of small}.
    """
    hot = hot_keys(big, big_key) if hot is None else hot
    same = big[big_key] == small[small_key]
    for b_col, s_col in (also or {}).items():
        same = same & (big[b_col] == small[s_col])
    if not hot:
        return big.join(small, same, how)
    values = [k for k in hot if k is not None]
    is_hot_big = F.col(big_key).isNull() | F.col(big_key).isin(values)
    is_hot_small = F.col(small_key).isin(values)
    spread = F.xxhash64(*(f.name for f in big.schema.fields if not isinstance(f.dataType, (MapType, VariantType))))
    b = big.withColumn("_salt", F.when(is_hot_big, F.pmod(spread, F.lit(ways)).cast("int")).otherwise(F.lit(0)))
    s = small.withColumn(
        "_salt_s",
        F.explode(F.when(is_hot_small, F.sequence(F.lit(0), F.lit(ways - 1))).otherwise(F.array(F.lit(0)))),
    )
    joined = b.join(s, same & (b["_salt"] == s["_salt_s"]), how)
    return joined.drop("_salt", "_salt_s")


def lookup_join(big: DataFrame, dimension: DataFrame, big_key: str, key: str, how: str = "left",
                also: Mapping[str, str] | None = None, scanned: DataFrame | None = None,
                max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` to a dimension: by broadcast up to ``max_rows`` rows, else with hot keys split.

    Hot keys are looked for in ``scanned``, by default ``big`` itself: give the stored
    table when ``big`` is costly to compute.
    """
    if dimension.limit(max_rows + 1).count() <= max_rows:
        return salted_join(big, F.broadcast(dimension), big_key, key, how, hot=[], also=also)
    return salted_join(big, dimension, big_key, key, how, hot=hot_keys(big if scanned is None else scanned, big_key), also=also)
