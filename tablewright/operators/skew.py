"""Mitigate join skew by salting hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.names import Names, as_names, columns
from tablewright.sizes import fits_broadcast, is_file_scan

SALT = "_salt"

# A key is hot if it exceeds this fraction of the rows, so there are fewer than 100 hot keys.
HOT_KEY_FRACTION = 0.01
# Fraction of rows sampled to detect hot keys. Affects only the query plan, never the result.
SAMPLE_FRACTION = 0.01


def salt_hot_keys(
    left_df: DataFrame, right_df: DataFrame, key: Names
) -> tuple[DataFrame, DataFrame, tuple[str, ...]]:
    """Salt hot keys for an inner, left, semi or anti join. Return both sides and the join key.

    Hot-key rows in ``left_df`` are assigned a ``SALT`` round-robin, and the matching ``right_df``
    rows are replicated for every salt value. The caller must drop the salt column after the join.

    Salting is skipped if either side can be broadcast, or if ``left_df`` is not a direct file scan.
    Only a file scan guarantees that a retried task assigns each row the same salt.
    """
    hot_hashes = (
        _find_hot_key_hashes(left_df, key)
        if _may_need_salt(left_df, right_df, key)
        else []
    )
    if not hot_hashes:
        return left_df, right_df, as_names(key)
    num_salts = 2 * int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = F.xxhash64(*columns(key)).isin(hot_hashes)
    left_salt = F.when(is_hot, F.monotonically_increasing_id() % num_salts).otherwise(0)
    right_salt = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted_key = (*as_names(key), SALT)
    return (
        left_df.withColumn(SALT, left_salt),
        right_df.withColumn(SALT, right_salt),
        salted_key,
    )


def _may_need_salt(left_df: DataFrame, right_df: DataFrame, key: Names) -> bool:
    if (
        left_df.isStreaming
        or fits_broadcast(left_df)
        or not is_file_scan(left_df)
        or fits_broadcast(right_df)
    ):
        return False
    # Hot keys are matched by hash, so both sides need identical key types with no collation.
    left_types, right_types = (
        [dtype for _, dtype in df.select(columns(key)).dtypes]
        for df in (left_df, right_df)
    )
    return left_types == right_types and not any(
        "collate" in dtype for dtype in left_types
    )


def _find_hot_key_hashes(df: DataFrame, key: Names) -> list[int]:
    sample_df = df.select(columns(key)).sample(SAMPLE_FRACTION, seed=0)
    counts = sample_df.groupBy(F.xxhash64(*columns(key))).count()
    hot_keys = counts.filter(
        F.col("count") > HOT_KEY_FRACTION * counts.agg(F.sum("count")).scalar()
    )
    return [key_hash for key_hash, _ in hot_keys.collect()]
