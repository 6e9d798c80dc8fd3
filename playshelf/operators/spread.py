"""A join that handles skewed keys regardless of the session's configuration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.operators.lookups import is_broadcastable

# A key with more rows than this is salted across several tasks.
ROWS_PER_SALT = 1_000

# Caps the broadcast list of salted keys. Any excluded key holds under 1/10,000 of the rows.
MAX_SALTED_KEYS = 10_000


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    salt_cols: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `lookup`, which is read from materialized tables and has few rows per key.

    If those tables are small, `lookup` is broadcast. Otherwise, rows with a hot or null key are
    salted by a hash of `salt_cols`, and matching lookup rows are replicated for each salt. Key
    frequencies are counted from `df` unless `lookup` provides them in an `n_rows` column.
    """
    if is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), keys, how)
    max_salts = F.lit(4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    has_counts = "n_rows" in lookup.columns
    source, count_expr = (lookup, F.max("n_rows")) if has_counts else (df, F.count("*"))
    salt_counts = F.broadcast(
        source.groupBy(*keys)
        .agg(count_expr.alias("_rows"))
        .where(F.col("_rows") > ROWS_PER_SALT)
        .orderBy(F.desc("_rows"), *keys)
        .limit(MAX_SALTED_KEYS)
        .select(
            *keys,
            F.least(F.ceil(F.col("_rows") / ROWS_PER_SALT), max_salts).alias("_salt"),
        )
    )
    is_null_key = F.expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
    num_salts = F.coalesce("_salt", F.lit(1))
    salted = df.join(salt_counts, keys, "left").withColumn(
        "_salt",
        F.pmod(
            F.xxhash64(*salt_cols), F.when(is_null_key, max_salts).otherwise(num_salts)
        ),
    )
    replicated = lookup.join(salt_counts, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
