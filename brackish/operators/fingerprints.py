"""Hash fingerprints that replace a wide composite key with two 64-bit integers.

A sensor's location, model and variable names are many times larger than a reading. Replacing them with a 128-bit hash
lets shuffles and sorts move a fraction of the bytes and avoid string comparisons. With a trillion distinct keys, the
probability of any collision is about one in 10^15.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from brackish.scratch import materialize

FINGERPRINT_COLUMNS = ["fingerprint_1", "fingerprint_2"]


def with_fingerprint(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add `FINGERPRINT_COLUMNS`, a hash of the key columns that treats null as a distinct value."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_args = ", ".join(f"`{name}`, isnull(`{name}`)" for name in key)
    return df.selectExpr(
        "*",
        *(
            f"xxhash64({seed}, {hash_args}) AS {name}"
            for seed, name in enumerate(FINGERPRINT_COLUMNS)
        ),
    )


def replace_key_with_fingerprint(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Replace the key columns with `FINGERPRINT_COLUMNS`."""
    return with_fingerprint(df, key).drop(*key)


def restore_key(
    result_df: DataFrame, source_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Restore the key as the leading columns of a result derived from `replace_key_with_fingerprint(source_df, key)`."""
    key_lookup = materialize(
        with_fingerprint(source_df.select(*key).distinct(), key), "keys"
    )
    return key_lookup.join(result_df, FINGERPRINT_COLUMNS).drop(*FINGERPRINT_COLUMNS)
