"""Skew-resistant joins of per-vessel or per-file data, such as limits or headers, to readings.

A plain shuffle join on such a key would send all of the busiest vessel's readings to one task.
"""

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

# Lookups hold numbers and short strings, so this many cells take tens of megabytes.
BROADCAST_CELLS = 2_000_000
NUM_SALTS = 256

# Summary column holding the row count for each key.
KEY_ROWS = "key_rows"
ROWS_PER_SALT = 1_000_000
MAX_HOT_KEYS = 1 << 15

_SALT, _SHARES = "_salt", "_shares"


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: Literal["inner", "left"] = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join a lookup table, using a broadcast join if it is small and a salted join otherwise.

    `spread_by` is the column of `df` hashed for the salt and should vary within a key. `size` is
    the lookup's row count, which is computed if not provided.
    """
    size = lookup.count() if size is None else size
    if size * len(lookup.columns) <= BROADCAST_CELLS:
        return df.join(broadcast(lookup), list(keys), how)
    salted = df.withColumn(_SALT, pmod(F.hash(spread_by), NUM_SALTS))
    replicated = lookup.withColumn(_SALT, explode(sequence(lit(0), lit(NUM_SALTS - 1))))
    return salted.join(replicated, [*keys, _SALT], how).drop(_SALT)


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    aliases = {key: f"_their_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_summaries(
    df: DataFrame,
    summaries: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    size: int | None = None,
    rows_per_share: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join each row to its key's summary with a null-safe join that handles any key cardinality.

    A key is hot if its `KEY_ROWS` exceeds the salt bucket size. Its rows are salted by hashing the
    `spread_by` columns and its summary is replicated per salt; other summaries are not replicated.
    The bucket size starts at `rows_per_share` and grows with the table so that at most
    `MAX_HOT_KEYS` keys are hot, and only those keys are broadcast. `size` is the sum of `KEY_ROWS`,
    which is computed if not provided.
    """
    size = (
        summaries.agg(zeroifnull(F.sum(KEY_ROWS))).first()[0] if size is None else size
    )
    if size <= rows_per_share:
        return _null_safe_join(df, summaries.drop(KEY_ROWS), keys)
    num_salts = ceil(
        col(KEY_ROWS) / max(rows_per_share, math.ceil(size / MAX_HOT_KEYS))
    )
    hot_keys = broadcast(
        summaries.filter(num_salts > 1).select(*keys, num_salts.alias(_SHARES))
    )
    salt = zeroifnull(pmod(xxhash64(*spread_by), _SHARES))
    salted = _null_safe_join(df, hot_keys, keys, "left").withColumn(_SALT, salt)
    replicated = summaries.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
    return _null_safe_join(salted, replicated, [*keys, _SALT]).drop(
        _SALT, _SHARES, KEY_ROWS
    )
