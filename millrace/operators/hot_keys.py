"""Skew-resistant many-to-one joins that stay balanced when a single hot key holds most of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.execution import materialize

BROADCAST_THRESHOLD_BYTES = 64 * 2**20
ROWS_PER_SALT = 10_000_000

_SALT = "_salt"
_NUM_SALTS = "_shares"
_GROUP_SALT_BUCKETS = 1024
_DEFAULT_SALT_BUCKETS = 64


def measure_size_bytes(df: DataFrame) -> int:
    """Return the in-memory size of a DataFrame of plain columns, measured by a Spark job rather than estimated."""
    row_size = F.lit(8 * (len(df.columns) + 1)).cast("long")
    for name, data_type in df.dtypes:
        if data_type in ("string", "binary"):
            row_size += F.zeroifnull(F.octet_length(name))
        elif "<" in data_type:
            row_size += F.zeroifnull(F.octet_length(F.col(name).cast("string")))
    return df.agg(F.sum(row_size)).first()[0] or 0


class LookupTable:
    """A table with one row per join key, materialized and measured once for joins to much larger tables.

    It is broadcast if it fits in ``broadcast_bytes``. Otherwise the join shuffles, and any key with more than
    ``share_rows`` rows is salted into buckets of about that size, with its lookup row replicated to each.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
        share_rows: int = ROWS_PER_SALT,
    ) -> None:
        self.facts = materialize(df)
        self._keys = list(keys)
        self._bytes = measure_size_bytes(self.facts)
        self._is_small = self._bytes <= broadcast_bytes
        self._share_rows = share_rows

    @property
    def is_empty(self) -> bool:
        return self._bytes == 0

    def join_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to this table. If the table can't be broadcast, ``df`` is scanned once more to find hot keys."""
        if self._is_small:
            return df.join(F.broadcast(self.facts), self._keys, how)
        with_num_salts = self._share_counter(df)
        salted = (
            with_num_salts(df)
            .withColumn(_SALT, F.pmod(F.spark_partition_id(), _NUM_SALTS))
            .drop(_NUM_SALTS)
        )
        replicated = (
            with_num_salts(self.facts)
            .withColumn(_SALT, F.expr(f"explode(sequence(0, {_NUM_SALTS} - 1))"))
            .drop(_NUM_SALTS)
        )
        return salted.join(
            replicated.hint("shuffle_merge"), [*self._keys, _SALT], how
        ).drop(_SALT)

    def _share_counter(self, df: DataFrame) -> Callable[[DataFrame], DataFrame]:
        """Return a function that adds each key's salt bucket count to either side of the join."""
        if not df.isStreaming:
            num_salts = (
                F.ceil(F.count("*") / self._share_rows).cast("int").alias(_NUM_SALTS)
            )
            hot_keys = LookupTable(
                df.groupBy(self._keys).agg(num_salts).filter(F.col(_NUM_SALTS) > 1),
                self._keys,
            )
            if hot_keys._is_small:
                return lambda side: hot_keys.join_to(side, "left").fillna(
                    {_NUM_SALTS: 1}
                )
        # Salt every key for streams, which can't be counted in advance, or if there are too many hot keys to broadcast.
        return lambda side: side.withColumn(_NUM_SALTS, F.lit(_DEFAULT_SALT_BUCKETS))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: Column, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, like a window over ``keys`` but with each group spread across tasks.

    Rows are salted by ``salt_by``, and a group's aggregates are replicated only to the salts that occur in it, so
    small groups add no overhead. Rows with a null key are dropped.
    """
    salted = df.withColumn(_SALT, F.pmod(F.hash(salt_by), F.lit(_GROUP_SALT_BUCKETS)))
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups = salted.groupBy(*keys).agg(*agg_exprs, F.collect_set(_SALT).alias(_SALT))
    return salted.join(groups.withColumn(_SALT, F.explode(_SALT)), [*keys, _SALT]).drop(
        _SALT
    )
