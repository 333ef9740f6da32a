"""Broadcast and salted joins between a large table and a lookup table that is usually, but not always, small."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from curbwatch.plans.lineage import materialize
from curbwatch.plans.sizing import estimate_task_count
from curbwatch.settings import (
    BROADCAST_LIMIT_BYTES,
    COPY_BUDGET_BYTES,
    SHUFFLE_PARTITIONS,
)


@dataclass(frozen=True)
class Lookup:
    """A lookup table and its measured size, which determines the join strategy.

    A table within the broadcast limit is broadcast to avoid shuffling the fact table. Otherwise, both sides are
    shuffled by join key and salt, because keys such as the city-wide zone are heavily skewed. If one replica per
    partition fits the copy budget, every key is salted, which avoids an extra scan of the fact table. If not, only hot
    keys are salted. Salts are row hashes, so partitioning is deterministic across task retries.
    """

    rows: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        """Materialize ``df`` and measure it, using its JSON size as a proxy for its in-memory size."""
        df = materialize(df)
        return cls(
            df, df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
        )

    @property
    def is_empty(self) -> bool:
        return self.size_bytes == 0

    @property
    def is_broadcast(self) -> bool:
        return self.size_bytes <= BROADCAST_LIMIT_BYTES.get(self.rows.sparkSession)

    def reshape(self, transform: Callable[[DataFrame], DataFrame]) -> Lookup:
        """Filter, project or explode the table, reusing its measured size. ``transform`` must not greatly enlarge it."""
        return replace(self, rows=transform(self.rows))

    def join_to(
        self,
        fact_df: DataFrame,
        *join_keys: str,
        how: str = "inner",
        hot_keys: bool = True,
    ) -> DataFrame:
        """Join with ``fact_df`` as the left side. ``how`` must be an inner join or any type of left join.

        Pass ``hot_keys=False`` to avoid the overhead of salting when the join keys cannot be skewed.
        """
        spark = fact_df.sparkSession
        if self.is_broadcast:
            return fact_df.join(broadcast(self.rows), list(join_keys), how)
        if not hot_keys:
            return fact_df.join(self.rows.hint("merge"), list(join_keys), how)
        n_partitions = SHUFFLE_PARTITIONS.get(spark)
        if (
            fact_df.isStreaming
            or self.size_bytes * n_partitions <= COPY_BUDGET_BYTES.get(spark)
        ):
            left_df, right_df = (
                df.withColumn("n_salts", lit(n_partitions))
                for df in (fact_df, self.rows)
            )
            return _join_by_salt(left_df, right_df, join_keys, how, n_partitions)
        return salted_join(fact_df, self.rows, *join_keys, how=how)


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, *join_keys: str, how: str = "inner"
) -> DataFrame:
    """Join two tables of any size, salting each hot key of ``fact_df`` in proportion to its row count.

    Rows of ``lookup_df`` are replicated only for hot keys. A key is hot if it exceeds a quarter of the average
    partition size, so there are at most four per partition and the list can be broadcast. Finding them takes two extra
    scans of the keys of ``fact_df``. The join sorts ``fact_df``, so it uses more partitions than the session's shuffle
    setting when the row count requires it.
    """
    spark = fact_df.sparkSession
    n_fact_rows = fact_df.count()
    n_partitions = max(
        SHUFFLE_PARTITIONS.get(spark), estimate_task_count(spark, n_fact_rows) or 1
    )
    rows_per_salt = n_fact_rows // (4 * n_partitions) + 1
    salt_counts = fact_df.groupBy(*join_keys).agg(
        expr(f"int(ceil(count(*) / {rows_per_salt})) AS n_salts")
    )
    hot_keys_df = broadcast(materialize(salt_counts.filter("n_salts > 1")))
    left_df, right_df = (
        df.join(hot_keys_df, list(join_keys), "left").fillna(1, "n_salts")
        for df in (fact_df, lookup_df)
    )
    return _join_by_salt(left_df, right_df, join_keys, how, n_partitions)


def _join_by_salt(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: tuple[str, ...],
    how: str,
    n_partitions: int,
) -> DataFrame:
    salted_df = fact_df.withColumn("salt", expr("pmod(hash(*), n_salts)")).drop(
        "n_salts"
    )
    replicated_df = lookup_df.withColumn(
        "salt", expr("explode(sequence(0, n_salts - 1))")
    ).drop("n_salts")
    if n_partitions > SHUFFLE_PARTITIONS.get(fact_df.sparkSession):
        salted_df, replicated_df = (
            df.repartition(n_partitions, *join_keys, "salt")
            for df in (salted_df, replicated_df)
        )
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "salt"], how).drop(
        "salt"
    )
