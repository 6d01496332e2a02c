"""Skew-aware aggregation by key, with task sizes that stay bounded as the data grows."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyflow.functions.names import column

ROWS_PER_TASK = 250_000
_BUCKETS = 1024
_MAX_OVERFILL = 4

Summary = Callable[[DataFrame], DataFrame]


def key_bucket(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return the hash bucket of each row's key, ignoring collated strings because equal values may hash differently."""
    dtypes = rows.select(*map(column, keys)).dtypes
    hash_cols = [
        lit(None) if "collate" in dtype else column(key)
        for key, (_, dtype) in zip(keys, dtypes)
    ]
    return pmod(xxhash64(*hash_cols), lit(_BUCKETS))


def estimate_task_count(row_count: int, rows_per_task: int, soft_limit: int) -> int:
    """Estimate the task count, exceeding `soft_limit` only once tasks reach `_MAX_OVERFILL` times their target size."""
    ideal_count = math.ceil(row_count / rows_per_task)
    return max(1, min(ideal_count, soft_limit), math.ceil(ideal_count / _MAX_OVERFILL))


@dataclass(frozen=True)
class KeyDistribution:
    """Row counts for each `key_bucket` of `keys`. They affect only how work is partitioned, never the result."""

    keys: tuple[str, ...]
    sizes: Mapping[int, int]

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> KeyDistribution:
        """Count `rows` per bucket in one pass over the key columns."""
        return cls(
            tuple(keys), dict(rows.groupBy(key_bucket(rows, keys)).count().collect())
        )

    @property
    def row_count(self) -> int:
        return sum(self.sizes.values())

    def aggregate(
        self, rows: DataFrame, agg_func: Summary, skewed_agg_func: Summary | None = None
    ) -> DataFrame:
        """Apply `agg_func` to data in which most keys have few rows. All of its groupings must include `keys`.

        Map-side aggregation of such keys would hold a task's entire input in memory for little gain, so the rows
        are first repartitioned by key into tasks of about `ROWS_PER_TASK` rows. Only buckets skewed by a hot key
        are read separately and left to Spark's map-side aggregation. That does not apply to window functions, so
        an `agg_func` that uses one needs an equivalent `skewed_agg_func` that does not.
        """
        sc = rows.sparkSession.sparkContext
        # Spark streams shuffle writes up to this many partitions. Above that, it buffers each map task's output.
        bypass_threshold = int(
            sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
        )
        num_tasks = max(
            estimate_task_count(self.row_count, ROWS_PER_TASK, bypass_threshold),
            min(sc.defaultParallelism, bypass_threshold),
        )
        skew_threshold = self.row_count / _BUCKETS + ROWS_PER_TASK / 4
        skewed_buckets = sorted(
            bucket for bucket, size in self.sizes.items() if size > skew_threshold
        )
        if not skewed_buckets:
            return agg_func(rows.repartition(num_tasks, *map(column, self.keys)))
        is_skewed = key_bucket(rows, self.keys).isin(skewed_buckets)
        non_skewed_df = rows.filter(~is_skewed).repartition(
            num_tasks, *map(column, self.keys)
        )
        return agg_func(non_skewed_df).union(
            (skewed_agg_func or agg_func)(rows.filter(is_skewed))
        )
