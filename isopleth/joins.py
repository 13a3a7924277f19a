"""Skew-resistant joins between a large table and a lookup table."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import NumericType

from isopleth.functions import array_literal, quoted
from isopleth.scratch import is_broadcastable
from isopleth.session import (
    repartition_for_parallelism,
    get_shuffle_partitions,
    estimate_partition_count,
)

_SLOTS_PER_TASK, _MOST_SLOTS = 16, 2**16


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    told_apart_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to a materialized lookup table, using a broadcast join if it is small and a salted join otherwise."""
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup), join_keys, how)
    return salted_join(df, lookup, join_keys, how, told_apart_by)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    told_apart_by: Sequence[str] = (),
) -> DataFrame:
    """Perform an inner, left, semi or anti shuffle join, salting the hot keys of ``df`` to avoid skew.

    Rows are first counted per hash bucket, which gives a fixed-size histogram. Rows in an oversized bucket are then
    spread over as many salt values as needed, and the lookup rows in that bucket are replicated for each salt. The
    salt is derived from a row's partition ID, numeric columns and ``told_apart_by`` columns rather than its position,
    so it is deterministic across task retries. Join keys must have the same types on both sides. The partition count
    is increased if there are too many rows to sort in the session's shuffle partitions.
    """
    shuffle_partitions = get_shuffle_partitions(df.sparkSession)
    num_buckets = min(_SLOTS_PER_TASK * shuffle_partitions, _MOST_SLOTS)
    bucket = pmod(xxhash64(*join_keys), lit(num_buckets)).cast("int")
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    num_partitions = estimate_partition_count(sum(bucket_counts.values()))
    skew_threshold = max(
        sum(bucket_counts.values()) / num_buckets * _SLOTS_PER_TASK / 4, 1
    )
    if max(bucket_counts.values(), default=0) <= skew_threshold:
        return _repartition_and_join(num_partitions, df, lookup, join_keys, how)

    num_salts = array_literal(
        (
            math.ceil(bucket_counts.get(i, 1) / skew_threshold)
            for i in range(num_buckets)
        ),
        "int",
    )[bucket]
    numeric_columns = (
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, NumericType)
    )
    salted = df.withColumn(
        "_salt",
        pmod(F.hash(spark_partition_id(), *numeric_columns, *told_apart_by), num_salts),
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return _repartition_and_join(
        num_partitions, salted, replicated_lookup, [*join_keys, "_salt"], how
    ).drop("_salt")


def _repartition_and_join(
    num_partitions: int,
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str,
) -> DataFrame:
    """Join the two sides, repartitioning first if ``num_partitions`` exceeds the session's shuffle partitions.

    Spark would push a semi or anti join below the repartition, so these are rewritten as left joins to distinct keys.
    """
    if num_partitions <= get_shuffle_partitions(df.sparkSession):
        return df.join(lookup, list(join_keys), how)
    df, lookup = (
        repartition_for_parallelism(side, *join_keys, at_least=num_partitions)
        for side in (df, lookup)
    )
    if not how.endswith(("semi", "anti")):
        return df.join(lookup.hint("merge"), list(join_keys), how)
    distinct_keys = lookup.select(*join_keys).distinct().withColumn("_known", lit(True))
    joined = df.join(distinct_keys.hint("merge"), list(join_keys), "left")
    return joined.filter("_known" if how.endswith("semi") else "_known IS NULL").drop(
        "_known"
    )
