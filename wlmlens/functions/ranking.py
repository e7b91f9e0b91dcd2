"""Ranking within groups without funnelling a large group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wlmlens.session import checkpoint_dir

SALT_BUCKETS = 64


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in the shared checkpoint folder and return the stored copy.

    Used where the same partition-tagged rows are read twice (counts and
    rows): a range shuffle evaluated twice may sample different bounds, so
    both reads must come from one stored result.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt: Column | None = None,
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered 1..k.

    Two stages: the top ``k`` of each (group, salt bucket) first, so a group
    holding a large share of the rows is split over ``buckets`` tasks; then
    the top ``k`` among at most ``k * buckets`` survivors per group.
    ``order`` must be total for the numbering to be deterministic.
    """
    salt = salt if salt is not None else F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))
    salted = df.withColumn("_salt", salt)
    first = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order))
    ).where(F.col("_r") <= k)
    return (
        first.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
        .where(F.col(rank_col) <= k)
        .drop("_salt", "_r")
    )


def ranks_within_groups(
    df: DataFrame, group: Sequence[str], value: str, rank_col: str = "rank"
) -> DataFrame:
    """Number the rows of each group 1..n by ascending ``value``.

    The rows are range-partitioned on (group, value), so a large group is
    spread over many partitions.  Each row's rank is its position inside its
    partition's run of the group plus the sizes of the same group's runs in
    earlier partitions; only one count per (partition, group) is aggregated
    and joined back.  Rows with equal values may swap ranks, which does not
    change any rank-based statistic.
    """
    keys = [F.col(c) for c in group] + [F.col(value)]
    sorted_df = materialize(
        df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumns(
            {"_part": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}
        )
    )
    runs = sorted_df.groupBy(*group, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(
        *group, "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    o = offsets.select(*[F.col(c).alias(f"_g_{c}") for c in group], "_part", "_first", "_offset")
    cond = F.col("_part") == F.col("_opart")
    for c in group:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    return (
        sorted_df.join(o.withColumnRenamed("_part", "_opart"), cond, "inner")
        .withColumn(rank_col, F.col("_offset") + F.col("_mid") - F.col("_first") + 1)
        .drop("_part", "_opart", "_mid", "_first", "_offset", *[f"_g_{c}" for c in group])
    )


def values_at_shares(df: DataFrame, group: Sequence[str], value: str, shares: Sequence[float]) -> DataFrame:
    """Per group its rows ``n`` and the exact values ``v0``, ``v1``... at the ranks ``ceil(share * n)``.

    ``value`` holds whole numbers of 0 or more.  Rows are counted per distinct value, with partial counts in
    each task, so no row is sorted and a large group is spread by its values.  The counts are
    summed per range of values (at most about a thousand ranges for each power of two); only the ranges that hold a
    wanted rank are then looked at value by value.  NULL group keys form groups of their own.
    """
    shift = F.greatest(F.length(F.bin(value)) - 11, F.lit(0))
    counts = materialize(
        df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_shift", shift)
        .withColumn("_range", F.col("_shift") * 2048 + F.call_function("shiftright", F.col(value), F.col("_shift")))
        .drop("_shift")
    )
    whole = Window.partitionBy(*group)
    ranges = (
        counts.groupBy(*group, "_range").agg(F.sum("_n").alias("_in"))
        .withColumn("_upto", F.sum("_in").over(whole.orderBy("_range")))
        .withColumn("n", F.sum("_in").over(whole))
    )
    wanted = [f"_w{i}" for i in range(len(shares))]
    for name, share in zip(wanted, shares):
        rank = F.ceil(F.col("n") * F.lit(str(share)).cast("decimal(10,6)"))
        ranges = ranges.withColumn(name, F.when((rank > F.col("_upto") - F.col("_in")) & (rank <= F.col("_upto")), rank))
    held = ranges.where(F.coalesce(*wanted).isNotNull()).select(
        *[F.col(c).alias(f"_g_{c}") for c in [*group, "_range"]], (F.col("_upto") - F.col("_in")).alias("_before"), "n", *wanted
    )
    same = F.lit(True)
    for c in [*group, "_range"]:
        same = same & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(*group, "_range").orderBy(value))
    found = counts.join(held, same).withColumn("_last", upto)
    at = lambda w: F.when((F.col(w) > F.col("_last") - F.col("_n")) & (F.col(w) <= F.col("_last")), F.col(value))
    return found.groupBy(*group, "n").agg(*[F.max(at(w)).alias(f"v{i}") for i, w in enumerate(wanted)])


def next_in_order(
    df: DataFrame, group: Sequence[str], order: str, carry: Sequence[str], prefix: str = "next_"
) -> DataFrame:
    """Attach to each row the following row of its group in ascending ``order``.

    The rows are range-partitioned on (group, order), so a group holding most
    rows spans many partitions.  Inside a partition the next row is a window
    ``lead`` over that partition alone; the last row of a partition takes the
    first row of the next non-empty partition, found in a table of one row
    per partition.  Columns ``order`` and ``carry`` of the next row are
    added with ``prefix``; they are NULL where the group ends.  ``order``
    should be unique within a group.
    """
    keys = [F.col(c) for c in group] + [F.col(order)]
    cols = [*group, order, *carry]
    parts = materialize(df.select(*cols).repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()))
    within = Window.partitionBy("_part").orderBy(*keys)
    nxt = parts.select(
        *cols, "_part",
        *[F.lead(c).over(within).alias(f"_n_{c}") for c in cols],
        F.lead(F.lit(True)).over(within).alias("_has_next"),
    )
    firsts = parts.groupBy("_part").agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*keys)).alias("_first")
    )
    following = Window.orderBy("_part").rowsBetween(1, Window.unboundedFollowing)
    boundary = firsts.select(
        F.col("_part").alias("_bpart"),
        F.first("_first", ignorenulls=True).over(following).alias("_f"),
    )
    joined = nxt.join(F.broadcast(boundary), F.col("_part") == F.col("_bpart"), "left")
    at_end = F.col("_has_next").isNull()
    same_next = F.lit(True)
    same_first = F.lit(True)
    for c in group:
        same_next = same_next & F.col(c).eqNullSafe(F.col(f"_n_{c}"))
        same_first = same_first & F.col(c).eqNullSafe(F.col(f"_f.{c}"))
    out = [F.col(c) for c in cols]
    for c in [order, *carry]:
        in_part = F.when(same_next, F.col(f"_n_{c}"))
        across = F.when(same_first, F.col(f"_f.{c}"))
        out.append(F.when(at_end, across).otherwise(in_part).alias(f"{prefix}{c}"))
    return joined.select(*out)
