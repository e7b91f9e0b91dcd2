"""The wide history table: stamping, widening, writing, upgrading, reading.

Every metric's result set becomes rows of one wide table in which each row
fills only its own metric's columns.  A result set is keyed by
``(guid, row_no)``; the GUID is derived from the metric name and the run's
``as_of``, so a replayed run produces the same keys and can replace its own
partition.  The table is Parquet partitioned by ``snapshot_date`` and
``snapshot_time``, so reads by time range prune partitions; ``versions`` says how a
snapshot is replaced in one step.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wlmlens.functions import timeutil as tu
from wlmlens.functions.ranking import materialize
from wlmlens.plans.catalogue import read_result_set, update_catalogue
from wlmlens.plans.versions import VersionedTable
from wlmlens.session import stored
from wlmlens.schemas import HISTORY_SCHEMA, PER_QUEUE_COLUMNS, ZERO_DEFAULT_COLUMNS

ENVELOPE = ["guid", "row_no", "timestamp", "metric"]
PARTITIONS = ["snapshot_date", "snapshot_time"]
METRIC_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields if f.name not in ENVELOPE + PARTITIONS]
_TYPES = {f.name: f.dataType for f in HISTORY_SCHEMA.fields}


def result_guid(metric: Column, stamp: Column) -> Column:
    """A UUID-formatted key from the metric name and the run's timestamp."""
    # epoch seconds, not formatted text, so the key does not depend on the session zone
    h = F.md5(F.concat_ws("|", metric, F.unix_seconds(stamp).cast("string")))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def normalise_values(df: DataFrame, legacy_text: bool = False) -> DataFrame:
    """Make a result set storable.

    NULL numbers become 0 and timestamps are cut to whole seconds.  With
    ``legacy_text``, text also gets the old collector's treatment: NULL
    becomes ``'0'``, single quotes become double quotes and anything from
    `` GMT`` on (any case) is removed.
    """
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.NumericType):
            c = F.coalesce(c, F.lit(0).cast(field.dataType))
        elif isinstance(field.dataType, T.TimestampType):
            c = F.date_trunc("second", c)
        elif isinstance(field.dataType, T.StringType) and legacy_text:
            c = F.coalesce(
                F.regexp_replace(F.translate(c, "'", '"'), r"(?i) GMT.*$", ""), F.lit("0")
            )
        out.append(c.alias(field.name))
    return df.select(*out)


def consecutive_row_numbers(df: DataFrame, order: Sequence[Column], name: str = "row_no") -> DataFrame:
    """Number rows 1..n in ``order`` without moving them into one task.

    The frame is range-partitioned by the sort; each partition's rows are
    numbered locally and offset by the row counts of the partitions before
    it.  Only one count per partition (a bounded, tiny table) is broadcast.
    The sorted, tagged rows are stored once (``materialize``) so the counts
    and the numbered rows come from the same partitioning.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumns({"_part": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    )
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(_all_before()) - F.col("_n")).alias("_offset"),
    )
    local_index = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        sorted_df.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local_index + 1).cast("int"))
        .drop("_part", "_mid", "_offset")
    )


def _all_before():
    return Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def stamp_results(
    df: DataFrame,
    metric: str,
    as_of: datetime | str,
    order: Sequence[Column] = (),
    one_row: bool = False,
) -> DataFrame:
    """Give one result set its envelope: metric, whole-second UTC timestamp, GUID and row numbers.

    Rows are numbered by ``order`` and then by all remaining columns; a
    metric that always returns one row (``one_row``) is simply row 1.
    """
    stamp = tu.ts_lit(tu.utc(as_of).replace(microsecond=0))
    if one_row:
        numbered = df.withColumn("row_no", F.lit(1))
    else:
        total = list(order) + [F.col(c).asc_nulls_last() for c in df.columns]
        numbered = consecutive_row_numbers(df, total)
    return numbered.withColumns(
        {
            "metric": F.lit(metric),
            "timestamp": stamp,
            "guid": result_guid(F.lit(metric), stamp),
        }
    )


def widen_results(frames: Iterable[DataFrame]) -> DataFrame:
    """Put unlike stamped result sets in one table with the history schema.

    Absent columns are NULL, except the two per-queue defaults, which are 0
    on every other metric's rows.  Partition columns come from the stamp.
    """
    frames = list(frames)
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    cols = []
    for name in ENVELOPE + METRIC_COLUMNS:
        if name in union.columns:
            c = F.col(name).cast(_TYPES[name])
        else:
            c = F.lit(None).cast(_TYPES[name])
        if name in ZERO_DEFAULT_COLUMNS:
            c = F.coalesce(c, F.lit(0).cast(_TYPES[name]))
        cols.append(c.alias(name))
    cols.append(tu.utc_date("timestamp").alias("snapshot_date"))
    cols.append(_utc_clock("timestamp").alias("snapshot_time"))
    return union.select(*cols)


def _utc_clock(col: str) -> Column:
    """``HH:mm:ss`` of a timestamp in UTC, whatever the session zone."""
    secs = F.pmod(F.unix_seconds(F.col(col)), F.lit(86_400))
    return F.format_string(
        "%02d:%02d:%02d", (secs / 3600).cast("int"), (F.pmod(secs, F.lit(3600)) / 60).cast("int"), F.pmod(secs, F.lit(60))
    )


def history_table(spark: SparkSession, path: str) -> VersionedTable:
    """The history at ``path``, one partition per snapshot."""
    return VersionedTable(spark, path, HISTORY_SCHEMA, PARTITIONS)


def append_history(
    df: DataFrame, target: str, replace: bool = False, metrics: Iterable[str] | None = None
) -> None:
    """Append history rows to the table at ``target``, and note their result sets in its catalogue.

    With ``replace``, the snapshots present in ``df`` take the place of their
    earlier runs, so a rerun is idempotent.  If ``metrics`` names what the run
    computed, only those metrics are replaced, also where one has no rows now; the
    snapshot's other metrics are carried over, and so are older rows without a metric.
    All rows become visible in one step: a run that stops before leaves the history as it was.
    """
    table = history_table(df.sparkSession, target)
    now = table.state()
    if replace and metrics is not None and now.parts:
        df = stored(df, "history")
        own = {tuple(r) for r in df.select(*[F.col(k).cast("string") for k in PARTITIONS]).distinct().collect()}
        other = F.col("metric").isNull() | ~F.col("metric").isin(*metrics)
        carried = table.read(lambda values: tuple(values[k] for k in PARTITIONS) in own, now).where(other)
        df = df.unionByName(carried.select(*df.columns))
    table.write(df, replace=replace, read_at=now if replace else None)
    update_catalogue(table, METRIC_COLUMNS)


def append_history_jdbc(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 10_000
) -> None:
    """Append history rows to a table of a relational database, in batched parallel inserts.

    Each task inserts its rows in batches of ``batch_size`` within one
    transaction per task; the partition columns are written as plain columns.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    props.setdefault("isolationLevel", "READ_COMMITTED")
    df.write.mode("append").jdbc(url, table, properties=props)


def compact_history(spark: SparkSession, path: str, first_day: date, last_day: date) -> int:
    """Rewrite the snapshots of ``[first_day, last_day]`` that have several files as one file each.

    Returns the number of snapshots rewritten.  Readers see the old files until all new ones are complete.
    """
    table = history_table(spark, path)
    done = table.compact(lambda values: str(first_day) <= values["snapshot_date"] <= str(last_day))
    update_catalogue(table, METRIC_COLUMNS)
    return len(done)


def add_queue_columns(spark: SparkSession, table: str) -> None:
    """Add the missing per-queue columns to an older history table of the catalog, in place.

    No data file changes: older rows read as NULL, or 0 for the two columns with that default.
    """
    present = spark.table(table).columns
    missing = [
        f"{c} {_TYPES[c].simpleString()}" + (" DEFAULT 0" if c in ZERO_DEFAULT_COLUMNS else "")
        for c in PER_QUEUE_COLUMNS
        if c not in present
    ]
    if missing:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(missing)})")


def upgrade_history(df: DataFrame) -> DataFrame:
    """Add the six per-queue columns to older history rows; two of them default to 0."""
    missing = {
        c: (F.lit(0) if c in ZERO_DEFAULT_COLUMNS else F.lit(None)).cast(_TYPES[c])
        for c in PER_QUEUE_COLUMNS
        if c not in df.columns
    }
    upgraded = df.withColumns(missing) if missing else df
    ordered = [f.name for f in HISTORY_SCHEMA.fields if f.name in upgraded.columns]
    extra = [c for c in upgraded.columns if c not in ordered]
    return upgraded.select(*ordered, *extra)


def upgrade_history_table(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the older history table at ``source`` into ``target`` with the new columns."""
    upgraded = history_table(spark, source).read().fillna(0, ZERO_DEFAULT_COLUMNS)
    table = history_table(spark, target)
    table.write(upgraded, replace=True)
    update_catalogue(table, METRIC_COLUMNS)
    return read_history(spark, target)


def read_history(
    spark: SparkSession,
    path: str,
    start: datetime | str | None = None,
    end: datetime | str | None = None,
    guid: str | None = None,
    metric: str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """History rows by time range ``[start, end)``, result set (GUID) or metric.

    Only the days between the time bounds are opened, and for a GUID only its own
    snapshot, found in the catalogue.  ``columns`` keeps the envelope plus those
    metric columns.
    """
    table = history_table(spark, path)
    first, last = (str(tu.utc(t).date()) if t is not None else "" for t in (start, end))
    if guid is not None:
        df = read_result_set(table, guid)
    else:
        df = table.read(lambda values: first <= values["snapshot_date"] and (not last or values["snapshot_date"] <= last))
    if start is not None:
        df = df.where(F.col("timestamp") >= tu.ts_lit(start))
    if end is not None:
        df = df.where(F.col("timestamp") < tu.ts_lit(end))
    if metric is not None:
        df = df.where(F.col("metric") == metric)
    if columns is not None:
        df = df.select(*ENVELOPE, *columns, *PARTITIONS)
    return df
