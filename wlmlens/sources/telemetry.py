"""Reading telemetry tables.

A *source* is where the tables live:

* a folder path: each table is ``<folder>/<table>.parquet`` (a file or a
  folder of part files, possibly date-partitioned);
* a mapping of table name to DataFrame (already loaded, or streaming);
* ``catalog:<database>``: tables of the Spark catalog.

Tables are read with their declared schema so that a column missing in old
files comes back NULL instead of changing the plan, and so nothing is
inferred.  Filters and column selections applied afterwards reach the
Parquet scan (predicate pushdown and column pruning).
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Union

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wlmlens.schemas import ALIKE_KEYS, TELEMETRY_SCHEMAS

Source = Union[str, Mapping[str, DataFrame]]


def read_telemetry(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read one telemetry table from ``source`` with its declared schema."""
    if isinstance(source, Mapping):
        return source[table]
    schema = TELEMETRY_SCHEMAS[table]
    if source.startswith("catalog:"):
        database = source.split(":", 1)[1]
        df = spark.table(f"{database}.{table}")
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return spark.read.schema(schema).parquet(f"{source.rstrip('/')}/{table}.parquet")


def read_telemetry_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    dbtable: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a telemetry table over JDBC, split into parallel range reads.

    ``partition_column`` (for example ``query``) lets Spark issue
    ``num_partitions`` range queries in parallel instead of one.
    """
    props = dict(properties or {})
    reader = spark.read.options(**props)
    if partition_column is not None:
        df = reader.jdbc(
            url,
            dbtable,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
        )
    else:
        df = reader.jdbc(url, dbtable)
    schema = TELEMETRY_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def drop_repeats(df: DataFrame, table: str) -> DataFrame:
    """Collapse exact copies of rows of ``table``.

    Where the table promises that rows equal in a key are copies, the
    selection must include that key (``ALIKE_KEYS``); a table without such a
    key must be deduplicated on all its columns before projecting.  Apply
    after filters and projection, so only the needed columns are shuffled.
    """
    keys = ALIKE_KEYS.get(table, [])
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"deduplicating {table} needs its key columns {missing}")
    # When the selection holds the key, equal selections have equal keys and
    # equal keys are copies, so a plain distinct is exact; it runs as a hash
    # aggregate with a map-side partial step.
    return df.distinct()


def in_key_range(small: DataFrame, key: str, *tables: DataFrame) -> list[DataFrame]:
    """The rows of ``tables`` between the lowest and the highest ``key`` of ``small``.

    Ids rise with time, so files from before and after a window are skipped by their statistics.  Reads
    ``small`` once for the two bounds.
    """
    low, high = small.agg(F.min(key), F.max(key)).first()
    return [t.where(F.col(key).between(low, high) if low is not None else F.lit(False)) for t in tables]


def load(spark: SparkSession, source: Source, table: str, columns: list[str]) -> DataFrame:
    """Read ``table``, keep ``columns`` and collapse repeated rows."""
    return drop_repeats(read_telemetry(spark, source, table).select(*columns), table)


def table_job(fn, *tables: str):
    """A job ``(spark, source) -> DataFrame`` that reads ``tables`` and applies ``fn``."""
    from wlmlens.session import use_utc

    def run(spark: SparkSession, source: Source) -> DataFrame:
        use_utc(spark)
        return fn(*[read_telemetry(spark, source, t) for t in tables])

    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = fn.__doc__
    return run


def read_telemetry_stream(
    spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a telemetry table as a stream of its files, with the declared schema.

    ``<source>/<table>.parquet`` may be a folder of files (the usual layout
    of a landing area) or a single file, which is then picked out of
    ``source`` with a glob filter.
    """
    path = f"{source.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(TELEMETRY_SCHEMAS[table])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(source)
