"""A catalogue of stored result sets, kept beside a history table.

Each result set (one GUID) of each snapshot has one small row: when it was read, how many rows it has, and which
metric columns it fills.  So a reader finds a result set by GUID or metric and opens only its own snapshot.
The catalogue notes which state of the history it covers; an update reads only the snapshots changed since.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wlmlens.functions import timeutil as tu
from wlmlens.plans.versions import Commit, VersionedTable
from wlmlens.schemas import ZERO_DEFAULT_COLUMNS

COVERS = "covers"


def catalogue_of(history: VersionedTable) -> VersionedTable:
    """The catalogue's own table, in a folder that readers of the history skip."""
    fields = [f for f in history.schema.fields if f.name in history.keys]
    own = T.StructType().add("guid", "string").add("timestamp", "timestamp").add("rows", "long")
    own = own.add("filled", T.ArrayType(T.StringType()))
    return VersionedTable(history.spark, f"{history.path}/_result_sets", T.StructType([*own.fields, *fields]), history.keys)


def _is_filled(column: str) -> Column:
    """Whether some row has a value; 0 is none in columns that have it by default."""
    value = F.col(column).isNotNull()
    return F.max(value & (F.col(column) != 0) if column in ZERO_DEFAULT_COLUMNS else value)


def update_catalogue(history: VersionedTable, columns: Sequence[str]) -> VersionedTable:
    """Bring the catalogue up to date with the history, whose metric columns are ``columns``."""
    catalogue, now = catalogue_of(history), history.state()
    covers = catalogue.state().marks.get(COVERS)
    seen = history.state(int(covers)).parts if covers else {}
    changed = {p: v for p, v in now.parts.items() if seen.get(p) != v}
    if not changed:
        return catalogue
    rows = history.read(state=Commit(now.number, changed, {}))
    flags = [_is_filled(c).alias(f"_has_{c}") for c in sorted(columns)]
    sets = rows.groupBy("guid", *history.keys).agg(
        F.min("timestamp").alias("timestamp"), F.count(F.lit(1)).alias("rows"), *flags
    )
    filled = F.array_compact(F.array(*[F.when(F.col(f"_has_{c}"), F.lit(c)) for c in sorted(columns)]))
    catalogue.write(
        sets.select("guid", "timestamp", "rows", filled.alias("filled"), *history.keys),
        replace=True,
        marks={COVERS: str(now.number)},
    )
    return catalogue


def result_sets(catalogue: VersionedTable) -> DataFrame:
    """One row per GUID: guid, timestamp, ``snapshot`` (its UTC hour), rows, ``filled`` columns, ``latest``.

    ``latest`` is false where a repeated run of the same hour filled the same columns later.
    """
    sets = (
        catalogue.read()
        .groupBy("guid")
        .agg(
            F.min("timestamp").alias("timestamp"),
            F.sum("rows").alias("rows"),
            F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_list("filled")))), ",").alias("filled"),
        )
        .withColumn("snapshot", tu.utc_hour("timestamp"))
    )
    newest = Window.partitionBy("snapshot", "filled").orderBy(F.desc("timestamp"), F.desc("guid"))
    latest = (F.row_number().over(newest) == 1).alias("latest")
    return sets.select("guid", "timestamp", "snapshot", "rows", "filled", latest)


def read_result_set(history: VersionedTable, guid: str) -> DataFrame:
    """The rows of one result set; only the snapshots that hold it are opened.

    Without an up-to-date catalogue the whole history is searched.
    """
    catalogue, now = catalogue_of(history), history.state()
    where = None
    if catalogue.state().marks.get(COVERS) == str(now.number):
        found = catalogue.read().where(F.col("guid") == guid).select(*[F.col(k).cast("string") for k in history.keys])
        places = [tuple(r) for r in found.distinct().collect()]
        where = lambda values: tuple(values[k] for k in history.keys) in places
    return history.read(where, now).where(F.col("guid") == guid)
