"""Mix the sources of a corpus to target weights, exact to the word and the same on every run.

A source's documents get hash-random keys and are range-sorted by them.  Prefix sums of
their sizes, first over partitions and then inside the one partition where the budget
ends, give the *cut*: the key up to which documents are taken.  The cuts, one row per source, are all
that is applied to the documents, so texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wlmlens.llm.rows import WORD, read_table
from wlmlens.session import stored

#: Up to this many sources, their table is broadcast; beyond, it is joined by a shuffle.
BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """Words of a text (see ``WORD``); 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: float) -> DataFrame:
    """Add ``target`` to a table with a row per source (``source``, ``source_size``).

    Sources in code point order, NULL last, take ``weights`` in turn and split ``share`` of the
    total size by them.  A target ends at ``repeats`` times its source; the excess is shared
    again by weight.  In ascending order of size per weight the ended sources come
    first, so running sums find where the common level per weight settles: at the
    first source that doesn't end, from which on the sums only fall.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    each = F.array(*[F.lit(float(w)) for w in weights])
    rows = sizes.withColumns(
        {
            "weight": F.get(each, (F.row_number().over(order) - 1) % len(weights)),
            "most": F.col("source_size") * float(repeats),
        }
    )
    by_ratio = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (
        F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    ) / F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    levels = rows.withColumn("level", level).withColumn("ends", F.col("level") * F.col("weight") >= F.col("most"))
    settled = F.max(F.when(~F.col("ends"), F.col("level"))).over(everything)
    return levels.select(
        "source",
        "source_size",
        F.when(F.col("ends"), F.col("most")).otherwise(settled * F.col("weight")).alias("target"),
    )


def _keyed(documents: DataFrame, seed: int) -> DataFrame:
    return documents.select(
        F.col("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.xxhash64(F.col("doc_id").cast("string"), F.lit(seed)).alias("key"),
        word_count(F.col("text").cast("string")).alias("size"),
    )


def _join_source(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, where NULL is a source like any other."""
    other = sources.withColumnRenamed("source", "_source")
    return rows.join(other, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def find_cuts(keyed: DataFrame, weights: Sequence[float], share: float, repeats: float) -> DataFrame:
    """Where each source's budget ends: whole ``epochs``, then documents with a key below ``cut_key``,
    then ``cut_words`` of the ``cut_size`` words at that key.
    """
    sorted_rows = stored(
        keyed.select("source", "key", "size").repartitionByRange("source", "key")
        .withColumn("part", F.spark_partition_id()),
        "mixing",
    )
    parts = sorted_rows.groupBy("source", "part").agg(F.sum("size").alias("n"))
    sizes = parts.groupBy("source").agg(F.sum("n").alias("source_size"))
    budget = source_targets(sizes, weights, share, repeats).withColumns(
        {"epochs": F.floor(F.try_divide(F.round("target"), "source_size"))}
    )
    budget = budget.select(
        "*", (F.round("target").cast("long") - F.col("epochs") * F.col("source_size")).alias("rest")
    )
    so_far = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("before", F.coalesce(F.sum("n").over(so_far), F.lit(0)))
    ending = _join_source(offsets, budget.select("source", "rest")).where("before <= rest and rest < before + n")
    # only the partition in which a budget ends is summed up row by row
    last = _join_source(sorted_rows, ending.select("source", F.col("part").alias("_part"), "before", "rest")).where(
        "part = _part"
    )
    by_key = last.groupBy("source", "key", "before", "rest").agg(F.sum("size").alias("cut_size"))
    running = F.sum("cut_size").over(
        Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    )
    at = by_key.withColumn("start", F.col("before") + F.coalesce(running, F.lit(0))).where(
        "start <= rest and rest < start + cut_size"
    )
    at = at.select("source", F.col("key").alias("cut_key"), "cut_size", (F.col("rest") - F.col("start")).alias("cut_words"))
    return _join_source(budget, at, "left")


def _apply(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add the source's cut to rows with ``source``, and ``taken`` from ``key`` and ``size``."""
    if cuts.count() <= BROADCAST_SOURCES:
        cuts = F.broadcast(cuts)
    part = (
        F.when(F.col("key") < F.col("cut_key"), F.col("size"))
        # documents that share the key of the cut share its words by size
        .when(F.col("key") == F.col("cut_key"), F.floor(F.col("cut_words") * F.col("size") / F.col("cut_size")))
        .otherwise(0)
    )
    taken = F.coalesce(F.col("epochs"), F.lit(0)) * F.col("size") + part
    return _join_source(rows, cuts).withColumn("taken", taken.cast("long"))


def mix_sources(
    documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: float = 2, seed: int = 17
) -> DataFrame:
    """How many words of each document (doc_id, source, text) a mix takes, repeats included.

    ``share`` is the size of the mix relative to the corpus; see ``source_targets`` for
    ``weights`` and ``repeats``.  A source is taken whole as often as its target allows, then
    in random order up to the exact word.  Columns: doc_id, source, ``size``,
    ``source_size``, ``target``, ``taken``.

    NULL texts have size 0.  Documents without source form one source.  Rows that repeat a
    doc_id in a source share one place in its order.  An empty table gives no rows.
    """
    keyed = stored(_keyed(documents, seed), "sizes")
    cuts = stored(find_cuts(keyed, weights, share, repeats), "cuts")
    return _apply(keyed, cuts).select("doc_id", "source", "size", "source_size", "target", "taken")


def mixed_documents(
    documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: float = 2, seed: int = 17
) -> DataFrame:
    """The mix itself: ``documents`` with a row for each time one is taken; columns as before.

    No document is cut: the one in which a source's budget ends is taken if half of it or more fits.  NULL and
    empty texts have no words to take, so they have no row.  An empty table gives no rows.
    """
    cuts = stored(find_cuts(_keyed(documents, seed), weights, share, repeats), "cuts")
    keys = F.xxhash64(F.col("doc_id").cast("string"), F.lit(seed))
    inner = documents.select(
        F.struct(*documents.columns).alias("row"),
        F.col("source").cast("string").alias("source"),
        keys.alias("key"),
        word_count(F.col("text").cast("string")).alias("size"),
    )
    taken = _apply(inner, cuts)
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all ``documents`` to weights 3, 1, 2 at 150% of their size, at most two repeats."""
    return mix_sources(read_table(spark, folder, "documents"))
