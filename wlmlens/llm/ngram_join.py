"""Similarity join of documents on the Jaccard similarity of their word n-grams.

1. Each document gets a MinHash signature, cut into bands of ``rows`` values.
   Documents with the same n-gram set are one *class* from here on.
2. Classes that share a band value are candidates; linked candidates form a *pool*.
3. Only texts of pools are read again.  A pool's classes are compared on their full n-gram
   sets, in blocks, so that a large pool is spread over many tasks; a block returns counts and
   one link per class, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wlmlens.functions.components import connected_components
from wlmlens.llm.rows import groups_in_order, local_roots, read_table, shingle_hashes
from wlmlens.session import stored


def bands_for(similarity: float, recall: float, rows: int) -> int:
    """Bands needed so that a pair of this similarity shares one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def band_values(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit value per band from the MinHash signature of an n-gram set."""
    rng = np.random.default_rng(7)
    factors = rng.integers(1, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    signature = np.full(bands * rows, np.iinfo(np.uint64).max, np.uint64)
    for lo in range(0, len(grams), 4096):  # bounded memory for very long texts
        part = grams[lo : lo + 4096]
        np.minimum(signature, (factors[:, None] * part).min(axis=1), out=signature)
    value = np.zeros(bands, np.uint64)
    for column in signature.reshape(bands, rows).T:
        value = (value ^ column) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(31)
    return value.view(np.int64)


def overlaps(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Sizes of the pairwise intersections of sorted sets, as a matrix."""
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    same = values[1:] == values[:-1]
    shared = np.r_[same, False] | np.r_[False, same]  # n-grams of one set alone can't overlap
    starts = np.r_[True, ~same][shared]
    number, owner = np.cumsum(starts) - 1, owner[shared]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for lo in range(0, int(number[-1]) + 1 if len(number) else 0, columns):
        a, b = np.searchsorted(number, (lo, lo + columns))
        has = np.zeros((len(sets), min(columns, int(number[-1]) + 1 - lo)), np.float32)
        has[owner[a:b], number[a:b] - lo] = 1
        total += has @ has.T
    return total


def compare_block(block: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links among the classes of a block.  In a block of two slices, only those across."""
    sets = [np.frombuffer(g, np.uint64) for g in block["grams"]]
    sizes = np.array([len(s) for s in sets], np.float32)
    common = overlaps(sets)
    linked = common >= np.float32(similarity) * (sizes[:, None] + sizes - common) - 1e-3
    np.fill_diagonal(linked, False)
    part = block["slice"].to_numpy()
    if part.min() != part.max():
        linked &= part[:, None] != part
    i, j = np.nonzero(linked)
    doc = block["doc_id"].to_numpy()
    order = np.argsort(doc)
    place = np.empty(len(doc), np.int64)
    place[order] = np.arange(len(doc))
    roots = doc[order][local_roots(len(doc), place[i], place[j])[place]]
    links = linked @ block["copies"].to_numpy()
    return pd.DataFrame({"doc_id": doc, "root": roots, "links": links})[links > 0]


def join_similar(
    documents: DataFrame,
    similarity: float = 0.8,
    size: int = 5,
    recall: float = 0.9999,
    rows: int = 6,
    block: int = 128,
) -> DataFrame:
    """Per document (doc_id, text): its links to similar ones and their class.

    Two documents are linked when their sets of ``size``-word n-grams (lower case, see
    ``shingle_hashes``) have a Jaccard similarity of ``similarity`` or more.  Pairs just
    at that bound are found with probability ``recall``, closer ones almost surely.
    Columns: doc_id; ``n_links``, documents linked directly; ``class_id``, the smallest doc_id
    reachable by links; ``kept``, true for one document per class.

    NULL and blank texts have no n-grams and link with nothing.  Rows that repeat a
    doc_id count as one document each and share its class.  Rows without doc_id link
    with nothing and are kept.  An empty table gives no rows.
    """
    bands = bands_for(similarity, recall, rows)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams = [shingle_hashes(t, size) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "grams_id": [xxhash.xxh3_128_digest(g.tobytes()) if len(g) else None for g in grams],
                    "bands": [band_values(g, bands, rows) if len(g) else None for g in grams],
                }
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = stored(
        texts.where("doc_id is not null").mapInPandas(sign, "doc_id long, grams_id binary, bands array<long>"),
        "signatures",
    )
    classes = stored(
        signed.where("grams_id is not null")
        .groupBy("grams_id")
        .agg(F.min("doc_id").alias("own"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands")),
        "classes",
    )
    banded = classes.select("own", F.posexplode("bands").alias("band", "value"))
    buckets = (
        banded.groupBy("band", "value").agg(F.min("own").alias("first"), F.max("own").alias("last")).where("first < last")
    )
    candidates = banded.join(buckets, ["band", "value"]).select(F.col("own").alias("a"), F.col("first").alias("b"))
    pools = stored(connected_components(candidates), "pools")

    # slices per pool: about `block` classes each, larger ones in very large pools
    sizes = pools.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    slices = F.ceil(F.col("n") / F.least(F.greatest(F.col("n") / 24, F.lit(block)), F.lit(2048))).cast("int")
    members = (
        pools.join(sizes.select("component", slices.alias("slices")), "component")
        .join(classes.select(F.col("own").alias("node"), "copies"), "node")
        .withColumn("slice", F.pmod(F.xxhash64("node"), F.col("slices")).cast("int"))
    )

    def grams_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(grams=[shingle_hashes(t, size).tobytes() for t in batch["text"]])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in groups_in_order(batches, ["component", "low", "high"]):
            found = compare_block(group, similarity)
            if len(found):
                yield found

    others = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    blocks = (
        texts.join(members.withColumnRenamed("node", "doc_id"), "doc_id")
        .select("doc_id", "component", "slice", "slices", "copies", "text")
        .mapInPandas(grams_of, "doc_id long, component long, slice int, slices int, copies long, grams binary")
        .dropDuplicates(["doc_id"])
        .withColumn("other", others)
        .withColumns({"low": F.least("slice", "other"), "high": F.greatest("slice", "other")})
        .select("component", "low", "high", "slice", "doc_id", "copies", "grams")
        .repartition("component", "low", "high")
        .sortWithinPartitions("component", "low", "high")
    )
    links = stored(blocks.mapInPandas(compare, "doc_id long, root long, links long"), "links")
    joined = connected_components(links.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    found = (
        classes.select("grams_id", "own", "copies")
        .join(links.groupBy(F.col("doc_id").alias("own")).agg(F.sum("links").alias("links")), "own", "left")
        .join(joined.withColumnRenamed("node", "own"), "own", "left")
        .select(
            "grams_id",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "own").alias("class_id"),
        )
    )
    result = signed.select("doc_id", "grams_id").join(found, "grams_id", "left").select(
        "doc_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("class_id", "doc_id").alias("class_id"),
    )
    alone = texts.where("doc_id is null").select("doc_id", F.lit(0).cast("long").alias("n_links"), F.col("doc_id").alias("class_id"))
    return result.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def drop_similar(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``documents`` with one document of each class of similar ones; columns as before.

    Of rows that repeat both doc_id and text, one stays.
    """
    found = join_similar(documents, similarity)
    gone = found.where("not kept").select("doc_id").distinct()
    left = documents.join(gone, "doc_id", "left_anti").select(*documents.columns)
    repeated = found.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(repeated, "doc_id", "left_anti").union(once.select(*left.columns))


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies in ``documents``: five-word n-grams, Jaccard similarity 0.8 or more."""
    return join_similar(read_table(spark, folder, "documents"))
