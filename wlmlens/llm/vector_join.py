"""Similarity join of embedding vectors by an epsilon grid order.

Unit vectors with a cosine of at least ``c`` lie within ``eps = sqrt(2 - 2c)`` of each other.  The
vectors of a label are sorted by the cells of an ``eps`` grid on the leading principal
dimensions and cut into sequence intervals.  Intervals whose bounding boxes lie further apart
than ``eps`` can't hold a pair; the others are joined recursively, halving
intervals until they are small, and skipping distant halves in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wlmlens.functions.components import connected_components
from wlmlens.llm.rows import groups_in_order, local_roots, read_table
from wlmlens.session import stored

#: Leading principal dimensions that order the vectors.
DIMENSIONS = 6
#: Vectors that the principal dimensions are computed from; any choice gives the same links.
BASIS_VECTORS = 10_000
LEAF = 256
#: Interval numbers hold a partition (from bit 32) and a place in it; shifted by these, they number
#: ever longer runs of intervals, of 32 shorter ones each.
RUNS = (0, 5, 10, 15, 32, 37, 42, 47)


def unit(vector: np.ndarray | None) -> np.ndarray | None:
    """The vector at length 1 in double precision, or None if it has no direction."""
    if vector is None:
        return None
    v = np.array([np.nan if x is None else x for x in vector], np.float64)
    if not len(v) or not np.isfinite(v).all() or not v.any():
        return None
    v = v / np.abs(v).max()
    return v / np.linalg.norm(v)


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Orthonormal leading axes, one per column."""
    centred = vectors - vectors.mean(axis=0)
    return np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :DIMENSIONS]


def distant(a: np.ndarray, b: np.ndarray, eps: float) -> bool:
    """Whether the bounding boxes of two sets of points are more than ``eps`` apart."""
    gap = np.maximum(0, np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)))
    return bool(gap @ gap > eps * eps * (1 + 1e-9))


def join_intervals(vectors: np.ndarray, points: np.ndarray, a: tuple, b: tuple, cosine: float) -> Iterator[tuple]:
    """Linked pairs between the intervals ``a`` and ``b`` (or within one), in small blocks.

    ``points`` are the vectors' leading principal coordinates.
    """
    eps = math.sqrt(2 - 2 * cosine)
    todo = [(a, b)]
    while todo:
        a, b = todo.pop()
        if a != b and distant(points[slice(*a)], points[slice(*b)], eps):
            continue
        if max(a[1] - a[0], b[1] - b[0]) <= LEAF:
            linked = vectors[slice(*a)] @ vectors[slice(*b)].T >= cosine
            i, j = np.nonzero(np.triu(linked, 1) if a == b else linked)
            if len(i):
                yield i + a[0], j + b[0]
            continue
        half = lambda x: [(x[0], sum(x) // 2), (sum(x) // 2, x[1])] if x[1] - x[0] > LEAF else [x]
        parts_a, parts_b = half(a), half(b)
        todo += [(p, q) for p in parts_a for q in parts_b if a != b or p <= q]


def near_intervals(boxes: DataFrame, eps: float, roots: int = 64) -> DataFrame:
    """Pairs ``low <= high`` of a label's intervals whose bounding boxes lie within ``eps``.

    ``boxes`` has label, size, interval and the corners ``lo0``, ``hi0``, ... of each interval.
    Runs of neighbouring intervals are joined first, from at most about ``roots`` runs per label,
    and only near runs are opened, so distant parts of a large label never meet.
    """
    corners = [f"{n}{k}" for k in range(DIMENSIONS) for n in ("lo", "hi")]
    level = lambda shift: F.shiftright("interval", shift)
    counts = boxes.groupBy("label", "size").agg(*[F.approx_count_distinct(level(s)).alias(f"n{s}") for s in RUNS])
    most = counts.agg(*[F.max(c) for c in counts.columns[2:]]).first()
    top = next((k for k, n in enumerate(most) if (n or 0) <= roots), len(RUNS) - 1)

    def side(name: str, depth: int) -> DataFrame:
        """Boxes of the runs at a depth, with the run above them; columns end in ``name``."""
        runs = boxes.withColumn("run", level(RUNS[depth])).groupBy("label", "size", "run").agg(
            *[(F.min if c.startswith("lo") else F.max)(c).alias(c + name) for c in corners]
        )
        above = F.lit(0) if depth == top else F.shiftright("run", RUNS[depth + 1] - RUNS[depth])
        return runs.withColumn("above" + name, above).withColumnRenamed("run", "run" + name)

    gaps = [F.greatest(F.lit(0.0), F.col(f"lo{k}_a") - F.col(f"hi{k}_b"), F.col(f"lo{k}_b") - F.col(f"hi{k}_a")) for k in range(DIMENSIONS)]
    near = sum((g * g for g in gaps), F.lit(0.0)) <= eps * eps * (1 + 1e-9)
    pairs = None
    for depth in range(top, -1, -1):
        a, b = side("_a", depth), side("_b", depth)
        if pairs is None:
            met = a.join(b, ["label", "size"])
        else:
            met = pairs.join(a, ["label", "size", "above_a"]).join(b, ["label", "size", "above_b"])
        pairs = met.where("run_a <= run_b").where(near).select(
            "label", "size", F.col("run_a").alias("above_a"), F.col("run_b").alias("above_b")
        )
    return pairs.select(F.col("above_a").alias("low"), F.col("above_b").alias("high"))


def join_vectors(embeddings: DataFrame, cosine: float = 0.98, interval: int = 1024) -> DataFrame:
    """Per vector (vec_id, embedding, label): its links and the group it belongs to.

    Two vectors are linked if their labels are equal and not NULL and the cosine of the angle
    between them is ``cosine`` or more, in double precision.  Vectors that are NULL, zero,
    or hold NULL or non-finite components, and vectors of different dimensions, aren't linked.
    Columns: vec_id; ``n_links``, other vectors linked directly; ``component_id``, the smallest vec_id
    reachable by links; ``kept``, whether that is the vector's own.

    Equal vectors are joined once and counted.  Rows that repeat a vec_id count as one vector
    each.  Rows without vec_id link with nothing.  An empty table gives no rows.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding")
    sample = [unit(r.embedding) for r in rows.select("embedding").limit(BASIS_VECTORS).collect()]
    by_size: dict[int, list] = {}
    for v in sample:
        if v is not None:
            by_size.setdefault(len(v), []).append(v)
    axes = {size: principal_axes(np.array(vs)) for size, vs in by_size.items()}
    eps = math.sqrt(2 - 2 * cosine)

    def project(v: np.ndarray) -> np.ndarray:
        point = v @ axes[len(v)] if len(v) in axes else v[:DIMENSIONS]
        return np.pad(point, (0, DIMENSIONS - len(point)))

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = [unit(v) for v in batch["embedding"]]
            points = [None if u is None else project(u) for u in units]
            yield pd.DataFrame(
                {
                    "vec_id": batch["vec_id"],
                    "label": batch["label"],
                    "vector": [None if u is None else u.tobytes() for u in units],
                    "cells": [None if p is None else np.floor(p / eps).astype("int32") for p in points],
                    "point": points,
                }
            )

    valid = rows.where("vec_id is not null and label is not null and embedding is not null").mapInPandas(
        prepare, "vec_id long, label string, vector binary, cells array<int>, point array<double>"
    )
    members = stored(valid.where("vector is not null"), "vectors")
    distinct = members.groupBy("label", "vector").agg(
        F.min("vec_id").alias("own"), F.count(F.lit(1)).alias("copies"), F.first("cells").alias("cells"), F.first("point").alias("point")
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Number the intervals of a sorted partition; none spans labels or dimensions."""
        part, number, room, last = TaskContext.get().partitionId(), 0, interval, None
        for batch in batches:
            numbers = []
            for label, size in zip(batch["label"], batch["size"]):
                if (label, size) != last or not room:
                    number, room, last = number + 1, interval, (label, size)
                room -= 1
                numbers.append((part << 32) + number)
            yield batch.drop(columns="cells").assign(interval=numbers)

    intervals = stored(
        distinct.withColumn("size", F.length("vector"))
        .repartitionByRange("label", "size", "cells", "own").sortWithinPartitions("label", "size", "cells", "own")
        .mapInPandas(cut, "label string, vector binary, own long, copies long, point array<double>, size int, interval long"),
        "intervals",
    )
    corners = [f(F.col("point")[k]).alias(f"{n}{k}") for k in range(DIMENSIONS) for n, f in (("lo", F.min), ("hi", F.max))]
    pairs = near_intervals(stored(intervals.groupBy("label", "size", "interval").agg(*corners), "boxes"), eps)
    sides = pairs.select("low", "high", F.col("low").alias("interval")).union(
        pairs.where("low < high").select("low", "high", F.col("high").alias("interval"))
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in groups_in_order(batches, ["low", "high"]):
            vectors = np.stack([np.frombuffer(v) for v in group["vector"]])
            points = np.stack(group["point"].to_numpy())
            own, copies = group["own"].to_numpy(), group["copies"].to_numpy()
            first = int((group["interval"] == group["low"]).sum())
            a, b = (0, first), (first, len(group)) if first < len(group) else (0, first)
            order = np.argsort(own)
            place = np.argsort(order)
            links, roots = np.zeros(len(own), np.int64), np.arange(len(own))
            for i, j in join_intervals(vectors, points, a, b, cosine):
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                # known roots and this block's pairs, reduced to new roots
                roots = local_roots(len(own), np.r_[np.arange(len(own)), place[i]], np.r_[roots, place[j]])
            found = pd.DataFrame({"own": own, "root": own[order][roots[place]], "links": links})
            yield found[found["links"] > 0]

    links = stored(
        intervals.join(sides, "interval").select("low", "high", "interval", "own", "copies", "point", "vector")
        .repartition("low", "high").sortWithinPartitions("low", "high", "interval", "own")
        .mapInPandas(compare, "own long, root long, links long"),
        "links",
    )
    joined = connected_components(links.select(F.col("own").alias("a"), F.col("root").alias("b")))
    found = (
        intervals.select("label", "vector", "own", "copies")
        .join(links.groupBy("own").agg(F.sum("links").alias("links")), "own", "left")
        .join(joined.withColumnRenamed("node", "own"), "own", "left")
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "own").alias("c"))
    )
    linked = members.join(found, ["label", "vector"]).select("vec_id", "n", "c").where("n > 0").distinct()
    return rows.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("c", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def similar_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among ``embeddings`` of the same label: cosine 0.98 or more."""
    return join_vectors(read_table(spark, folder, "embeddings"))
