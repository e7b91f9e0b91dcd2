"""Packing by concatenation: all documents end to end, cut into fixed windows.

Two passes: the first encodes the documents and sums their tokens by partition; running sums of
these totals tell where in the whole corpus each partition starts.  The second cuts at
the windows' edges.  A window that lies within one task is finished there; only the records
at the tasks' boundaries are joined with each other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wlmlens.llm.rows import read_table
from wlmlens.llm.token_ids import encoder, tokenizer_file
from wlmlens.session import stored

PIECE = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "offset"]
#: Documents, and windows, that a task hands on at once.
ROWS = 500


def tail_windows(total: int, capacity: int) -> list[int]:
    """Edges of the windows of the last tokens, which don't fill a window.

    They are cut into falling powers of two, lengths that need no padding.
    """
    edges = [total - total % capacity]
    for bit in reversed(range(capacity.bit_length())):
        if total % capacity >> bit & 1:
            edges.append(edges[-1] + (1 << bit))
    return edges


def concatenated_sequences(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Training sequences of ``capacity`` tokens cut from all documents (doc_id, text), end to end.

    A document is its ids and ``end_id``; NULL and empty texts have only that.  All
    sequences are full but the last ones, whose lengths are powers of two.  Returns ``sequence_id``,
    ``ids`` (little-endian 32-bit integers) and ``pieces``, the parts of documents in it in order: doc_id,
    ``start`` in the document, ``length``, ``ids_crc32``, the document's ``doc_tokens`` and the ``offset`` in
    the sequence.  Repeated rows and rows without doc_id are packed like any other.
    An empty table gives no rows.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, part, at = encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for lo in range(0, len(batch), ROWS):
                rows = batch.iloc[lo : lo + ROWS]
                ids = [own.encode(t) + end for t in rows["text"]]
                sizes = np.array([len(i) // 4 for i in ids], np.int64)
                places = at + np.cumsum(sizes) - sizes
                at += int(sizes.sum())
                yield pd.DataFrame({"part": part, "place": places, "doc_id": rows["doc_id"].astype("Int64").array, "ids": ids})

    encoded = stored(
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
            encode, "part int, place long, doc_id long, ids binary"
        ),
        "token-stream",
    )
    totals = encoded.groupBy("part").agg(F.sum(F.octet_length("ids") / 4).cast("long").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    total = totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    full, tail = total - total % capacity, np.array(tail_windows(total, capacity))

    def window(place: int) -> tuple[int, int, int]:
        """The window around a place: its number, start and end."""
        if place < full:
            return place // capacity, place - place % capacity, place - place % capacity + capacity
        k = int(np.searchsorted(tail, place, side="right")) - 1
        return full // capacity + k, int(tail[k]), int(tail[k + 1])

    columns = ["sequence_id", "offset", "size", "ids", "pieces"]
    kinds = [pa.int64()] * 3 + [pa.binary(), pa.list_(pa.struct([(name, pa.int64()) for name in PIECE]))]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, pieces, rows, begun, at = [], [], [], 0, -1
        number, first, stop = 0, 0, 0

        def close():
            rows.append((number, begun - first, stop - first, b"".join(held), list(pieces)))
            held.clear()
            pieces.clear()

        def handed() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds)], columns)
            rows.clear()
            return out

        for batch in batches:
            starts = zip(*(batch.column(c).to_pylist() for c in ("before", "place", "doc_id")))
            for (before, place, doc_id), value in zip(starts, batch.column("ids")):
                ids = value.as_py()
                start, n = 0, len(ids) // 4
                if held and before + place != at:  # what lies between is in another task
                    close()
                at = before + place
                while start < n:
                    if not held:
                        begun = at
                        number, first, stop = window(at)
                    length = min(n - start, stop - at)
                    part = ids[4 * start : 4 * (start + length)]
                    pieces.append(dict(zip(PIECE, (doc_id, start, length, zlib.crc32(part), n, at - first))))
                    held.append(part)
                    start, at = start + length, at + length
                    if at == stop:
                        close()
                if len(rows) >= ROWS:
                    yield handed()
        if held:
            close()
        if rows:
            yield handed()

    piece = ",".join(f"{name}:bigint" for name in PIECE)
    records = stored(
        encoded.join(F.broadcast(offsets), "part").select("before", "place", "doc_id", "ids").mapInArrow(
            cut, f"sequence_id long, offset long, size long, ids binary, pieces array<struct<{piece}>>"
        ),
        "windows",
    )
    whole = F.octet_length("ids") == 4 * F.col("size")
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids", "pieces")))  # at most ``capacity`` tokens together
    joined = records.where(~whole).groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda done, more: F.concat(done, more)).alias("ids"),
        F.flatten("parts.pieces").alias("pieces"),
    )
    return records.where(whole).select("sequence_id", "ids", "pieces").unionByName(joined)


def concatenated_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of ``documents`` lies in sequences of 2048 tokens cut from the whole corpus."""
    found = concatenated_sequences(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return found.select("sequence_id", F.explode("pieces").alias("p")).select(
        "p.doc_id", "p.start", "p.length", "p.ids_crc32", "p.doc_tokens", "sequence_id", "p.offset"
    )
