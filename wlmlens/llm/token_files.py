"""Token ids as compressed byte planes with a chunk index.

A token table is a folder of Parquet files.  A row is a segment: whole documents
in ascending ``doc_id`` order, about ``SEGMENT_IDS`` ids or one longer document.

* ``part``, ``segment``: place in the order; ``first_id``: ids before it in its part;
* ``doc_ids``, ``lengths``: its documents and how many ids each one has;
* ``data``: the ids in blocks of ``BLOCK_IDS``.  A block's ids, as little-endian
  32-bit integers, are transposed into four byte planes, and each plane is one zstandard
  frame: the high bytes are nearly constant and almost vanish;
* ``frames``: the chunk index, the end of every frame in ``data``.

A reader finds a document by ``doc_ids`` and decodes only the blocks it spans.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wlmlens.llm.rows import read_table
from wlmlens.llm.token_ids import encoder, tokenizer_file
from wlmlens.session import scratch_path

BLOCK_IDS = 65_536
SEGMENT_IDS = 1 << 20
SEGMENT = (
    "part int, segment int, first_id long, n_ids long, "
    "doc_ids array<long>, lengths array<long>, frames array<long>, data binary"
)


def pack_planes(ids: np.ndarray, block: int = BLOCK_IDS) -> tuple[bytes, list[int]]:
    """Compress ids (unsigned 32-bit) to frames of byte planes; also where each frame ends."""
    frames, ends, end = [], [], 0
    compressor = zstandard.ZstdCompressor(level=1)
    for lo in range(0, len(ids), block):
        for plane in np.ascontiguousarray(ids[lo : lo + block], "<u4").view(np.uint8).reshape(-1, 4).T:
            frames.append(compressor.compress(plane.tobytes()))
            end += len(frames[-1])
            ends.append(end)
    return b"".join(frames), ends


def unpack_planes(data: bytes, ends: list[int], start: int, length: int, block: int = BLOCK_IDS) -> np.ndarray:
    """Ids ``start`` to ``start + length`` of a segment; decodes only the blocks they lie in."""
    first, last = start // block, -(-(start + length) // block)
    decompressor = zstandard.ZstdDecompressor()
    blocks = []
    for b in range(first, last):
        cuts = [ends[4 * b - 1] if b else 0, *ends[4 * b : 4 * b + 4]]
        planes = [np.frombuffer(decompressor.decompress(data[lo:hi]), np.uint8) for lo, hi in zip(cuts, cuts[1:])]
        blocks.append(np.ascontiguousarray(np.stack(planes, axis=1)).view("<u4").ravel())
    ids = np.concatenate(blocks) if blocks else np.empty(0, "<u4")
    return ids[start - first * block : start - first * block + length]


def write_token_table(documents: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Encode ``documents`` (doc_id, text) in ascending doc_id order into a new token table.

    ``end_id`` follows every document; NULL and empty texts have only it.  Rows
    without doc_id come first; rows that repeat a doc_id follow one another.  An
    empty table gives an empty token table.
    """

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        part, count, first = TaskContext.get().partitionId(), 0, 0
        doc_ids: list = []
        texts: list[bytes] = []

        def close() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(texts), "<u4")
            data, frames = pack_planes(ids)
            row = (part, count, first, len(ids), doc_ids, [len(t) // 4 for t in texts], frames, data)
            return pd.DataFrame([row], columns=[c.split()[0] for c in SEGMENT.split(", ")])

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                doc_ids.append(None if doc_id is pd.NA else int(doc_id))
                texts.append(own.encode(text) + end)
                size += len(texts[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield close()
                    count, first, size, doc_ids, texts = count + 1, first + size, 0, [], []
        if texts:
            yield close()

    ordered = (
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    ordered.mapInPandas(segments, SEGMENT).write.parquet(path)


def read_token_table(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of a token table: doc_id, start, n_tokens, ids_crc32 and ``ids``.

    ``start`` counts the ids of all documents before it.  ``ids_crc32`` is the
    checksum of the decoded ids as little-endian 32-bit integers.
    """
    table = spark.read.schema(SEGMENT).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = table.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        F.col("part"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")
    )

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = unpack_planes(row.data, row.frames, 0, row.n_ids)
                ends = np.cumsum(row.lengths)
                pieces = [ids[e - n : e] for e, n in zip(ends, row.lengths)]
                found = {
                    "doc_id": pd.array(row.doc_ids, "Int64") if row.doc_ids is not None else [],
                    "start": row.part_start + row.first_id + ends - row.lengths,
                    "n_tokens": row.lengths,
                    "ids_crc32": [zlib.crc32(p.tobytes()) for p in pieces],
                }
                yield pd.DataFrame(found | ({"ids": [p.astype("int32") for p in pieces]} if with_ids else {}))

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    # one row per written partition
    return table.join(F.broadcast(parts), "part").mapInPandas(documents, schema)


def token_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``documents`` as a token table and return what is read back, with checksums."""
    path = scratch_path(spark, "tokens")
    write_token_table(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), path, end_id=2)
    return read_token_table(spark, path, with_ids=False)
