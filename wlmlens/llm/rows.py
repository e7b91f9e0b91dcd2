"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession

#: White space that separates words: space and the controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The table ``<folder>/<table>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def split_words(text: str | None) -> list[bytes]:
    """The words of ``text`` (runs without white space, see ``WORD``) as UTF-8."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def shingle_hashes(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word ``size``-grams of a text.

    Words are compared in lower case.  A text with fewer words has one n-gram, its
    whole word sequence; a text without words has none.
    """
    words = split_words(text.lower()) if text else []
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(h) - size + 1)
    out = np.full(n, len(words) if len(words) < size else size, np.uint64)
    for k in range(min(size, len(h))):
        out = (out ^ h[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def groups_in_order(frames: Iterable[pd.DataFrame], keys: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Cut batches of rows that are sorted by ``keys`` into one frame per key.

    Holds one group at a time, also when it spans several batches.
    """
    keys, held = list(keys), []
    for frame in frames:
        if not len(frame):
            continue
        values = frame[keys].to_numpy()
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1), len(frame)]
        for lo, hi in zip(cuts, cuts[1:]):
            if held and (held[-1][keys].iloc[-1].to_numpy() != values[lo]).any():
                yield held[0] if len(held) == 1 else pd.concat(held, ignore_index=True)
                held = []
            held.append(frame.iloc[lo:hi])
    if held:
        yield held[0] if len(held) == 1 else pd.concat(held, ignore_index=True)


def local_roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 with links (i, j): the smallest node each one is connected to."""
    root = np.arange(n)
    while len(i):
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            break
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root
