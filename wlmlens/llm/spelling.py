"""Spelling variants: words one letter apart, and the form that each rare spelling stands for.

Words one edit apart have letter counts at a squared distance of at most two, so NumPy products of
letter-count blocks (Gram matrices) find every candidate, and only those have their edits verified.
To keep blocks small, the letters are dealt into four groups: an edit touches at most two of
them, so near words agree in all letters of some two groups and meet in the block of that agreement.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wlmlens.llm.byte_runs import find_runs, hash_runs, run_texts, text_slices
from wlmlens.llm.rows import read_table
from wlmlens.session import stored

#: Lead byte of U+00C0 to U+00FF in UTF-8.
_LEAD = 0xC3
_ASCII = np.zeros(256, bool)
_ASCII[[*range(65, 91), *range(97, 123)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: The step of CRC-32 for each value of the low byte.
_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, (_CRC >> 1) ^ np.uint32(0xEDB88320), _CRC >> 1).astype(np.uint32)

#: Letters by how often they occur in European texts, so that the groups get like shares.
_COMMON = "etaoinsrhdlucmfywgpbvkxqjz"
_GROUP = np.array([(_COMMON.index(chr(c)) if chr(c) in _COMMON else c) % 4 for c in range(256)])
_LETTER = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 256, dtype=np.int64)
_PAIRS = list(combinations(range(4), 2))
#: Most words of a block that one task compares at once, and of blocks that share a product.
TILE, BLOCK = 4096, 1024
#: Longest word whose edits are verified in arrays; longer ones are compared one by one.
WIDTH = 64


def prefix_checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, begun: np.ndarray) -> np.ndarray:
    """CRC-32 of texts that go on with ``data[start:start + length]`` after a part with checksum ``begun``."""
    order = np.argsort(-lengths, kind="stable")
    starts, falling, state = starts[order], -lengths[order], begun[order] ^ np.uint32(0xFFFFFFFF)
    for k in range(-int(falling[0]) if len(falling) else 0):
        n = int(np.searchsorted(falling, -k))  # those that go on
        state[:n] = _CRC[(state[:n] ^ data[starts[:n] + k]) & np.uint32(255)] ^ (state[:n] >> np.uint32(8))
    out = np.empty_like(state)
    out[order] = state ^ np.uint32(0xFFFFFFFF)
    return out


def count_words(documents: DataFrame, shortest: int = 6, drop_every: int | None = None) -> DataFrame:
    """How often each word of at least ``shortest`` letters occurs in all texts (doc_id, text): word, n.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case.  With ``drop_every``, typing
    errors are made for tests of the grouping: a word loses a letter wherever the checksum of
    ``<doc_id>:<word>`` is a multiple of it; the letter's place is the checksum modulo the word's length.
    NULL texts have no words; a NULL doc_id counts as empty.
    """

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").fill_null("").to_pylist()
            for row, data, rows in text_slices(batch.column("text")):
                lead = data == _LEAD
                inside = _ASCII[data] | lead
                inside[1:] |= lead[:-1]
                low = _LOWER[data]
                starts, ends = find_runs(inside, rows)
                leads = np.r_[0, np.cumsum(lead)]
                size = ends - starts - leads[ends] + leads[starts]
                starts, ends, size = starts[size >= shortest], ends[size >= shortest], size[size >= shortest]
                extra: Counter[str] = Counter()
                if drop_every and len(starts):
                    begun = np.array([zlib.crc32(f"{i}:".encode()) for i in ids[row : row + len(rows) - 1]], np.uint32)
                    owner = np.searchsorted(rows, starts, side="right") - 1
                    short = ends - starts <= 4 * WIDTH
                    sums = np.zeros(len(starts), np.uint32)
                    sums[short] = prefix_checksums(low, starts[short], (ends - starts)[short], begun[owner[short]])
                    for k in np.flatnonzero(~short):
                        sums[k] = zlib.crc32(low[starts[k] : ends[k]].tobytes(), int(begun[owner[k]]))
                    hit = sums % np.uint32(drop_every) == 0
                    for k in np.flatnonzero(hit & (size > shortest)):
                        word, at = low[starts[k] : ends[k]].tobytes().decode(), int(sums[k]) % int(size[k])
                        extra[word[:at] + word[at + 1 :]] += 1
                    starts, ends = starts[~hit], ends[~hit]
                _, first, n = np.unique(hash_runs(low, starts, ends), return_index=True, return_counts=True)
                found = run_texts(low, starts[first], ends[first])
                yield pa.RecordBatch.from_arrays([found, pa.array(n, pa.int64())], ["word", "n"])
                if extra:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(list(extra), pa.string()), pa.array(list(extra.values()), pa.int64())], ["word", "n"]
                    )

    texts = documents.select(F.col("doc_id").cast("string"), F.col("text").cast("string"))
    return texts.mapInArrow(words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_keys(words: list[bytes]) -> np.ndarray:
    """For each word and group of letters, a number that is equal for words with the same letters of that group."""
    lengths = np.array([len(w) for w in words])
    codes = np.frombuffer(b"".join(words), np.uint8)
    cell = np.repeat(np.arange(len(words)), lengths) * 4 + _GROUP[codes]
    out = np.zeros(len(words) * 4, np.int64)
    np.add.at(out, cell, _LETTER[codes])
    return out.reshape(-1, 4)


def one_edit_apart(a: bytes, b: bytes) -> bool:
    """Whether exactly one inserted, deleted or replaced letter makes one word the other."""
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[k + (len(a) == len(b)) :] == b[k + 1 :]


def near_pairs(words: list[bytes], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs i < j of one block's words with equal keys that are one edit apart.

    The Gram matrix of their letter counts gives squared distances; pairs at most two apart, of equal or
    neighbouring lengths, are verified.
    """
    lengths = np.array([len(w) for w in words])
    codes = np.frombuffer(b"".join(words), np.uint8)
    used, letter = np.unique(codes, return_inverse=True)
    cells = np.repeat(np.arange(len(words)), lengths) * len(used) + letter
    counts = np.bincount(cells, minlength=len(words) * len(used)).reshape(len(words), -1).astype(np.float32)
    norms = (counts * counts).sum(axis=1)
    found = []
    for lo in range(0, len(words), BLOCK):
        apart = norms[lo : lo + BLOCK, None] + norms[None, lo:] - 2 * (counts[lo : lo + BLOCK] @ counts[lo:].T)
        i, j = np.nonzero(apart < 2.5)
        i, j = i[i < j] + lo, j[i < j] + lo
        keep = (keys[i] == keys[j]) & (abs(lengths[i] - lengths[j]) <= 1)
        found.append((i[keep], j[keep]))
    i, j = (np.concatenate(x) for x in zip(*found))
    width = min(WIDTH, int(lengths.max()))
    left = np.array([w[:width] for w in words], f"S{width}").view(np.uint8).reshape(-1, width)
    right = np.array([w[::-1][:width] for w in words], f"S{width}").view(np.uint8).reshape(-1, width)
    near = np.zeros(len(i), bool)
    for lo in range(0, len(i), 1 << 16):
        a, b = i[lo : lo + (1 << 16)], j[lo : lo + (1 << 16)]
        same = np.logical_and.accumulate(left[a] == left[b], axis=1).sum(axis=1)
        same += np.logical_and.accumulate(right[a] == right[b], axis=1).sum(axis=1)
        near[lo : lo + (1 << 16)] = same >= np.maximum(lengths[a], lengths[b]) - 1
    for k in np.flatnonzero(np.maximum(lengths[i], lengths[j]) > width):
        near[k] = one_edit_apart(words[i[k]], words[j[k]])
    return i[near], j[near]


def near_words(words: DataFrame) -> DataFrame:
    """For each word (word, n) with near words: ``n_near`` of them, and the most frequent one, ``form``, with ``form_n``.

    Ties go to the smaller word by code point.  Blocks of more than ``TILE`` words are split, and
    each pair of their parts is compared by itself, so that no task holds a whole large block.
    """

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                keys = letter_keys([w.encode("latin-1") for w in batch["word"]])
                for q, (a, b) in enumerate(_PAIRS):
                    yield batch.assign(key=(keys[:, a] * 3 + keys[:, b]) * 8 + q)

    dealt = stored(words.select("word", "n").mapInPandas(blocks, "word string, n long, key long"), "letter-blocks")
    parts = F.ceil(F.count(F.lit(1)) * 2 / TILE).cast("int")
    large = dealt.groupBy("key").agg(parts.alias("parts")).where("parts > 2")
    split = (
        dealt.join(large, "key")
        .withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
        .select("word", "n", "key", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("word", "n", "key", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )
    zero = [F.lit(0).alias(c) for c in ("part", "low", "high")]
    small = dealt.join(large, "key", "left_anti").select("word", "n", "key", *zero)
    block = ["key", "low", "high"]

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        text = [w.encode("latin-1") for w in rows["word"]]
        places = rows[block].to_numpy()
        group = np.r_[0, np.cumsum((places[1:] != places[:-1]).any(axis=1))]
        i, j = near_pairs(text, group)
        keys, part = letter_keys(text), rows["part"].to_numpy()
        alike = np.stack([(keys[i][:, [a, b]] == keys[j][:, [a, b]]).all(axis=1) for a, b in _PAIRS], axis=1)
        # a pair counts in the first block that its words share, and there in one tile
        once = alike.argmax(axis=1) == places[i, 0] % 8
        once &= (part[i] != part[j]) | (places[i, 1] == places[i, 2])
        i, j, n, name = i[once], j[once], rows["n"].to_numpy(), rows["word"].to_numpy()
        one, other = np.r_[i, j], np.r_[j, i]
        place = np.empty(len(text), np.int64)
        place[sorted(range(len(text)), key=text.__getitem__)] = np.arange(len(text))
        order = np.lexsort((place[other], -n[other], one))
        one, other = one[order], other[order]
        word, first, count = np.unique(one, return_index=True, return_counts=True)
        best = other[first]
        return pd.DataFrame(
            {
                "word": name[word],
                "n_near": count,
                "form_n": n[best],
                "form": name[best],
            }
        )

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            places, lo = rows[block].to_numpy(), 0
            cuts = np.flatnonzero((places[1:] != places[:-1]).any(axis=1)) + 1
            while (k := np.searchsorted(cuts, lo + BLOCK)) < len(cuts):
                yield compare(rows.iloc[lo : cuts[k]])
                lo = cuts[k]
            rest = rows.iloc[lo:]
        if rest is not None and len(rest):
            yield compare(rest)

    met = small.unionByName(split).repartition(*block).sortWithinPartitions(*block)
    found = met.mapInPandas(pairs, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n")
    )


def group_spellings(words: DataFrame, ratio: int = 5) -> DataFrame:
    """The form that each spelling (word, n) stands for: its most frequent near word, if ``ratio`` times as frequent.

    Near words differ by one inserted, deleted or replaced letter.  Columns: word; ``form``, NULL for words that stand
    for themselves; ``root``, the last form when forms are followed; ``n``; ``n_near``; ``form_n``.
    An empty table gives no rows.
    """
    words = stored(words, "words")
    near = words.join(near_words(words), "word", "left")
    stands = F.col("form_n") >= ratio * F.col("n")
    found = stored(
        near.select(
            "word",
            F.when(stands, F.col("form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(stands, F.col("form_n")).alias("form_n"),
        ),
        "forms",
    )
    most = found.agg(F.max("n")).first()[0] or 1
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    # each step to a form multiplies n, and each round doubles the steps that are followed
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, ratio)))) + 1 if ratio > 1 else 0):
        later = roots.select(F.col("word").alias("root"), F.col("root").alias("later"))
        roots = stored(
            roots.join(later, "root", "left").select("word", F.coalesce("later", "root").alias("root")), "roots"
        )
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_spellings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of ``documents``, with a letter dropped from one word in 199."""
    words = count_words(read_table(spark, folder, "documents"), drop_every=199).where("n >= 5")
    return group_spellings(words)
