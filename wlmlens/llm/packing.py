"""Best-fit packing of tokenized documents into fixed-length training sequences.

Pieces of equal length are interchangeable, so the packing is planned on a
histogram with at most ``capacity`` rows, however large the corpus: each planned
*filling* (lengths that share a sequence) is used for as many sequences as the
counts allow.  The pieces are then numbered within their length and looked up in the plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wlmlens.llm.rows import read_table
from wlmlens.llm.token_ids import encoder, tokenizer_file
from wlmlens.session import stored

#: (lengths in the sequence, how many sequences are filled so)
Plan = list[tuple[tuple[int, ...], int]]


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Best-fit decreasing on a histogram: each piece goes where it leaves the least room."""
    open_: dict[int, list[list]] = {}  # room left -> [lengths, sequences]
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for room in sorted(r for r in open_ if r >= length):
            while left and open_.get(room):
                lengths, n = open_[room].pop()
                times = room // length
                full = min(n, left // times)
                rest = min(left - full * times, times) if full < n else 0
                for k, used in ((times, full), (rest, int(rest > 0))):
                    if used:
                        open_.setdefault(room - k * length, []).append([lengths + (length,) * k, used])
                if n - full - int(rest > 0):
                    open_[room].append([lengths, n - full - int(rest > 0)])
                left -= full * times + rest
            if not left:
                break
        times = capacity // length
        if left // times:
            open_.setdefault(capacity - times * length, []).append([(length,) * times, left // times])
        if left % times:
            open_.setdefault(capacity - left % times * length, []).append([(length,) * (left % times), 1])
    return [(tuple(lengths), n) for groups in open_.values() for lengths, n in groups]


def fillings(counts: dict[int, int], room: int, most_waste: int, width: int, steps: int = 400) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` from ``counts``, least waste first, at most ``width``.

    A filling is dominated if one of its pieces, or two together, could be replaced by a
    single larger available piece that still fits: what that frees packs at least as well.
    """
    lengths = sorted(n for n, k in counts.items() if k and n <= room)
    found: dict[tuple[int, ...], int] = {}

    def dominated(chosen: tuple[int, ...], waste: int) -> bool:
        used = Counter(chosen)
        pairs = [a + b for i, a in enumerate(chosen) for b in chosen[i + 1 :]] if len(chosen) < 12 else []
        for size, least in [(a, a + 1) for a in used] + [(p, p) for p in pairs]:
            k = bisect_right(lengths, size + waste) - 1
            if k >= 0 and lengths[k] >= least and counts[lengths[k]] > used[lengths[k]]:
                return True
        return False

    stack = [((), room, len(lengths))]
    while stack and steps and len(found) < width:
        steps -= 1
        chosen, left, top = stack.pop()
        k = min(bisect_right(lengths, left), top)
        while k and counts[lengths[k - 1]] <= chosen.count(lengths[k - 1]):
            k -= 1
        if not k:
            if left <= most_waste and chosen not in found and not dominated(chosen, left):
                found[chosen] = left
            continue
        if k > 1:
            stack.append((chosen, left, k - 1))
        stack.append(((*chosen, lengths[k - 1]), left - lengths[k - 1], k))
    return sorted(found, key=found.get)


def plan_sequences(counts: dict[int, int], capacity: int, nodes: int = 8_000, width: int = 4) -> Plan:
    """Pack a histogram of lengths into as few sequences as the search finds.

    Bin completion: branch on the undominated fillings around the largest piece left,
    each used for as many sequences as the counts allow, and cut a branch once its waste
    rules out beating the incumbent.  The first incumbent is the best-fit packing.  The search
    ends at the lower bound (then the plan is optimal) or after ``nodes`` branches.
    """
    counts = {n: k for n, k in counts.items() if k}
    total = sum(n * k for n, k in counts.items())
    bound = max(-(-total // capacity), sum(k for n, k in counts.items() if 2 * n > capacity))
    best = best_fit(counts, capacity)
    size = sum(n for _, n in best)

    def branches(left: dict[int, int], waste: int) -> Iterator[tuple[tuple[int, ...], int, int]]:
        largest = max(left)
        others = left | {largest: left[largest] - 1}
        allowed = (size - 1) * capacity - total - waste
        for chosen in fillings(others, capacity - largest, allowed, width):
            full = (largest, *chosen)
            times = min(left[n] // k for n, k in Counter(full).items())
            yield full, times, capacity - sum(full)

    path: Plan = []
    stack = [(counts, 0, branches(counts, 0))] if counts and size > bound else []
    while stack and nodes:
        nodes -= 1
        left, waste, options = stack[-1]
        option = next(options, None)
        if option is None:
            stack.pop()
            if path:
                path.pop()
            continue
        full, times, lost = option
        times = min(times, ((size - 1) * capacity - total - waste) // lost) if lost else times
        if not times:
            continue
        rest = dict(left)
        for n in full:
            rest[n] -= times
        rest = {n: k for n, k in rest.items() if k}
        path.append((full, times))
        if rest:
            stack.append((rest, waste + times * lost, branches(rest, waste + times * lost)))
            continue
        best, size = list(path), sum(n for _, n in path)
        path.pop()
        if size == bound:
            break
    return best


def placements(plan: Plan) -> pd.DataFrame:
    """Which pieces of a length go where: rows sorted by length and rank.

    Pieces ``first`` and later of ``length`` take ``times`` places, from ``offset`` on, in each
    of the sequences from ``sequence`` on.
    """
    rows, taken, sequence = [], Counter(), 0
    for lengths, n in plan:
        offset = 0
        for length, times in sorted(Counter(lengths).items(), reverse=True):
            rows.append((length, taken[length], times, sequence, offset))
            taken[length] += n * times
            offset += length * times
        sequence += n
    return pd.DataFrame(rows, columns=["length", "first", "times", "sequence", "offset"]).sort_values(["length", "first"])


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every document (doc_id, text) in sequences of at most ``capacity`` tokens.

    A document is its ids and ``end_id``; NULL and empty texts have only that.
    Longer documents are cut into full pieces after a first one that may be shorter.
    Returns a row per piece: doc_id, ``piece``, ``start`` in the document, ``length``,
    ``ids_crc32`` of its ids as little-endian 32-bit integers, ``sequence_id`` and ``offset``
    there; sequences are filled without gaps.  Repeated rows and rows without doc_id are
    packed like any other.  An empty table gives no rows.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, part, seen = encoder(tokenizer), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for row, text in enumerate(batch["text"]):
                ids = own.encode(text) + end
                first = (len(ids) // 4 - 1) % capacity + 1
                cuts = [0, *range(first, len(ids) // 4 + 1, capacity)]
                for piece, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((row, piece, lo, hi - lo, zlib.crc32(ids[4 * lo : 4 * hi]), part, seen[hi - lo]))
                    seen[hi - lo] += 1
            columns = ["row", "piece", "start", "length", "ids_crc32", "part", "place"]
            found = pd.DataFrame(rows, columns=columns)
            found.insert(0, "doc_id", batch["doc_id"].astype("Int64").take(found.pop("row")).array)
            yield found

    cut = stored(
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
            pieces, "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long"
        ),
        "pieces",
    )
    by_part = cut.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    # at most one row per length up to the capacity
    plan = placements(plan_sequences({r.length: r.n for r in cut.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}, capacity))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    table = {int(length): rows.to_numpy() for length, rows in plan.groupby("length")}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = np.empty(len(batch), np.int64), np.empty(len(batch), np.int64)
            for length, at in batch.groupby("length").indices.items():
                rows, rank = table[length], batch["rank"].to_numpy()[at]
                row = rows[np.searchsorted(rows[:, 1], rank, side="right") - 1]
                nth = rank - row[:, 1]
                sequence[at] = row[:, 3] + nth // row[:, 2]
                offset[at] = row[:, 4] + nth % row[:, 2] * length
            yield batch.drop(columns="rank").assign(sequence_id=sequence, offset=offset)

    return (
        cut.join(before, ["length", "part"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("place")).alias("rank"))
        .mapInPandas(
            place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
        )
    )


def packed_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack ``documents`` into sequences of 2048 tokens of the byte-level vocabulary."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
