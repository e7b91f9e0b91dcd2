"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

Every text becomes a sparse TF-IDF vector over all words of the examples, and its exact nearest examples are
found with an inverted index in blocks: the largest weight of a word in a block bounds the cosine of all
its examples, so that blocks which can't hold a near one are never scored.  Near examples weigh more in the vote, and
votes are calibrated on the examples themselves, each one scored without its own vote.  Near copies of
one text are one example.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wlmlens.llm.byte_runs import flat_places
from wlmlens.llm.rows import local_roots, read_table
from wlmlens.session import stored

LETTERS = re.compile(r"[^\W\d_]+")
#: Bound of what the model is fitted on and holds.
MAX_EXAMPLES = 3_000
NEIGHBOURS = 15
#: Share of a vector's squared length that its telling words have, if it has both kinds.
TELLING = 0.9


def terms_of(text: str | None) -> list[str]:
    """Words of a text: runs of letters in lower case, whatever marks surround them."""
    return LETTERS.findall(text.lower()) if text else []


@dataclass
class Vectors:
    """Sparse rows: the terms of row k, and their values, lie between ``start[k]`` and ``start[k + 1]``."""

    start: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @staticmethod
    def count(texts: Sequence[str | None], number: dict[str, int]) -> Vectors:
        """The numbered words of each text and how often they occur in it."""
        terms, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for text in texts:
            words = terms_of(text)
            found = np.fromiter(map(number.get, words, repeat(-1)), np.int64, len(words))
            term, n = np.unique(found[found >= 0], return_counts=True)
            terms.append(term)
            counts.append(n)
        return Vectors(np.cumsum([len(t) for t in terms]), np.concatenate(terms), np.concatenate(counts))

    @staticmethod
    def of(terms: pa.Array, values: pa.Array) -> Vectors:
        """From two Arrow columns of lists."""
        start = np.r_[0, np.cumsum(pc.list_value_length(terms).to_numpy(zero_copy_only=False), dtype=np.int64)]
        return Vectors(start, terms.flatten().to_numpy().astype(np.int64), values.flatten().to_numpy())

    def lists(self, values: np.ndarray) -> pa.Array:
        """One value per term, as an Arrow column of lists."""
        return pa.ListArray.from_arrays(pa.array(self.start, pa.int32()), pa.array(values))

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.start) - 1), np.diff(self.start))

    def take(self, rows: np.ndarray) -> Vectors:
        lengths = np.diff(self.start)[rows]
        places, _ = flat_places(self.start[rows], lengths)
        return Vectors(np.r_[0, np.cumsum(lengths)], self.terms[places], self.values[places])


class NeighbourIndex:
    """Exact nearest neighbours by cosine among sparse examples of length 1, with block maxima.

    What the commonest terms add to the cosines is one matrix product for many texts.  All other terms have
    an inverted index, which knows the largest weight of a term in each block of examples: only blocks that can
    still hold a near example have their postings read.  Examples with the same strongest term are side by side.
    """

    BLOCK = 64
    #: Terms in more than one of so many examples are common.
    COMMON = 20
    #: Texts whose common terms are multiplied at once.
    BATCH = 256

    def __init__(self, examples: Vectors, n_terms: int):
        n, rows = len(examples.start) - 1, examples.rows
        by_weight = np.lexsort((-examples.values, rows))
        strongest = np.full(n, -1)
        filled = np.diff(examples.start) > 0
        strongest[filled] = examples.terms[by_weight[examples.start[:-1][filled]]]
        self.n, self.order = n, np.lexsort((np.arange(n), strongest))
        self.blocks = np.arange(0, n, self.BLOCK)
        place = np.empty(n, np.int64)
        place[self.order] = np.arange(n)
        common = np.flatnonzero(np.bincount(examples.terms, minlength=n_terms) > n / self.COMMON)
        self.column = np.full(n_terms, -1)
        self.column[common] = np.arange(len(common))
        column = self.column[examples.terms]
        self.dense = np.zeros((len(common), n))
        self.dense[column[column >= 0], place[rows[column >= 0]]] = examples.values[column >= 0]
        rare = np.flatnonzero(column < 0)
        rare = rare[np.lexsort((place[rows[rare]], examples.terms[rare]))]
        self.place, self.weight, term = place[rows[rare]], examples.values[rare], examples.terms[rare]
        # postings of a term in a block are adjacent: remember where each run starts, and its maximum
        run = np.flatnonzero(np.diff(term * (1 << 32) + self.place // self.BLOCK, prepend=-1))
        self.runs, self.run_block = np.r_[run, len(term)], self.place[run] // self.BLOCK
        self.run_most = np.maximum.reduceat(self.weight, run) if len(run) else np.empty(0)
        self.run_start = np.searchsorted(term[run], np.arange(n_terms + 1))

    def nearest(self, texts: Vectors, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text the ``k`` examples with the highest positive cosine, ties by number, and their cosines."""
        for lo in range(0, len(texts.start) - 1, self.BATCH):
            part = texts.take(np.arange(lo, min(lo + self.BATCH, len(texts.start) - 1)))
            column = self.column[part.terms]
            known = np.zeros((len(part.start) - 1, len(self.dense)))
            known[part.rows[column >= 0], column[column >= 0]] = part.values[column >= 0]
            sums = known @ self.dense
            rare = column < 0
            at = np.r_[0, np.cumsum(rare)][part.start]
            terms, weights = part.terms[rare], part.values[rare]
            for row, score in enumerate(sums):
                own = slice(at[row], at[row + 1])
                yield self._nearest(score, terms[own], weights[own], k) if self.n else (np.empty(0, np.int64), np.empty(0))

    def _nearest(self, score: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.run_start[terms + 1] - self.run_start[terms]
        runs, _ = flat_places(self.run_start[terms], sizes)
        weight, block = np.repeat(weights, sizes), self.run_block[runs]
        bound = np.maximum.reduceat(score, self.blocks) + np.bincount(block, weight * self.run_most[runs], len(self.blocks))
        # the common terms' sums alone are a lower bound of the k-th cosine
        least = np.partition(score, -k)[-k] if k < self.n else 0.0
        own = bound[block] >= least - 1e-9
        first = self.runs[runs[own]]
        lengths = self.runs[runs[own] + 1] - first
        posts, _ = flat_places(first, lengths)
        score = score + np.bincount(self.place[posts], np.repeat(weight[own], lengths) * self.weight[posts], self.n)
        least = np.partition(score, -k)[-k] if k < self.n else 0.0
        found = np.flatnonzero((score > 1e-12) & (score >= least - 1e-11))
        number, cosines = self.order[found], score[found]
        keep = np.lexsort((number, -np.round(cosines, 12)))[:k]
        return number[keep], cosines[keep]


def same_texts(examples: Vectors, hashes: int = 96, rows: int = 6) -> np.ndarray:
    """For each example the first one that it is a near copy of, by MinHash bands over the words.

    Word sets with a Jaccard similarity of 0.8 are found with a probability of 0.99.
    """
    n, rng = len(examples.start) - 1, np.random.default_rng(5)
    filled = np.flatnonzero(np.diff(examples.start))
    if not len(filled):
        return np.zeros(n, np.int64)
    code = rng.integers(0, 1 << 63, int(examples.terms.max()) + 1, dtype=np.uint64)[examples.terms]
    i, j = [], []
    for _ in range(0, hashes, rows):
        band = np.zeros(len(filled), np.uint64)
        for factor in rng.integers(0, 1 << 63, rows, dtype=np.uint64):
            mixed = (code ^ factor) * np.uint64(0x9E3779B97F4A7C15)
            least = np.minimum.reduceat(mixed ^ (mixed >> np.uint64(31)), examples.start[filled])
            band = (band ^ least) * np.uint64(0xBF58476D1CE4E5B9)
        _, first, group = np.unique(band, return_index=True, return_inverse=True)
        i.append(filled)
        j.append(filled[first[group]])
    root = local_roots(n, np.concatenate(i), np.concatenate(j))
    empty = np.diff(examples.start) == 0
    root[empty] = np.flatnonzero(empty)[:1]
    return root


def telling_terms(examples: Vectors, toxic: np.ndarray, n_terms: int) -> np.ndarray:
    """Which words have a share among toxic examples that departs from the others by 6.5 standard errors.

    The bound is high because there are very many words: at four, hundreds pass by chance.
    """
    n, ones = len(toxic), float(toxic.sum())
    if not 0 < ones < n:
        return np.zeros(n_terms, bool)
    among = np.bincount(examples.terms, minlength=n_terms)
    in_ones = np.bincount(examples.terms, toxic[examples.rows], n_terms)
    share = among / n
    error = np.sqrt(share * (1 - share) * (1 / ones + 1 / (n - ones)))
    apart = np.abs(in_ones / ones - (among - in_ones) / (n - ones))
    return (among >= 3) & (among < n) & (apart >= 6.5 * error)


@dataclass
class Model:
    """Everything that scoring needs; its size is bounded by that of the examples."""

    idf: np.ndarray
    telling: np.ndarray
    toxic: np.ndarray
    doc_ids: np.ndarray
    base: float
    #: toxic share of the examples without any word
    base_empty: float
    index: NeighbourIndex | None = None
    votes: np.ndarray | None = None
    shares: np.ndarray | None = None

    def weigh(self, counts: Vectors) -> Vectors:
        """TF-IDF vectors of length 1, in which the telling words have a fixed share of the length."""
        weight, rows = (1 + np.log(counts.values)) * self.idf[counts.terms], counts.rows
        half = 2 * rows + self.telling[counts.terms]
        squares = np.bincount(half, weight**2, 2 * (len(counts.start) - 1)).reshape(-1, 2)
        share = np.where((squares > 0).all(axis=1, keepdims=True), [1 - TELLING, TELLING], 1.0)
        return Vectors(counts.start, counts.terms, weight * np.sqrt(share / np.maximum(squares, 1e-300)).ravel()[half])

    def vote(self, texts: Vectors, examples: bool = False) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """Share of toxic neighbours, weighted by nearness, with one vote for the overall share.

        If the texts are the ``examples`` themselves, none is its own neighbour.
        """
        for k, (near, cosines) in enumerate(self.index.nearest(texts, NEIGHBOURS + examples)):
            if examples:
                near, cosines = near[near != k][:NEIGHBOURS], cosines[near != k][:NEIGHBOURS]
            nearness = 1 / (1.1 - np.minimum(cosines, 1))
            yield float((nearness @ self.toxic[near] + self.base) / (nearness.sum() + 1)), near, cosines

    def calibrate(self, votes: np.ndarray, toxic: np.ndarray) -> None:
        """Isotonic regression of labels on votes: equal votes share a pool, and pools merge until shares rise."""
        values, place = np.unique(np.round(votes, 9), return_inverse=True)
        pools: list[list[float]] = []
        for vote, label, n in zip(values, np.bincount(place, toxic, len(values)), np.bincount(place, minlength=len(values))):
            pools.append([vote, label, n])
            while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
                _, s, n = pools.pop()
                pools[-1][1] += s
                pools[-1][2] += n
        self.votes = np.array([p[0] for p in pools])
        self.shares = np.array([(p[1] + self.base) / (p[2] + 1) for p in pools])

    def score(self, vote: float) -> float:
        if self.votes is None or not len(self.votes):
            return vote
        return float(self.shares[max(0, np.searchsorted(self.votes, round(vote, 9), side="right") - 1)])


def score_toxicity(documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Toxicity of every document (doc_id, text), learnt from ``labels`` (doc_id, toxic 0 or 1).

    At most ``max_examples`` labelled documents are examples, chosen by a hash of doc_id; document
    frequencies are counted over all documents.  Columns: doc_id; ``score``, the
    calibrated probability of label 1; ``predicted``, 1 from 0.5 on; ``neighbours``, the doc_ids of
    the examples behind the score, nearest first, and their ``cosines``.

    Texts that share no word with an example, NULL and empty ones included, get the toxic share of examples without
    words.  Repeated rows each get a row.  Labels that are NULL are ignored.  Without
    examples of both kinds every score is the share of toxic ones (0 without examples).
    """
    spark = documents.sparkSession
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(terms_of(t), return_counts=True) if t else ([], []) for t in batch["text"]]
            yield batch[["doc_id", "toxic"]].assign(words=[list(w) for w, _ in found], counts=[n for _, n in found])

    labelled = texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])  # max_examples rows at most
    known = labelled.mapInPandas(words, "doc_id long, toxic int, words array<string>, counts array<int>").toArrow()
    known = known.sort_by("doc_id").combine_chunks()
    doc_ids, labelled_toxic = known["doc_id"].to_numpy(), known["toxic"].to_numpy().astype(np.float64)
    lists = [pa.concat_arrays(known[c].chunks) if known.num_rows else pa.array([], known[c].type) for c in ("words", "counts")]
    coded = lists[0].flatten().dictionary_encode()
    lengths = pc.list_value_length(lists[0]).to_numpy(zero_copy_only=False)
    examples = Vectors(np.r_[0, np.cumsum(lengths, dtype=np.int64)], coded.indices.to_numpy().astype(np.int64), lists[1].flatten().to_numpy())
    number = {w: k for k, w in enumerate(coded.dictionary.to_pylist())}
    n_terms = len(number)
    del known, lists, coded

    # near copies are one example, toxic by their share
    group = same_texts(examples)
    sizes = np.bincount(group, minlength=len(doc_ids))
    ones = np.bincount(group, labelled_toxic, len(doc_ids))
    first = np.flatnonzero(sizes)
    examples, toxic = examples.take(first), ones[first] / sizes[first]
    filled = np.diff(examples.start) > 0
    base = float(toxic.mean()) if len(toxic) else 0.0
    base_empty = float((toxic[~filled].sum() + base) / ((~filled).sum() + 1))

    names = spark.sparkContext.broadcast(number)
    del number

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Vectors.count(batch.column("text").to_pylist(), names.value)
            columns = [batch.column("doc_id"), found.lists(found.terms.astype(np.int32)), found.lists(found.values.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "terms", "counts"])

    vectors = stored(texts.mapInArrow(count, "doc_id long, terms array<int>, counts array<int>"), "vectors")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(n_terms, np.int64), 0
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=n_terms)
            n += batch.num_rows
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, used]), pa.array(np.r_[n, total[used]])], ["term", "n"])

    counted = vectors.select("terms").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    seen = counted.toPandas()  # a row per word of the examples
    frequency = np.zeros(n_terms + 1)
    frequency[seen["term"]] = seen["n"]  # the last one, -1, is the number of documents
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1

    model = Model(idf, telling_terms(examples, toxic, n_terms), toxic, doc_ids[first], base, base_empty)
    weighted = model.weigh(examples)
    model.index = NeighbourIndex(weighted, n_terms)
    at = np.flatnonzero(filled)
    model.calibrate(np.array([vote for vote, _, _ in model.vote(weighted, examples=True)])[at], toxic[at])
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            found = Vectors.of(batch.column("terms"), batch.column("counts"))
            ends = found.start.tolist()
            keys = [(found.terms[a:b].tobytes(), found.values[a:b].tobytes()) for a, b in zip(ends, ends[1:])]
            place = {key: k for k, key in enumerate(dict.fromkeys(keys))}  # equal texts are scored once
            single = found.take(np.array(list({key: k for k, key in enumerate(keys)}.values()), np.int64))
            votes = list(own.vote(own.weigh(single)))
            rows = [votes[place[key]] for key in keys]
            scores = np.array([own.score(vote) if len(near) else own.base_empty for vote, near, _ in rows], np.float64)
            start = pa.array(np.r_[0, np.cumsum([len(near) for _, near, _ in rows], dtype=np.int64)], pa.int32())
            near = own.doc_ids[np.concatenate([np.empty(0, np.int64), *[near for _, near, _ in rows]])]
            cosines = np.concatenate([np.empty(0), *[cosines for _, _, cosines in rows]])
            columns = [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
            columns += [pa.ListArray.from_arrays(start, pa.array(values)) for values in (near, cosines)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted", "neighbours", "cosines"])

    return vectors.mapInArrow(
        score, "doc_id long, score double, predicted int, neighbours array<long>, cosines array<double>"
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: every fifth by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learnt from the labelled ones that aren't held out."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(read_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "neighbours", "cosines")
