"""Collocations: phrases of two to five words that occur together more often than their parts suggest.

Phrases are found level by level.  Only a phrase whose shorter parts are all frequent can be frequent
itself (Apriori), so the frequent phrases so far stand in a double-array trie, and numpy moves
the states of all text positions through it at once; where the states of two neighbouring positions are
alive, the phrase over both is a candidate.  Its occurrences are counted by task, and the sums decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wlmlens.functions.ranking import top_k_per_group
from wlmlens.llm.byte_runs import find_runs, hash_runs, run_texts, text_slices
from wlmlens.llm.rows import read_table
from wlmlens.session import stored

LONGEST = 5
#: Most frequent words, and most frequent phrases of one length, that a trie is built for.  With more of them, the
#: occurrences of all phrases are counted without one.
MAX_PHRASES = 5_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes between words, and those of them that also end a piece of text.
_ENDS = np.zeros(256, bool)
_ENDS[[*b".,;:!?\n\x0b\x0c\r"]] = True
_BREAKS = _ENDS.copy()
_BREAKS[[*b" \t"]] = True


class Trie:
    """Phrases of numbered words as a double array: the child of state s by symbol c is ``base[s] + c``, if it checks.

    State 0 is dead; the states 1 to ``n_words`` are the single words.  A further word is
    two symbols, the digits of its number, so that families of children are small and lie close together.
    """

    NONE = -(1 << 30)

    def __init__(self, n_words: int):
        self.n_words, self.radix = n_words, int(n_words**0.5) + 1
        self.base = np.full(n_words + 1, self.NONE, np.int32)
        self.check = np.zeros(n_words + 1, np.int32)
        self.check[0] = -1

    def _place(self, parents: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Find places for the children of parents that have none yet; returns the children's states."""
        order = np.lexsort((symbols, parents))
        families, first, sizes = np.unique(parents[order], return_index=True, return_counts=True)
        start, top, new, rng = self.n_words + 1, len(self.check), np.empty(len(parents), np.int64), np.random.default_rng(1)
        for k in np.argsort(-sizes, kind="stable")[: int((sizes > 1).sum())]:
            if top + 2 * self.radix > len(self.check):
                more = len(self.check) + 2 * self.radix
                self.base = np.r_[self.base, np.full(more, self.NONE, np.int32)]
                self.check = np.r_[self.check, np.zeros(more, np.int32)]
            rows = order[first[k] : first[k] + sizes[k]]
            own = symbols[rows]
            tries = np.r_[rng.integers(start, top + 1, 15), top] - own[0]  # the last one is always free
            at = tries[np.argmin(self.check[tries[:, None] + own].any(axis=1))]
            self.base[families[k]], self.check[at + own], new[rows] = at, families[k], at + own
            top = max(top, int(at + own[-1]) + 1)
        rows = order[first[sizes == 1]]
        free = np.flatnonzero(self.check[start:top] == 0)[: len(rows)] + start
        free = np.r_[free, np.arange(top, top + len(rows) - len(free))]  # only children fill the gaps
        top = max(top, int(free[-1]) + 1) if len(free) else top
        self.base = np.r_[self.base[:top], np.full(max(0, top - len(self.base)), self.NONE, np.int32)]
        self.check = np.r_[self.check[:top], np.zeros(max(0, top - len(self.check)), np.int32)]
        self.base[parents[rows]], self.check[free], new[rows] = free - symbols[rows], parents[rows], free
        return new

    def add(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Add a child for each (state, word), to states without any; returns the new states."""
        halves, which = np.unique(states * self.radix + words // self.radix, return_inverse=True)
        return self._place(self._place(halves // self.radix, halves % self.radix)[which], words % self.radix)

    def _hop(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        child = self.base[states] + symbols
        child[(child < 0) | (child >= len(self.check))] = 0
        child[self.check[child] != states] = 0
        return child

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The states after one more word each; 0 where no phrase goes on so."""
        return self._hop(self._hop(states, words // self.radix), words % self.radix)


def _texts(documents: DataFrame) -> DataFrame:
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    return documents.select(lang.alias("lang"), F.col("text").cast("string"))


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each language in slices of its texts: it, their lower-cased bytes, the words, and the piece that each lies in."""
    langs = batch.column("lang").to_numpy(zero_copy_only=False)
    for lang in pd.unique(langs):
        for _, data, rows in text_slices(batch.column("text").filter(pa.array(langs == lang))):
            low = _LOWER[data]
            starts, ends = find_runs(~_BREAKS[low], rows)
            piece = np.cumsum(_ENDS[low])[starts] + np.searchsorted(rows, starts, side="right")
            yield lang, low, starts, ends, piece


def count_words(documents: DataFrame) -> DataFrame:
    """Occurrences of each word by language: lang, word, n."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, low, starts, ends, _ in _slices(batch):
                _, first, n = np.unique(hash_runs(low, starts, ends), return_index=True, return_counts=True)
                found = run_texts(low, starts[first], ends[first])
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), found, pa.array(n)], ["lang", "word", "n"])

    found = _texts(documents).mapInArrow(words, "lang string, word string, n long")
    return found.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def count_all_phrases(documents: DataFrame, least: int) -> DataFrame:
    """Phrases of two to ``LONGEST`` words that occur ``least`` times or more (lang, phrase, a), without any candidates."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    pieces = _texts(documents).select("lang", F.explode(F.split(lower, r"[.,;:!?\n-\r]")).alias("piece"))
    words = pieces.select("lang", F.expr(r"filter(split(piece, '[ \t]+'), w -> w <> '')").alias("w"))
    phrases = F.expr(
        f"flatten(transform(sequence(2, {LONGEST}), k -> if(size(w) < k, array(), transform(sequence(1, size(w) - k + 1),"
        " i -> array_join(slice(w, i, k), ' ')))))"
    )
    found = words.select("lang", F.explode(phrases).alias("phrase")).groupBy("lang", "phrase")
    return found.agg(F.count(F.lit(1)).alias("a")).where(F.col("a") >= least)


def count_phrases(documents: DataFrame, words: DataFrame, least: int, most: int = MAX_PHRASES) -> DataFrame:
    """Phrases of two to ``LONGEST`` words that occur ``least`` times or more: lang, phrase, a.

    ``words`` are the counts of ``count_words``.  No more than ``most`` frequent words, and phrases of each
    length, are held and broadcast; a corpus with more of them is counted without candidates.
    """
    spark = documents.sparkSession
    frequent = words.where(F.col("n") >= least)
    if frequent.count() > most:
        return count_all_phrases(documents, least)
    known = frequent.select("lang", "word").toPandas()  # ``most`` rows at most
    # number the words of all languages; equal words of two languages differ
    numbers = {}
    for lang, rows in known.groupby("lang"):
        text = pa.array(rows["word"], pa.string())
        data = np.frombuffer(text.buffers()[2], np.uint8)
        ends = np.frombuffer(text.buffers()[1], np.int32)[: len(text) + 1].astype(np.int64)
        codes = hash_runs(data, ends[:-1], ends[1:])
        order = np.argsort(codes)
        numbers[lang] = codes[order], rows.index.to_numpy()[order] + 1
    shared = spark.sparkContext.broadcast(numbers)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, low, starts, ends, piece in _slices(batch):
                codes, number = shared.value.get(lang, (np.empty(0, np.uint64), np.empty(0, np.int64)))
                if not len(codes) or not len(starts):
                    continue
                own = hash_runs(low, starts, ends)
                at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
                ids = np.where(codes[at] == own, number[at], 0)
                after = np.r_[piece[1:] == piece[:-1], False] & np.r_[ids[1:] > 0, False]
                before = np.r_[False, after[:-1]] & np.r_[False, ids[:-1] > 0]
                # only words beside another frequent word of their piece matter; 0 parts the runs
                keep = (ids > 0) & (after | before)
                last = keep & ~after
                out = np.zeros(int(keep.sum() + last.sum()), np.int32)
                out[(np.cumsum(keep) + np.cumsum(last) - last)[keep] - 1] = ids[keep]
                yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], ["ids"])

    runs = stored(_texts(documents).mapInArrow(encode, "ids binary"), "word-numbers")
    trie, frames, labels = Trie(len(known)), [], known["word"].tolist()
    names = dict(enumerate(zip(known["lang"].tolist(), labels), 1))  # of the states that the last level added
    for size in range(2, LONGEST + 1):
        held = spark.sparkContext.broadcast(trie)

        def extend(batches: Iterator[pa.RecordBatch], size=size, held=held) -> Iterator[pa.RecordBatch]:
            own = held.value
            for batch in batches:
                for ids in batch.column("ids"):
                    word = np.frombuffer(ids.as_buffer(), np.int32).astype(np.int64)
                    state = word
                    for k in range(1, size - 1):
                        state = own.step(state[:-1], word[k:])
                    if len(state) < 2:
                        continue
                    alive = (state[:-1] > 0) & (state[1:] > 0)
                    code, n = np.unique(state[:-1][alive] * (own.n_words + 1) + word[size - 1 :][alive], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(n)], ["code", "n"])

        counted = stored(
            runs.mapInArrow(extend, "code long, n long").groupBy("code").agg(F.sum("n").alias("a")).where(F.col("a") >= least),
            "phrases",
        )
        if counted.count() > most:
            return count_all_phrases(documents, least)
        found = counted.toPandas()  # ``most`` rows at most
        if not len(found):
            break
        state, word = found["code"].to_numpy() // (trie.n_words + 1), found["code"].to_numpy() % (trie.n_words + 1)
        rows = [(names[s][0], f"{names[s][1]} {labels[w - 1]}") for s, w in zip(state.tolist(), word.tolist())]
        names = dict(zip(trie.add(state, word).tolist(), rows))
        frames.append(pd.DataFrame(rows, columns=["lang", "phrase"]).assign(a=found["a"].to_numpy()))
    if not frames:
        return spark.createDataFrame([], "lang string, phrase string, a long")
    return spark.createDataFrame(pd.concat(frames, ignore_index=True), "lang string, phrase string, a long")


def rate_collocations(phrases: DataFrame, words: DataFrame, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    ``phrases`` (lang, phrase, a) holds every phrase that is frequent, and so all parts of each; ``words`` (lang, word,
    n) all words.  A phrase is cut in two where its score ``floor(1000 * a * n / (l * r))`` is
    lowest, with n words in the language and l and r occurrences of the parts.  Phrases that never occur but
    inside a longer one are left out.  Columns: lang, rank, phrase, a, l, r, n, score.
    """
    phrases = stored(phrases, "frequent-phrases")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    parts = phrases.select("lang", F.col("phrase").alias("part"), F.col("a").alias("f")).unionByName(
        words.select("lang", F.col("word").alias("part"), F.col("n").alias("f"))
    )
    split = phrases.withColumn("w", F.split("phrase", " "))
    cuts = split.select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("w", 1, F.col("k")), " ").alias("left"),
        F.array_join(F.slice("w", F.col("k") + 1, F.size("w") - F.col("k")), " ").alias("right"),
    )
    wide = "decimal(38, 0)"
    score = f"cast(cast(1000 as decimal(4, 0)) * a * n as {wide}) div cast(cast(l as decimal(19, 0)) * r as {wide})"
    scored = (
        cuts.join(parts.select("lang", F.col("part").alias("left"), F.col("f").alias("l")), ["lang", "left"])
        .join(parts.select("lang", F.col("part").alias("right"), F.col("f").alias("r")), ["lang", "right"])
        .join(totals, "lang")
        .withColumn("score", F.expr(score))
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))
    )
    # a phrase with as many occurrences as a longer one around it has as many as one that is a word longer
    longer = split.where(F.size("w") > 2).select(
        "lang", F.col("a"),
        F.explode(
            F.array(
                F.array_join(F.slice("w", 1, F.size("w") - 1), " "), F.array_join(F.slice("w", 2, F.size("w") - 1), " ")
            )
        ).alias("phrase"),
    ).distinct()
    alone = scored.join(longer, ["lang", "phrase", "a"], "left_anti").select(
        "lang", "phrase", "a", "best.l", "best.r", "n", "best.score"
    )
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    ranked = top_k_per_group(alone, ["lang"], order, top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations(documents: DataFrame, least: int = 100, top: int = 2000, most: int = MAX_PHRASES) -> DataFrame:
    """The strongest collocations of each language in the texts of ``documents`` (lang, text).

    A-Z are compared in lower case.  Phrases never cross one of ``.,;:!?`` or a line end.  A NULL language
    counts as ``und``; NULL and empty texts have no words; repeated rows count each.  See ``rate_collocations``.
    """
    words = stored(count_words(documents), "words")
    return rate_collocations(count_phrases(documents, words, least, most), words, top)


def document_collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language in ``documents``, of those that occur 100 times."""
    return collocations(read_table(spark, folder, "documents"))
