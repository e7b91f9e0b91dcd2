"""Token ids of texts with a public tokenizer file, and exact length statistics."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tokenizers
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wlmlens.llm.rows import read_table
from wlmlens.session import stored

#: White space as the tokenizers' patterns see it (Unicode property White_Space).
_SPACE = r"\t-\r \x85\xa0  -     　"
_SPACED = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_DENSE = re.compile(rf"[^{_SPACE}]+")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _unit_pattern(spec: dict) -> re.Pattern | None:
    """How texts may be cut without changing their ids, or None if not known.

    Both supported kinds of pre-tokenizer never join characters across white
    space, but for one space before a word, which belongs to it or is dropped.
    """
    pre = spec.get("pre_tokenizer") or {}
    if pre.get("type") == "ByteLevel" and pre.get("use_regex") and not pre.get("add_prefix_space"):
        return None if spec.get("normalizer") else _SPACED
    first = (pre.get("pretokenizers") or [{}])[0]
    if first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert"):
        return _DENSE if r"\s" in json.dumps(first.get("pattern")) else None
    return None


class WordIds(dict):
    """The ids of words as little-endian 32-bit integers, looked up as ``self[word]``.

    Natural text repeats its words, so the tokenizer runs once per distinct word
    and process.  At most ``2 * LIMIT`` words are held: when this dictionary is full,
    its words move to ``older``, whose former words are dropped.
    """

    LIMIT = 500_000

    def __init__(self, tokenizer, lower: bool):
        super().__init__()
        self.tokenizer, self.lower, self.older = tokenizer, lower, {}
        self.model = tokenizer.model
        # the printable stand-in of each byte in a byte-level vocabulary
        whole = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {b: whole.pre_tokenize_str(chr(b))[0][0][-1] for b in range(128)}
        self.letters |= {b: whole.pre_tokenize_str(chr(b))[0][0][-1] for b in range(128, 192)}
        self.letters |= {192 + k: whole.pre_tokenize_str(chr(k << 6))[0][0][0] for k in range(2, 32)}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.LIMIT:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(word)
        self[word] = ids
        return ids

    def encode(self, word: str) -> bytes:
        bare = word.removeprefix(" ")
        stem = bare.rstrip(",.;:!?*$%&#|")
        if stem.isalpha() and max(stem) <= "\xff":
            if stem != bare:  # a run of letters and the marks after it never share an id
                return self[word[: len(word) - len(bare) + len(stem)]] + self[bare[len(stem) :]]
            text = word.lower() if self.lower else word
            tokens = self.model.tokenize(text.encode().decode("latin-1").translate(self.letters))
            return np.array([t.id for t in tokens], "<u4").tobytes()
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()


class TokenEncoder:
    """Encodes whole texts to the ids that the tokenizers library gives for a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            self._units = _unit_pattern(json.load(f))
        self._tokenizer = tokenizers.Tokenizer.from_file(path)
        # a text that spells out a special token gets that token's id
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._words = WordIds(self._tokenizer, lower=self._units is _DENSE) if self._units else None

    def encode(self, text: str | None) -> bytes:
        """The ids of one text; none for NULL or empty text."""
        if not text:
            return b""
        if self._words is None or any(name in text for name in self._special):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self._words.__getitem__, self._units.findall(text)))


_ENCODERS: dict[str, TokenEncoder] = {}


def encoder(path: str) -> TokenEncoder:
    """This process's encoder for a tokenizer file; its word memory outlives a task."""
    if path not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _ENCODERS[path] = TokenEncoder(path)
    return _ENCODERS[path]


def token_length_table(documents: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Exact token statistics for every context limit, from a histogram of lengths.

    One row per distinct encoded length, ascending (``n_tokens``), with

    * ``n_documents`` of that length, and their ``tokens``;
    * ``documents_longer`` and ``tokens_longer``: of all longer documents;
    * ``tokens_within``: the corpus total when each document is cut to ``n_tokens``;
    * ``quantile``: the share of documents that are at most this long.

    For a limit between two rows, the total is that of the next shorter row plus
    ``documents_longer`` for each further token.  NULL and empty texts have length
    0.  An empty table gives no rows.  Documents are counted where they are encoded, so
    only lengths and counts are shuffled; running sums go over blocks of lengths.
    """

    def lengths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(tokenizer)
        for batch in batches:
            n = pd.Series([len(own.encode(t)) // 4 for t in batch["text"]], dtype="int64")
            counts = n.value_counts()
            yield pd.DataFrame({"n_tokens": counts.index, "n": counts.to_numpy()})

    found = documents.select(F.col(text).cast("string").alias("text")).mapInPandas(lengths, "n_tokens long, n long")
    # stored, as it is read twice and the documents should be encoded once
    histogram = stored(found.groupBy("n_tokens").agg(F.sum("n").alias("n_documents")), "lengths").withColumns(
        {"tokens": F.col("n_tokens") * F.col("n_documents"), "block": F.floor(F.sqrt("n_tokens"))}
    )
    sums = [F.sum("n_documents").alias("d"), F.sum("tokens").alias("t")]
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = histogram.groupBy("block").agg(*sums).select(
        "block",
        F.coalesce(F.sum("d").over(later), F.lit(0)).alias("d_after"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("t_after"),
        F.sum("d").over(Window.partitionBy()).alias("d_all"),
        F.sum("t").over(Window.partitionBy()).alias("t_all"),
    )
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        histogram.join(blocks, "block")
        .withColumns(
            {
                "documents_longer": F.col("d_after") + F.coalesce(F.sum("n_documents").over(within), F.lit(0)),
                "tokens_longer": F.col("t_after") + F.coalesce(F.sum("tokens").over(within), F.lit(0)),
            }
        )
        .select(
            "n_tokens",
            "n_documents",
            "tokens",
            "documents_longer",
            "tokens_longer",
            (F.col("t_all") - F.col("tokens_longer") + F.col("n_tokens") * F.col("documents_longer")).alias("tokens_within"),
            ((F.col("d_all") - F.col("documents_longer")) / F.col("d_all")).alias("quantile"),
        )
        .orderBy("n_tokens")
    )


def document_token_lengths_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token statistics of ``documents`` for every context limit, byte-level vocabulary."""
    return token_length_table(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
