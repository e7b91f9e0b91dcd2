"""Line-first cleaning of documents: drop failing lines, then documents that lose too much."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wlmlens.llm.rows import read_table, split_words

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"

#: Phrases of page furniture; a short line that holds one is not prose.
BOILERPLATE = re.compile(
    r"accept (?:all )?cookies|all rights reserved|back to top|click here|enable javascript|log ?in to|"
    r"privacy policy|read more|share (?:this|on)|sign up|skip to (?:main )?content|subscribe|terms of (?:use|service)",
    re.IGNORECASE,
)

COUNTS = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lost_words")]
    + [T.StructField("clean_text", T.StringType())]
)


class _Numbers(dict):
    """Numbers words in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a ``window``-word sequence found twice or more in ``words``."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    numbers = np.fromiter(map(_Numbers().__getitem__, words), np.int64, len(words))
    codes = numbers[:n]
    for k in range(1, window):
        if codes.max() >= 2**31:
            codes = np.unique(codes, return_inverse=True)[1]
        codes = codes * len(words) + numbers[k : k + n]
    order = np.sort(codes)
    again = order[1:][order[1:] == order[:-1]]
    if not len(again):
        return 0
    at = np.flatnonzero(np.isin(codes, again))
    covered = np.zeros(len(words), bool)
    for k in range(window):
        covered[at + k] = True
    return int(covered.sum())


def line_fails(line: str, words: int) -> bool:
    """Whether a line is punctuation noise, navigation or boilerplate.

    * punctuation: a symbol for every fourth word or more, or doubled exclamation or
      question marks after every fourth word or more;
    * navigation: items between bars or arrows, one for every sixth word or more;
    * boilerplate: up to 20 words with a phrase of page furniture.
    """
    marks = sum(map(line.count, SYMBOLS))
    bars = sum(map(line.count, "|»›•"))
    shouts = line.count("!!") + line.count("??")
    return (
        4 * marks >= words
        or 4 * shouts >= words
        or 6 * bars >= words
        or (words <= 20 and BOILERPLATE.search(line) is not None)
    )


def rate(text: str | None) -> tuple:
    """The values of ``COUNTS`` for one text."""
    text = text or ""
    words = split_words(text)
    seen: set[str] = set()
    kept, repeats, lost = [], 0, 0
    for line in text.split("\n"):
        if not (bare := line.strip(SPACES)):
            kept.append(line)
            continue
        again = line in seen
        repeats += again
        seen.add(line)
        n = len(split_words(bare))
        if again or line_fails(line, n):
            lost += n
        else:
            kept.append(line)
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        repeats,
        repeated_words(words),
        lost,
        "\n".join(kept),
    )


@F.pandas_udf(COUNTS)
def _rate(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(map(rate, texts), columns=COUNTS.names, index=texts.index)


_rate = _rate.asNondeterministic()  # so that a filter on its result doesn't run it a second time


def rate_documents(documents: DataFrame, max_lost: float = 0.5, column: str = "quality") -> DataFrame:
    """``documents`` with a new ``column``: counts, verdict and cleaned text.

    Lines are judged first (``line_fails``; a line that repeats an earlier one fails too) and
    removed in ``clean_text``.  A document is ``kept`` unless it

    * has fewer than 50 words, or over half of its words lie in repeated three-word
      sequences (``base_failed``);
    * loses over ``max_lost`` of its words with the failing lines.

    NULL and empty texts have no words and fail.  Other columns pass through as they are.
    """
    rated = documents.withColumn(column, _rate(F.col("text").cast("string")))
    q = F.col(column)
    failed = (q["n_words"] < 50) | (100 * q["n_repeat_words"] > 50 * q["n_words"])
    return rated.withColumn(
        column,
        q.withField("base_failed", failed).withField("kept", ~failed & (q["lost_words"] <= max_lost * q["n_words"])),
    )


def clean_documents(documents: DataFrame) -> DataFrame:
    """The documents worth keeping, without their failing lines; columns as before."""
    columns = [F.col("_rated.clean_text").alias("text") if c == "text" else F.col(c) for c in documents.columns]
    clean = rate_documents(documents, column="_rated").where("_rated.kept").select(*columns)
    if "n_chars" in documents.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return clean


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every row of ``documents``."""
    rated = rate_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_words"]
    return rated.select("doc_id", *[F.col("quality")[c].alias(c) for c in names])
