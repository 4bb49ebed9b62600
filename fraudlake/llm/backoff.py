"""Fluency scores from an n-gram language model of the corpus itself.

The model is stupid backoff: a word's score is its relative frequency after the
longest context in which it was seen, times a constant factor for every shorter
context that had to be taken instead.  Each occurrence is scored against the rest
of the corpus, so its own count is left out; otherwise nothing would ever be
unseen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from fraudlake.llm.corpus_counts import grouped_texts, text_slices, with_totals
from fraudlake.llm.tables import table
from fraudlake.llm.words import ALPHANUMERIC, Sequences, Words, split_words, window_starts

RESULTS = ["n_words", "log_score"]


def _ngrams(words: Words, sequences: Sequences, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of all n-grams; the 0-gram occurs once before each word."""
    starts = window_starts(words.first, n) if n else np.arange(len(words.starts))
    return starts, sequences.at(starts, n)


def word_scores(words: Words, totals: list[np.ndarray], backoff: float) -> np.ndarray:
    """Natural logarithm of every word's score.

    ``totals[n][i]`` is the corpus count of the n-gram that starts at word ``i``.
    """
    place = np.arange(len(words.starts)) - words.first[:-1].repeat(np.diff(words.first))
    score = np.full(len(place), np.nan)
    factor = np.zeros(len(place))
    for n in range(len(totals) - 1, 0, -1):
        open_ = np.flatnonzero(np.isnan(score) & (place >= n - 1))
        seen = totals[n][open_ - n + 1] > 1
        hit = open_[seen]
        start = hit - n + 1
        score[hit] = factor[hit] + np.log((totals[n][start] - 1) / (totals[n - 1][start] - 1))
        factor[open_[~seen]] += np.log(backoff)
    unseen = np.isnan(score)
    score[unseen] = factor[unseen] - np.log(totals[0][unseen])
    return score


def score_texts(docs: DataFrame, text_col: str = "text", order: int = 3, backoff: float = 0.4) -> DataFrame:
    """The other columns of ``docs`` with the text's ``n_words`` and ``log_score``.

    ``log_score`` sums the natural logarithms of the words' scores; divided by
    ``n_words`` it compares texts of different length.  Words are runs of ASCII
    letters and digits and of non-ASCII characters, in lower case.  A word that
    occurs nowhere else scores as one word of the whole corpus, backed off.  Null
    texts and texts without words have 0 words and score 0.  Copies of a text
    raise each other's score.  Input columns that have the name of a result are
    replaced.
    """
    rows, groups = grouped_texts(docs.drop(*RESULTS), text_col)

    def hashes(group: pa.Table) -> np.ndarray:
        found = [np.zeros(0, np.uint64)]
        for part in text_slices(group):
            words = split_words(part.column("text"), ALPHANUMERIC, lower=True)
            sequences = Sequences(words.hashes())
            found.extend(_ngrams(words, sequences, n)[1] for n in range(order + 1))
        return np.concatenate(found)

    def score(group: pa.Table, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        n_words, scores = [], []
        for part in text_slices(group):
            words = split_words(part.column("text"), ALPHANUMERIC, lower=True)
            sequences = Sequences(words.hashes())
            totals = []
            for n in range(order + 1):
                starts, own = _ngrams(words, sequences, n)
                totals.append(np.zeros(len(words.starts), np.int64))
                totals[n][starts] = counts[np.searchsorted(keys, own)]
            sums = np.concatenate([[0.0], np.cumsum(word_scores(words, totals, backoff))])
            n_words.append(np.diff(words.first))
            scores.append(sums[words.first[1:]] - sums[words.first[:-1]])
        return pa.table({"rest": group.column("rest"), "n_words": np.concatenate(n_words),
                         "log_score": np.concatenate(scores)})

    schema = StructType([rows.schema["rest"], StructField("n_words", LongType()),
                         StructField("log_score", DoubleType())])
    others = [F.col("rest")[c].alias(c) for c in docs.drop(*RESULTS).columns if c != text_col]
    return with_totals(rows, groups, hashes, score, schema).select(*others, *RESULTS)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The language-model score of every document under trigram counts of all documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return score_texts(docs).withColumn(
        "mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
