"""Removing passages that occur more than once in a corpus.

Every window of a fixed number of words is hashed (Rabin-Karp) and counted over
all documents.  A window that occurs twice, be it in one document, is repeated;
overlapping repeated windows merge into the maximal spans that are removed.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from fraudlake.llm.corpus_counts import grouped_texts, text_slices, with_totals
from fraudlake.llm.tables import table
from fraudlake.llm.words import HashSet, Sequences, split_words, window_starts

RESULTS = ["kept_text", "n_words", "n_removed", "removed"]


def _spans(covered: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
    return [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]


def remove_repeats(docs: DataFrame, text_col: str = "text", window: int = 35,
                   keep_original: bool = False) -> DataFrame:
    """The other columns of ``docs`` with each text's words outside repeated windows.

    Words are separated by ASCII white space.  ``kept_text`` joins the remaining
    words by single spaces, ``n_words`` and ``n_removed`` count the words before
    and those removed, and ``removed`` lists the spans of removed words (first,
    and one past the last).  Windows are judged on the input, so all copies of a
    passage go.  A null text has no words and an empty ``kept_text``; a text
    shorter than the window stays whole.  With ``keep_original`` the text column is
    returned as well.  Input columns that have the name of a result are replaced.

    Windows are compared by 64-bit hashes: of n windows, a unique one is taken
    for repeated with a chance of n / 2**64.
    """
    rows, groups = grouped_texts(docs.drop(*RESULTS), text_col)

    def hashes(group: pa.Table) -> np.ndarray:
        found = [np.zeros(0, np.uint64)]
        for part in text_slices(group):
            words = split_words(part.column("text"))
            found.append(Sequences(words.hashes()).at(window_starts(words.first, window), window))
        return np.concatenate(found)

    def cut(group: pa.Table, keys: np.ndarray, totals: np.ndarray) -> pa.Table:
        repeated = HashSet(keys[totals > 1])
        texts, n_words, n_removed, spans = [], [], [], []
        for part in text_slices(group):
            words = split_words(part.column("text"))
            starts = window_starts(words.first, window)
            at, _ = repeated.find(Sequences(words.hashes()).at(starts, window))
            steps = np.zeros(len(words.starts) + 1, np.int64)
            steps[starts[at]] += 1
            steps[starts[at] + window] -= 1
            covered = np.cumsum(steps)[:-1] > 0
            for i, value in enumerate(part.column("text")):
                own = covered[words.first[i]:words.first[i + 1]]
                kept = value.as_py().encode().split() if value.is_valid else []
                removed = int(own.sum())
                texts.append(b" ".join(compress(kept, (~own).tolist()) if removed else kept))
                n_words.append(len(own))
                n_removed.append(removed)
                spans.append(_spans(own) if removed else [])
        columns = {"rest": group.column("rest")} | ({"text": group.column("text")} if keep_original else {})
        return pa.table(columns | {
            "kept_text": pa.array(texts, pa.binary()).cast(pa.string()),
            "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
            "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        })

    span = StructType([StructField("start", LongType()), StructField("end", LongType())])
    schema = StructType([rows.schema["rest"], *([rows.schema["text"]] if keep_original else []),
                         StructField("kept_text", StringType()), StructField("n_words", LongType()),
                         StructField("n_removed", LongType()), StructField("removed", ArrayType(span))])
    done = with_totals(rows, groups, hashes, cut, schema)
    others = [F.col("rest")[c].alias(c) for c in docs.drop(*RESULTS).columns if c != text_col]
    original = [F.col("text").alias(text_col)] if keep_original else []
    return done.select(*others, *original, *RESULTS)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in passages that occur elsewhere too, and what is left."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed",
                                       F.sha2("kept_text", 256).alias("kept_sha256"))
