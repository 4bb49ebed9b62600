"""Language identification of texts that may mix languages.

Each language has a distribution over hashed character trigrams, learned from
labelled texts.  A text is seen as a mixture of these distributions:
expectation-maximisation estimates the share of each language, and languages
are taken into the text's set, largest share first, for as long as each one
raises the log-likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.llm.tables import table
from fraudlake.llm.words import slices, utf8

UNDETERMINED = "und"
GRAMS = 1 << 15

# Symbol of each byte of a lower-cased text: a-z are 1-26, bytes of other
# letters (all non-ASCII) 27-63, everything else is 0 and separates words.
_SYMBOLS = np.zeros(256, np.uint32)
_SYMBOLS[0x61:0x7B] = np.arange(1, 27)
_SYMBOLS[0x80:] = 27 + np.arange(128) % 37

MIXTURE_TYPE = "lang string, share double, langs array<string>, shares array<double>"


def letter_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams around every letter byte, and the ``n + 1`` offsets of the texts."""
    padded = pc.binary_join_element_wise(pc.utf8_lower(pc.fill_null(texts, "")), "", " ")
    data, offsets = utf8(padded)
    symbols = np.zeros(len(data) + 2, np.uint32)
    symbols[1:-1] = _SYMBOLS[data]
    middle = symbols[1:-1]
    codes = (symbols[:-2] << np.uint32(12)) | (middle << np.uint32(6)) | symbols[2:]
    letters = np.flatnonzero(middle)
    grams = (codes[letters] * np.uint32(2654435769)) >> np.uint32(17)
    return grams, np.searchsorted(letters, offsets)


@dataclass
class LanguageModel:
    """Trigram probabilities, one column per language, languages in alphabetical order."""

    languages: list[str]
    probabilities: np.ndarray

    def mixture(self, grams: np.ndarray, penalty: float, steps: int = 30) -> tuple[list[int], np.ndarray, float]:
        """The languages of one text (columns, largest share first) and their shares."""
        counts = np.bincount(grams, minlength=GRAMS)
        seen = np.flatnonzero(counts)
        counts, table = counts[seen].astype(float), self.probabilities[seen]
        shares, _ = _fit(counts, table, steps)
        order = np.argsort(-shares, kind="stable")
        chosen, best = order[:1], np.ones(1)
        likelihood = counts @ np.log(table[:, order[0]])
        for size in range(2, len(order) + 1):
            shares, value = _fit(counts, table[:, order[:size]], steps)
            if value - likelihood <= penalty * np.log(counts.sum() + 1):
                break
            chosen, best, likelihood = order[:size], shares, value
        by_share = np.argsort(-best, kind="stable")
        return chosen[by_share].tolist(), best[by_share], likelihood


def _fit(counts: np.ndarray, table: np.ndarray, steps: int) -> tuple[np.ndarray, float]:
    """Mixture weights of the columns of ``table`` by expectation-maximisation."""
    total = counts.sum()
    shares = np.full(table.shape[1], 1 / table.shape[1])
    for _ in range(steps):
        last = shares
        shares = last * ((counts / (table @ last)) @ table) / total
        if np.abs(shares - last).max() < 1e-3:
            break
    shares = shares / shares.sum()
    return shares, float(counts @ np.log(table @ shares))


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts per language of (lang, text) rows."""
    for batch in batches:
        for part in slices(batch, "text"):
            grams, first = letter_grams(part.column("text"))
            langs = pc.dictionary_encode(part.column("lang"))
            owner = np.repeat(np.asarray(langs.indices), np.diff(first)).astype(np.int64)
            names = len(langs.dictionary)
            counts = np.bincount(owner * GRAMS + grams, minlength=names * GRAMS)
            cells = np.flatnonzero(counts)
            yield pa.record_batch({
                "lang": langs.dictionary.take(pa.array(cells // GRAMS)),
                "gram": pa.array((cells % GRAMS).astype(np.int32)),
                "n": pa.array(counts[cells]),
            })


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    texts_per_language: int = 5000, smoothing: float = 0.5) -> LanguageModel:
    """Trigram distributions of all languages of ``labelled``.

    At most about ``texts_per_language`` texts of each language are read, chosen
    by a hash of the text; rows without a text or a label are ignored.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = rows.groupBy("lang").agg(F.count("*").alias("texts"))
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    # the model has a column per language, so languages are few enough to broadcast
    sample = (rows.join(F.broadcast(sizes), "lang").where(chance * F.col("texts") < texts_per_language)
              .select("lang", "text"))
    counts = (sample.mapInArrow(_gram_counts, "lang string, gram int, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((GRAMS, len(languages)), smoothing)
    columns = counts["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(int)
    table[counts["gram"].to_numpy(int), columns] += counts["n"].to_numpy(float)
    return LanguageModel(languages, table / table.sum(axis=0))


def identify_language(text: Column, model: LanguageModel, penalty: float = 3.0) -> Column:
    """The language mixture of each text, as a struct.

    ``lang`` is the language with the largest share and ``share`` that share;
    ``langs`` and ``shares`` hold the whole set, largest first.  A null text, a
    text without any letter, and any text under a model without languages get
    ``und`` with share 0 and an empty set.  ``penalty`` is the log-likelihood,
    times the logarithm of the text's length, that a further language must add.
    """
    spark = SparkSession.getActiveSession()
    shared = spark.sparkContext.broadcast(model)

    def mixtures(texts: pa.Array) -> pa.Array:
        known = shared.value
        found = []
        for part in slices(pa.record_batch({"text": texts}), "text"):
            grams, first = letter_grams(part.column("text"))
            for i, value in enumerate(part.column("text")):
                own = grams[first[i]:first[i + 1]]
                if not len(own) or not known.languages or not _has_letter(value):
                    found.append((UNDETERMINED, 0.0, [], []))
                    continue
                columns, shares, _ = known.mixture(own, penalty)
                names = [known.languages[c] for c in columns]
                found.append((names[0], float(shares[0]), names, shares.tolist()))
        langs, share, sets, shares = zip(*found) if found else ((), (), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(share, pa.float64()),
             pa.array(sets, pa.list_(pa.string())), pa.array(shares, pa.list_(pa.float64()))],
            names=["lang", "share", "langs", "shares"])

    # declared as such so that Spark never evaluates it twice for one row
    return F.arrow_udf(mixtures, MIXTURE_TYPE).asNondeterministic()(text)


def _has_letter(value: pa.Scalar, piece: int = 256) -> bool:
    text = value.as_py()
    return any(any(map(str.isalpha, text[i:i + piece])) for i in range(0, len(text), piece))


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that is never learned from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, folder, "documents")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        identify_language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                    F.col("found.share").alias("score"), F.col("found.langs").alias("langs"),
                    F.col("found.shares").alias("shares")))
