"""Counting the tokens of texts under a unigram tokenizer.

A word's tokens are the most probable way to cut it into vocabulary pieces.  The
distinct words of many texts are walked through as a trie: the forward scores of
a prefix are computed once and stay valid for all words that begin with it.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.llm.tables import table
from fraudlake.llm.words import slices

WORD_START = "▁"  # stands for the space before a word
UNKNOWN_PENALTY = 10.0


@dataclass
class Vocabulary:
    """Log-probabilities of pieces; ``None`` marks proper endings of pieces.

    A character that is no piece becomes one token per UTF-8 byte, at the score
    ``unknown``.
    """

    pieces: dict[str, float | None]
    unknown: float

    @classmethod
    def from_pieces(cls, pieces: Iterable[str]) -> Vocabulary:
        """Pieces by falling frequency; their probabilities follow the Zipf-Mandelbrot law."""
        scores = {piece: -math.log(rank + 2.7) for rank, piece in enumerate(dict.fromkeys(pieces), 1) if piece}
        unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        endings = {piece[i:]: None for piece in scores for i in range(1, len(piece))}
        return cls(endings | scores, unknown)

    @classmethod
    def from_sentencepiece(cls, path: str) -> Vocabulary:
        """The ordinary pieces of a SentencePiece model file."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        return cls.from_pieces(model.id_to_piece(i) for i in range(model.get_piece_size())
                               if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))

    def count_tokens(self, words: Iterable[str]) -> Iterator[tuple[str, int]]:
        """(word, number of tokens) for each distinct word, in alphabetical order."""
        scores, tokens = [0.0], [0]  # of the best cut of each prefix of the current word
        last = ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                shared += 1
            del scores[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                best, count = -math.inf, 0
                for start in range(end - 1, -1, -1):
                    score = self.pieces.get(word[start:end], self)
                    if score is self:  # nothing longer ends here
                        break
                    if score is not None and scores[start] + score > best:
                        best, count = scores[start] + score, tokens[start] + 1
                if self.pieces.get(word[end - 1]) is None and scores[end - 1] + self.unknown > best:
                    best = scores[end - 1] + self.unknown
                    count = tokens[end - 1] + len(word[end - 1].encode())
                scores.append(best)
                tokens.append(count)
            yield word, tokens[-1]
            last = word


def count_tokens(text: Column, vocabulary: Vocabulary, cached_words: int = 400_000) -> Column:
    """The number of tokens of each text; 0 for null and blank texts.

    Texts are cut at ASCII white space, and every word carries the space before it.
    A task remembers the counts of up to ``cached_words`` words and then starts anew.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(vocabulary)

    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[bytes, int] = {}
        for batch in batches:
            totals = []
            for part in slices(pa.record_batch({"text": batch}), "text"):
                texts = [value.as_buffer().to_pybytes().split() if value.is_valid else [] for value in part.column("text")]
                new = set().union(*texts) - known.keys()
                if len(known) + len(new) > cached_words:
                    known.clear()
                    new = set().union(*texts)
                found = shared.value.count_tokens(WORD_START + word.decode() for word in new)
                known.update((word[1:].encode(), count) for word, count in found)
                totals.extend(sum(map(known.__getitem__, words)) for words in texts)
            yield pa.array(totals, pa.int64())

    counts.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(counts, "long")(text)


def document_tokens(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """The number of tokens of every document under the pieces of a SentencePiece model.

    The model defaults to ``piece_bpe_32k.model`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    docs = table(spark, folder, "documents")
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = Vocabulary.from_sentencepiece(path)
    return docs.select("doc_id", count_tokens(F.col("text"), vocabulary).alias("n_tokens"))
