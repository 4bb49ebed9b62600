"""Operators on documents against direct computations over small made-up tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from fraudlake.llm.backoff import score_texts
from fraudlake.llm.decontamination import find_benchmark
from fraudlake.llm.languages import identify_language, learn_languages
from fraudlake.llm.mixing import mix_sources
from fraudlake.llm.passages import remove_repeats
from fraudlake.llm.simhash import BitPlanes, near_duplicates, text_fingerprint
from fraudlake.llm.tokens import Vocabulary, count_tokens
from fraudlake.llm.words import split_words

WORDS = "alpha beta Gamma delta, épée zeta eta THETA".split()


def texts(count: int, length: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice([" ", "  ", "\n"]).join(rng.choices(WORDS, k=rng.randrange(length))) for _ in range(count)]


def corpus(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, text string").repartition(5)


def lower_words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def test_words_never_span_two_texts():
    values = ["a b", "c", None, "", " d", "é\x0bf"]
    words = split_words(pa.array(values))
    found = [words.text(a, b).decode() for a, b in zip(words.first[:-1], words.first[1:])]
    assert found == ["a b", "c", "", "", "d", "é f"]
    again = split_words(pa.array(["b a", "c é"])).hashes()
    assert set(again.tolist()) <= set(words.hashes().tolist())


def test_repeated_windows_are_removed_everywhere(spark):
    values, window = texts(60, 40), 3
    split = [re.findall(r"\S+", t) for t in values]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    found = {r.doc_id: r for r in remove_repeats(corpus(spark, values), window=window).collect()}
    for doc, words in enumerate(split):
        gone = {i + k for i in range(len(words) - window + 1) if seen[tuple(words[i:i + window])] > 1 for k in range(window)}
        row = found[doc]
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert row.kept_text == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert {i for s in row.removed for i in range(s.start, s.end)} == gone


def test_backoff_scores_match_the_definition(spark):
    values = texts(40, 12) + ["solitary"]
    split = [lower_words(t) for t in values]
    seen = Counter(tuple(w[i:i + n]) for w in split for n in (1, 2, 3) for i in range(len(w) - n + 1))
    seen[()] = sum(map(len, split))
    found = {r.doc_id: r for r in score_texts(corpus(spark, values)).collect()}
    for doc, words in enumerate(split):
        total = 0.0
        for i in range(len(words)):
            for n in range(min(3, i + 1), 0, -1):
                gram = tuple(words[i - n + 1:i + 1])
                if seen[gram] > 1:
                    total += math.log((seen[gram] - 1) / (seen[gram[:-1]] - 1))
                    break
                total += math.log(0.4)
            else:
                total -= math.log(seen[()])
        assert found[doc].n_words == len(words)
        assert found[doc].log_score == pytest.approx(total)


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_benchmark_windows_are_found_word_for_word(spark, block_bytes):
    values, items, window = texts(80, 25), texts(12, 9, seed=2) + ["Gamma", "", None, "Gamma"], 4
    windows = {}
    for item, text in enumerate(items):
        words = lower_words(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(item))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = find_benchmark(corpus(spark, values), benchmark, window=window, block_bytes=block_bytes)
    found = {r.doc_id: r.benchmark for r in found.collect()}
    for doc, text in enumerate(values):
        words, hit, names = lower_words(text), set(), set()
        for size in range(1, window + 1):
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    names |= windows[tuple(words[i:i + size])]
        assert (found[doc].n_words, found[doc].n_hit, found[doc]["items"]) == (len(words), len(hit), sorted(names))
        assert {i for s in found[doc].spans for i in range(s.start, s.end)} == hit


def test_fingerprints_and_their_distances():
    text = "The cat\tsat on THE mat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(4)]
    bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert text_fingerprint(text.encode(), 3) == bits
    rng = random.Random(3)
    base = rng.getrandbits(64)
    values = [base ^ sum(1 << b for b in rng.sample(range(64), k)) for k in range(12) for _ in range(9)]
    import numpy as np
    planes = BitPlanes(np.array(values, np.uint64), 3)
    for value in values:
        near = planes.within(value)
        assert [bool(near >> i & 1) for i in range(len(values))] == [(v ^ value).bit_count() <= 3 for v in values]


def test_near_duplicates_form_chains(spark):
    rng = random.Random(5)
    words = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    values = []
    for step in range(30):  # each text differs from the last in one word
        words = list(words)
        words[step * 13] = f"n{step}"
        values += [" ".join(words)] * 2
    values += texts(20, 200)
    prints = [text_fingerprint(v.encode(), 3) for v in values]
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if root[j] < root[i] and (a ^ b).bit_count() <= 3:
                    root[i], changed = root[j], True
    found = near_duplicates(corpus(spark, values)).collect()
    assert {r.doc_id: r.component for r in found} == dict(enumerate(root))
    assert len(set(root)) < len(values) - 30


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = random.Random(7)
    vocabulary = {"en": "the house with green windows stands near this old church".split(),
                  "de": "das haus mit grünen fenstern steht nahe dieser alten kirche".split()}
    rows = [(" ".join(rng.choices(vocabulary[lang], k=20)), lang) for lang in vocabulary for _ in range(50)]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    mixed = " ".join(rng.choices(vocabulary["en"], k=60) + rng.choices(vocabulary["de"], k=30))
    asked = ["Green WINDOWS near the church!!", "die kirche steht", mixed, "12 34", None]
    found = spark.createDataFrame(list(enumerate(asked)), "i int, text string").select(
        "i", identify_language(F.col("text"), model).alias("r")).orderBy("i").collect()
    assert [r.r.lang for r in found] == ["en", "de", "en", "und", "und"]
    assert found[2].r.langs == ["en", "de"] and 0.5 < found[2].r.share < 0.8
    assert found[0].r.langs == ["en"] and found[0].r.share == 1.0


def test_sources_are_mixed_to_their_budgets(spark):
    sizes = {"big": 900, "mid": 300, "small": 100}
    rows = [(i, "one two three", s) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    uses = Counter((r.source, r.doc_id) for r in mix_sources(docs, max_repeats=2.0, block_tokens=64).collect())
    assert len(uses) == len(rows) and set(uses.values()) == {1, 2}
    total = Counter(source for source, _ in uses.elements())
    assert total["big"] == 900 and total["small"] == pytest.approx(200, abs=1)
    even = mix_sources(docs, max_repeats=None, budget_tokens=1500.0, block_tokens=64)
    counts = {r.source: r["count"] for r in even.groupBy("source").count().collect()}
    assert all(n == pytest.approx(500 / 3, abs=1) for n in counts.values())


def test_token_counts_are_those_of_the_best_cut(spark):
    from tokenizers import Tokenizer
    from tokenizers.models import Unigram

    pieces = ["▁", "a", "b", "ab", "▁a", "ba", "abb", "▁ba", "c", "bab", "▁abba"]
    vocabulary = Vocabulary.from_pieces(pieces)
    exact = Tokenizer(Unigram([("<unk>", -99.0), *((p, vocabulary.pieces[p]) for p in pieces)], 0, False))
    rng = random.Random(9)
    values = [" ".join("".join(rng.choices("abc", k=rng.randrange(1, 12))) for _ in range(9)) for _ in range(50)]
    found = corpus(spark, values).select("doc_id", count_tokens(F.col("text"), vocabulary, 60).alias("n")).collect()
    for row in found:
        assert row.n == sum(len(exact.encode("▁" + w).ids) for w in values[row.doc_id].split())
    assert dict(vocabulary.count_tokens(["é"])) == {"é": 2}  # one token per byte


OPERATORS = {
    "passages": lambda d: remove_repeats(d),
    "scores": lambda d: score_texts(d),
    "benchmark": lambda d: find_benchmark(d, d.select(F.col("doc_id").alias("item_id"), "text")),
    "duplicates": lambda d: near_duplicates(d),
    "mixture": lambda d: mix_sources(d),
    "languages": lambda d: d.withColumn("r", identify_language(F.col("text"), learn_languages(d))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_empty_tables_and_clashing_columns(odd, empty, name):
    rows = odd.count()
    clashing = (odd.withColumn("group", F.lit(1)).withColumn("n_words", F.lit("x")).withColumn("key", F.lit(2.5))
                .withColumn("benchmark", F.lit(0)).withColumn("value", F.lit(None).cast("string")))
    for docs in (odd, clashing):
        found = OPERATORS[name](docs).collect()
        assert len(found) == rows if name != "mixture" else len(found) >= rows
    assert OPERATORS[name](empty).collect() == []
