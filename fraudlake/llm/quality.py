"""Judging documents by their words, and by lines that many documents of a host share.

Menus, licence notes and footers are the same on many pages of a host.  Every line is
hashed in a normal form and the distinct documents that hold it are counted per host.
Lines in too many of them are boilerplate: they are cut, and a document that consists
of little else is not worth keeping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.llm.tables import table
from fraudlake.sources.tables import stored

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
RESULTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_boilerplate_words",
           "base_failed", "kept", "kept_text"]


def split_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for a null text."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def split_lines(text: Column) -> Column:
    """The lines with a word, as they are."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACE))) > 0)


def normal_form(text: Column) -> Column:
    """The text without case and with one digit for every number ("Page 3 of 12")."""
    return F.lower(F.regexp_replace(text, "[0-9]+", "0"))


def line_key(words: Column) -> Column:
    """A hash of a line's words in normal form, whatever their spacing."""
    return F.xxhash64(words)


def with_repeated_words(docs: DataFrame, words: str, window: int = 3) -> DataFrame:
    """Adds ``n_repeat_words``: words in windows of ``window`` words that the text holds at least twice.

    Windows are sorted by their hash with their positions, so that equal ones are
    neighbours; the work per text grows like that of sorting its words.
    """
    def hashed(word: Column, i: Column) -> Column:
        rest = [F.get(F.col(words), i + k) for k in range(1, window)]
        return F.struct(F.xxhash64(word, *rest).alias("hash"), i.alias("at"))

    count = F.greatest(F.size(words) - (window - 1), F.lit(0))
    docs = docs.withColumn("_windows", F.sort_array(F.transform(F.slice(words, F.lit(1), count), hashed)))

    def repeated(window: Column, i: Column) -> Column:
        return ((window["hash"] == F.get("_windows", i + 1)["hash"])
                | (window["hash"] == F.get("_windows", i - 1)["hash"]))

    docs = docs.withColumn("_at", F.sort_array(F.filter("_windows", repeated)["at"]))
    # a window adds the words up to the next repeated one; the last has no next (null)
    added = F.zip_with("_at", F.slice("_at", F.lit(2), F.size("_at")), lambda a, b: F.least(F.lit(window), b - a))
    return (docs.withColumn("n_repeat_words", F.aggregate(added, F.lit(0), lambda total, x: total + x).cast("long"))
            .drop("_windows", "_at"))


def boilerplate(docs: DataFrame, text_col: str, host_col: str, max_docs: int, max_share: float) -> DataFrame:
    """(host_key, text_key, n_boilerplate_words, boilerplate) of the texts that hold boilerplate lines.

    ``boilerplate`` lists the keys of those lines.  Copies of a text at a host count as one document.
    """
    words = F.transform(split_lines(normal_form(F.col(text_col))), split_words)
    lines = F.transform("words", lambda line: F.struct(line_key(line).alias("line"), F.size(line).alias("words")))
    texts = stored(docs.select(host_key(host_col), text_key(text_col), words.alias("words"))
                   .where(F.size("words") > 0).select("host_key", "text_key", lines.alias("lines"))
                   .dropDuplicates(["host_key", "text_key"]))
    hosts = texts.groupBy("host_key").agg(F.count("*").alias("texts"))
    found = (texts.select("host_key", F.explode(F.array_distinct(F.col("lines")["line"])).alias("line"))
             .groupBy("host_key", "line").agg(F.count("*").alias("found")).where(F.col("found") > max_docs))
    frequent = found.join(hosts, "host_key").where(F.col("found") > max_share * F.col("texts"))
    return (texts.select("host_key", "text_key", F.inline("lines")).join(frequent, ["host_key", "line"])
            .groupBy("host_key", "text_key")
            .agg(F.sum("words").alias("n_boilerplate_words"), F.collect_set("line").alias("boilerplate")))


def host_key(host_col: str) -> Column:
    return F.xxhash64(host_col).alias("host_key")


def text_key(text_col: str) -> Column:
    return F.struct(F.xxhash64(text_col).alias("a"), F.crc32(F.col(text_col).cast("binary")).alias("b")).alias("text_key")


def judge(docs: DataFrame, text_col: str = "text", host_col: str = "source", max_docs: int = 10,
          max_share: float = 0.1, min_left: float = 0.5) -> DataFrame:
    """``docs`` with word counts, the text without boilerplate, and whether to keep the document.

    A line is boilerplate if more than ``max_docs`` distinct documents of its host hold
    it, and more than ``max_share`` of them.  ``kept_text`` has the text's other lines.
    ``kept`` is false with ``base_failed`` (fewer than 50 words, or more than half of
    them in repeated three-word windows) or if less than ``min_left`` of the words are
    outside of boilerplate lines.

    A null text counts as empty and has a null ``kept_text``; a null host is a host of
    its own.  Repeated rows stay, each with the same result.  Input columns that have
    the name of a result are replaced.
    """
    docs = docs.drop(*RESULTS)
    text = F.coalesce(F.col(text_col), F.lit(""))
    own = docs.select(*[F.col(c).alias(f"own_{c}") for c in docs.columns], F.col(text_col).alias("text"), host_key(host_col),
                      text_key(text_col), split_words(text).alias("words"), split_lines(text).alias("lines"))
    # byte-wise search for one character at a time is much faster than translating the text
    symbols = sum((F.length("text") - F.length(F.replace("text", F.lit(c))) for c in SYMBOLS), F.lit(0))
    measured = with_repeated_words(own, "words").select(
        *[f"own_{c}" for c in docs.columns], "text", "host_key", "text_key", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), symbols.alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words")
    found = boilerplate(docs, text_col, host_col, max_docs, max_share)
    joined = measured.join(found, ["host_key", "text_key"], "left")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    cut = F.coalesce("n_boilerplate_words", F.lit(0)).cast("long")
    kept_lines = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("boilerplate", line_key(split_words(normal_form(line)))))
    return joined.select(
        *[F.col(f"own_{c}").alias(c) for c in docs.columns], "n_words", "word_chars",
        F.coalesce("n_symbols", F.lit(0)).cast("long").alias("n_symbols"), "n_dup_lines", "n_repeat_words",
        cut.alias("n_boilerplate_words"), failed.alias("base_failed"),
        (~failed & (F.col("n_words") - cut >= min_left * F.col("n_words"))).alias("kept"),
        F.when(F.col("boilerplate").isNull(), F.col("text")).otherwise(F.array_join(kept_lines, "\n")).alias("kept_text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and the verdict for every row of the table ``documents``."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                              "n_boilerplate_words", "base_failed", "kept")
