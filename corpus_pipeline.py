"""From raw documents to a training mixture, in stages.

Every stage takes the documents that the one before it kept, as a Parquet table,
and returns those that go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.llm.decontamination import find_benchmark
from fraudlake.llm.languages import UNDETERMINED, identify_language, learn_languages
from fraudlake.llm.mixing import mix_sources
from fraudlake.llm.passages import remove_repeats
from fraudlake.llm.simhash import near_duplicates
from fraudlake.llm.tables import row_key, table
from fraudlake.sources.tables import stored


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no recognisable language; fill in missing language labels.

    Without any labelled text there is no language to recognise, and every text with a
    letter stays.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("found", identify_language(F.col("text"), model)["lang"])
    return (found.where(F.col("found") != UNDETERMINED)
            .withColumn("lang", F.coalesce("lang", "found")).drop("found"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    A row is known by its id and text together, so another text under a removed
    copy's id stays, and of repeated rows one stays.  Documents without an id are
    compared like all others, and go before those with an id.
    """
    key = row_key("doc_id", "text").alias("key")
    found = near_duplicates(docs.select("doc_id", "text", key), "key", carry=("doc_id",))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"]
    kept = found.groupBy("component").agg(first.alias("key")).select("key", F.lit(True).alias("kept"))
    marked = (found.groupBy("key").agg(F.count("*").alias("rows")).join(kept, "key", "left")
              .select("key", "rows", F.col("kept").isNull().alias("copy")).where("copy OR rows > 1"))
    rows = docs.select(key, F.struct("*").alias("row")).join(marked, "key", "left")
    repeated = rows.where("NOT copy").dropDuplicates(["key"])
    return rows.where("copy IS NULL").unionAll(repeated).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that several documents share; other texts stay as they are.

    Documents that consist of such passages alone go.
    """
    cut = remove_repeats(docs, keep_original=True).where("n_words = 0 OR n_removed < n_words")
    changed = F.col("n_removed") > 0
    return (cut.withColumn("text", F.when(changed, F.col("kept_text")).otherwise(F.col("text")))
            .withColumn("n_chars", F.when(changed, F.length("kept_text")).otherwise(F.col("n_chars")).cast("long"))
            .select(*docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = find_benchmark(docs, table(spark, folder, "benchmark"))
    return found.where(F.col("benchmark.n_hit") == 0).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Even out the sources, using every document once or twice, in training order columns."""
    return mix_sources(docs)


STAGES = [
    ("language identification", keep_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
