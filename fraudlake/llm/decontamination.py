"""Finding benchmark passages in documents.

Every benchmark item is cut into windows of consecutive words, and a document
is contaminated where it holds one of these windows word for word.  This is a
containment join, and one necessary element per window is enough to find all
candidates: each window is indexed by its rarest shingle only, as counted over
all documents.  A document position with that shingle is a candidate if the
rest of the window fits into the document before and after it, and counts once
the whole window has been compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.llm.tables import row_key, table
from fraudlake.llm.words import ALPHANUMERIC, HashSet, Sequences, Words, slices, split_words

MATCH_TYPE = ("n_words long, n_hit long, items array<string>, "
              "spans array<struct<start: long, end: long>>")
SHINGLE = 3


@dataclass
class Windows:
    """The distinct windows of a set of items.

    ``members`` lists the items (indices into ``items``) of window ``i`` at
    ``first_member[i]`` to ``first_member[i + 1]``.
    """

    items: list[str | None]
    texts: list[bytes]
    lengths: np.ndarray
    hashes: np.ndarray
    shingles: np.ndarray  # one row per window, one column per offset; see ``valid``
    valid: np.ndarray
    first_member: np.ndarray
    members: np.ndarray


def item_windows(items: pa.Table, window: int) -> Windows:
    """All windows of ``window`` words; an item with fewer words is one window."""
    ids = items.column("item").to_pylist()
    words = split_words(items.column("text"), ALPHANUMERIC, lower=True)
    sequences = Sequences(words.hashes())
    names = {name: i for i, name in enumerate(dict.fromkeys(ids))}
    found: dict[bytes, tuple[int, int, set[int]]] = {}
    for item, (start, end) in enumerate(zip(words.first[:-1], words.first[1:])):
        length = min(window, end - start)
        for at in range(start, end - length + 1) if length else ():
            entry = found.setdefault(words.text(at, at + length), (at, length, set()))
            entry[2].add(names[ids[item]])
    starts = np.array([at for at, _, _ in found.values()], np.int64)
    lengths = np.array([length for _, length, _ in found.values()], np.int64)
    sizes = np.minimum(lengths, SHINGLE)
    offsets = np.arange(window)
    valid = offsets[None, :] + sizes[:, None] <= lengths[:, None]
    shingles = np.zeros(valid.shape, np.uint64)
    rows, columns = np.nonzero(valid)
    shingles[rows, columns] = sequences.at(starts[rows] + columns, sizes[rows])
    members = [sorted(m) for _, _, m in found.values()]
    return Windows(list(names), list(found), lengths, sequences.at(starts, lengths), shingles, valid,
                   np.cumsum([0, *map(len, members)]), np.fromiter(chain.from_iterable(members), np.int64))


def shingle_counts(docs: DataFrame, text_col: str, windows: Windows) -> dict[int, int]:
    """How often each shingle of the windows occurs in all documents."""
    known = HashSet(windows.shingles[windows.valid])
    sizes = np.unique(np.minimum(windows.lengths, SHINGLE)).tolist()
    shared = docs.sparkSession.sparkContext.broadcast((known, sizes))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sizes = shared.value
        total = np.zeros(len(known.keys), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), ALPHANUMERIC, lower=True)
                sequences = Sequences(words.hashes())
                for size in sizes:
                    total += np.bincount(known.find(sequences.every(size))[1], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch({"shingle": known.keys[seen].view(np.int64), "n": total[seen]})

    rows = (docs.select(F.col(text_col).alias("text")).mapInArrow(counts, "shingle long, n long")
            .groupBy("shingle").agg(F.sum("n").alias("n")).toArrow())
    return dict(zip(rows["shingle"].to_numpy().view(np.uint64).tolist(), rows["n"].to_pylist()))


class PrefixIndex:
    """The windows of a set of items, each filed under its rarest shingle."""

    def __init__(self, windows: Windows, counts: dict[int, int]):
        common = np.array([counts.get(s, 0) for s in windows.shingles.ravel().tolist()], float)
        common = np.where(windows.valid, common.reshape(windows.valid.shape), np.inf)
        offset = common.argmin(axis=1)
        prefix = windows.shingles[np.arange(len(offset)), offset]
        order = np.argsort(prefix, kind="stable")
        self.windows = windows
        self.keys = HashSet(prefix)
        self.first = np.append(np.searchsorted(prefix[order], self.keys.keys), len(order))
        self.window = order
        self.offset = offset[order]
        self.sizes = np.unique(np.minimum(windows.lengths, SHINGLE)).tolist()

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Start word and window number of every occurrence of a window."""
        sequences = Sequences(words.hashes())
        starts, windows = [], []
        for size in self.sizes:
            at, key = self.keys.find(sequences.every(size))
            entries = self.first[key + 1] - self.first[key]
            entry = np.arange(entries.sum()) + np.repeat(self.first[key] - (np.cumsum(entries) - entries), entries)
            window, at = self.window[entry], np.repeat(at, entries)
            start, length = at - self.offset[entry], self.windows.lengths[window]
            # the shingle's place in the window bounds where the text may begin and end
            text = np.searchsorted(words.first, at, "right") - 1
            fits = (np.minimum(length, SHINGLE) == size) & (start >= words.first[text]) \
                & (start + length <= words.first[text + 1])
            start, window = start[fits], window[fits]
            same = sequences.at(start, self.windows.lengths[window]) == self.windows.hashes[window]
            for s, w in zip(start[same].tolist(), window[same].tolist()):
                if words.text(s, s + self.windows.lengths[w]) == self.windows.texts[w]:
                    starts.append(s)
                    windows.append(w)
        return np.array(starts, np.int64), np.array(windows, np.int64)

    def matches(self, texts: pa.Array) -> pa.Array:
        """A MATCH_TYPE struct per text."""
        words = split_words(texts, ALPHANUMERIC, lower=True)
        start, window = self.occurrences(words)
        steps = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(steps, start, 1)
        np.add.at(steps, start + self.windows.lengths[window], -1)
        hit = np.zeros(len(steps) + 1, bool)
        hit[1:-1] = np.cumsum(steps)[:-1] > 0
        # spans end where the text does, even if the next text begins with a hit
        cuts = words.first[1:-1]
        edge = hit[1:] != hit[:-1]
        begin, end = edge & hit[1:], edge & ~hit[1:]
        through = cuts[(cuts > 0) & hit[cuts] & hit[cuts + 1]] if len(cuts) else cuts
        begin[through] = end[through] = True
        begin, end = np.flatnonzero(begin), np.flatnonzero(end)
        owner = np.searchsorted(words.first, begin, "right") - 1
        rows = len(texts)
        pairs = set()
        for s, w in zip((np.searchsorted(words.first, start, "right") - 1).tolist(), window.tolist()):
            own = self.windows.members[self.windows.first_member[w]:self.windows.first_member[w + 1]]
            pairs.update((s, item) for item in own.tolist())
        items: list[list[str | None]] = [[] for _ in range(rows)]
        for text, item in pairs:
            items[text].append(self.windows.items[item])
        items = [sorted(i, key=lambda name: (name is None, name or "")) for i in items]
        spans = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)),
            pa.StructArray.from_arrays([pa.array(begin - words.first[owner]),
                                        pa.array(end - words.first[owner])], names=["start", "end"]))
        n_hit = np.bincount(owner, weights=end - begin, minlength=rows).astype(np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(words.first)), pa.array(n_hit), pa.array(items, pa.list_(pa.string())), spans],
            names=["n_words", "n_hit", "items", "spans"])


def _match(text: Column, index: PrefixIndex, spark: SparkSession) -> Column:
    shared = spark.sparkContext.broadcast(index)

    def matches(texts: pa.Array) -> pa.Array:
        parts = [shared.value.matches(p.column("text"))
                 for p in slices(pa.record_batch({"text": texts}), "text")]
        return pa.concat_arrays(parts) if parts else shared.value.matches(texts)

    # declared as such so that Spark never evaluates it twice for one row
    return F.arrow_udf(matches, MATCH_TYPE).asNondeterministic()(text)


def merge_spans(spans: pa.Array) -> pa.Array:
    """The union of each row's spans as disjoint spans in order."""
    rows = []
    for row in spans.to_pylist():
        merged: list[dict] = []
        for span in sorted(row or [], key=lambda s: s["start"]):
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(dict(span))
        rows.append(merged)
    return pa.array(rows, spans.type)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                   block_bytes: int = 4 << 20) -> DataFrame:
    """``docs`` with a struct column ``benchmark`` (any column of that name is replaced).

    Words are runs of ASCII letters and digits and non-ASCII characters, without
    regard to the case of A-Z.  The struct holds the document's ``n_words``, the
    number ``n_hit`` of its words inside an occurrence of a window, the ``items``
    that have an occurring window (their ids as strings, sorted) and the
    occurrences as merged word ``spans``.  Null and empty texts have no words and
    no items; items without words match nothing.

    The windows are broadcast, so the benchmark is worked off in blocks of about
    ``block_bytes`` of text.  One block takes one pass over the documents; the
    matches of several blocks are joined by document.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"),
                             F.col(item_text_col).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    documents = docs.drop("benchmark")

    def index(block: int) -> PrefixIndex:
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        windows = item_windows(part.toArrow(), window)
        return PrefixIndex(windows, shingle_counts(documents, text_col, windows))

    if blocks == 1:
        return documents.withColumn("benchmark", _match(F.col(text_col), index(0), spark))
    keyed = documents.select(F.struct("*").alias("row"), row_key(text_col).alias("key"))
    texts = documents.select(F.col(text_col).alias("text"), row_key(text_col).alias("key"))
    found = None
    for block in range(blocks):
        own = texts.select("key", _match(F.col("text"), index(block), spark).alias("m"))
        found = own if found is None else found.unionAll(own)
    merged = found.groupBy("key").agg(
        F.max("m.n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("m.items")))).alias("items"),
        F.arrow_udf(merge_spans, "array<struct<start: long, end: long>>")(
            F.flatten(F.collect_set("m.spans"))).alias("spans"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    merged = merged.select("key", F.struct("n_words", n_hit.alias("n_hit"), "items", "spans").alias("benchmark"))
    return keyed.join(merged, "key").select("row.*", "benchmark")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats ten-word passages of the benchmark, and of which items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark(docs, table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", F.col("benchmark.n_words").alias("n_words"), F.col("benchmark.n_hit").alias("n_hit"),
        F.size("benchmark.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("benchmark.items", ","), 256).alias("items_sha256"),
        (F.col("benchmark.n_hit") > 0).alias("contaminated"))
