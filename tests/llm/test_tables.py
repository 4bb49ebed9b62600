"""The jobs over whole tables against direct computations, on small made-up tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from fraudlake.llm.decontamination import document_contamination
from fraudlake.llm.neighbours import embedding_neighbours
from fraudlake.llm.pages import visible_text
from fraudlake.llm.passages import document_repeats
from fraudlake.llm.simhash import document_duplicates, near_duplicates

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Texts that share passages, near copies, benchmark items in documents, and odd rows."""
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "don't", "ß.", "A-B"]

    def text(n):
        return " ".join(rng.choice(vocabulary) + rng.choice(["", "", "", ",", "\n"]) for _ in range(n))

    passages, items = [text(50) for _ in range(3)], [text(rng.choice([3, 9, 10, 14, 40])) for _ in range(12)]
    docs = []
    for i in range(120):
        parts = [text(rng.randint(0, 60))]
        parts += [rng.choice(passages)] * (i % 7 == 0) + [rng.choice(items).upper()] * (i % 5 == 0) + [text(rng.randint(0, 30))]
        docs.append((i, " ".join(parts)))
    docs += [(200 + i, docs[i][1] + " end") for i in range(0, 40, 2)] + [(300 + i, docs[i][1]) for i in range(10)]
    docs += [(400, None), (401, ""), (402, " \t\n"), (403, "One"), (404, "two words"), (405, "w1 " * 3000)]
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, n_words string").write.parquet(f"{path}/documents.parquet")
    bench = [(f"item-{i}", item) for i, item in enumerate(items)] + [("null", None), ("blank", "!?"), ("item-1", items[1])]
    spark.createDataFrame(bench, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path), docs, bench


def test_repeated_passages(spark, folder):
    path, docs, _ = folder
    words = {i: SPACE.findall(text or "") for i, text in docs}
    windows = Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    want = {}
    for i, own in words.items():
        cut = {j for k in range(len(own) - 34) if windows[tuple(own[k:k + 35])] > 1 for j in range(k, k + 35)}
        kept = " ".join(w for j, w in enumerate(own) if j not in cut)
        want[i] = (len(own), len(cut), hashlib.sha256(kept.encode()).hexdigest())
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in document_repeats(spark, path).collect()} == want


def test_fingerprints_and_components(spark, folder):
    path, docs, _ = folder
    prints = {}
    for i, text in docs:
        words = SPACE.findall(lower(text))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            least = min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
            changed, component[i] = changed or least < component[i], min(least, component[i])
    want = {i: (f"{prints[i]:016x}", component[i]) for i in prints}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in document_duplicates(spark, path).collect()} == want


def test_an_id_with_two_texts_joins_no_groups(spark):
    rng = random.Random(4)
    a, b = (" ".join(str(rng.random()) for _ in range(400)) for _ in range(2))
    rows = [(5, a), (5, b), (3, f"{a} x"), (4, f"{b} x"), (None, a)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.component) for r in found) == [("3", 3), ("4", 4), ("5", 3), ("5", 4), ("None", 3)]


def test_benchmark_passages(spark, folder):
    path, docs, bench = folder
    windows = {}
    for item, text in bench:
        words = ALNUM.findall(lower(text))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(item)
    want = {}
    for i, text in docs:
        words, hit, items = ALNUM.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    items |= windows[tuple(words[k:k + size])]
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        want[i] = (len(words), len(hit), len(items), digest, bool(hit))
    found = document_contamination(spark, path).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in found} == want
    assert sum(r.contaminated for r in found) > 20


def test_five_nearest_embeddings_whatever_is_repeated(spark, tmp_path):
    vectors = np.random.default_rng(8).standard_normal((20, 8))
    vectors[10:19] = vectors[3]
    rows = [(i * 10, v.tolist(), 0.5) for i, v in enumerate(vectors)]
    rows += rows[:1] * 2 + rows[10:12] * 9 + [(1000, None, 0.5), (1050, [0.0] * 8, 0.5)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, score double").write.parquet(f"{tmp_path}/embeddings.parquet")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = []
    for q in range(0, 20, 5):
        order = sorted((i for i in range(20) if i != q), key=lambda i: (-round(float(unit[i] @ unit[q]), 9), i))[:5]
        want += [(q * 10, rank, i * 10) for rank, i in enumerate(order, 1)]
    found = embedding_neighbours(spark, str(tmp_path)).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found) == want


@pytest.mark.parametrize("html, text", [
    ("<table><tr><td colspan=2>wide<td>c<tr><td>a<td>b<td>c</table>", "wide     c\na     b  c"),
    ("<table><tr><td rowspan='2'>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
    ("<p>1 <a title=\"it's>here</p><p>two", "1 here\n\ntwo"),
    ("a < b <c d", "a < b <c d"), ("x<!-- never shown <b>", "x"), ("x <? y > z <! q", "x z <! q"),
])
def test_spanning_cells_and_broken_tags(html, text):
    assert visible_text(html) == text


def test_long_broken_pages_are_read_once():
    for html in ("<a " * 300_000, "<!x" * 300_000, "<b>" * 100_000 + "</i>" * 100_000, "<a \">" * 100_001,
                 "<table>" + "<td colspan=1000 rowspan=9>" * 30_000):
        visible_text(html)
