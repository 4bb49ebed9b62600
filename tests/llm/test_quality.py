"""Document quality against a plain computation."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from fraudlake.llm.quality import document_quality, judge

SPACE = r"[\x20\x09-\x0D]+"


def words_of(text):
    return [w for w in re.split(SPACE, text or "") if w]


def base(text):
    words, n = words_of(text), text or ""
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    lines = [line for line in n.split("\n") if words_of(line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in n), len(lines) - len(set(lines)),
            len(covered), failed)


def normal(line):
    return tuple(words_of(re.sub("[0-9]+", "0", line).lower()))


def expected(rows, max_docs, max_share):
    holders, hosts = defaultdict(set), defaultdict(set)
    for text, host in rows:
        for line in (text or "").split("\n"):
            if normal(line):
                holders[host, normal(line)].add(text)
                hosts[host].add(text)
    out = []
    for text, host in rows:
        lines = (text or "").split("\n")
        cut = {line for line in lines if normal(line)
               and len(holders[host, normal(line)]) > max(max_docs, max_share * len(hosts[host]))}
        n_cut = sum(len(words_of(line)) for line in lines if line in cut)
        measures = base(text)
        kept = not measures[-1] and measures[0] - n_cut >= 0.5 * measures[0]
        left = None if text is None else "\n".join(line for line in lines if line not in cut)
        out.append((*measures[:5], n_cut, measures[5], kept, left))
    return sorted(out, key=str)


def test_verdicts_match_a_plain_computation(spark):
    rng = random.Random(3)

    def line(size):
        return " ".join(rng.choice(["ab", "c#", "é", "the", "of", "x<y", "Σας", str(rng.random())]) for _ in range(size))

    menu, note = "Home  Products\t12 Contact " * 8, "All rights reserved 2024"
    rows = []
    for i in range(60):
        parts = [line(rng.randint(1, 30)) for _ in range(rng.randint(1, 6))]
        if i % 2:
            parts.insert(rng.randint(0, len(parts)), menu.replace("12", str(i)).upper() if i % 3 else menu)
        if i % 5:
            parts += [note, note]
        rows.append(("\n".join(parts), ["a", "b", None][i % 3]))
    # made-up odd rows: null and blank texts, repeated rows, one word, a long repetitive text
    rows += [(None, "a"), ("", "a"), (" \n\t\x0b\n", None), ("one", "b"), ("a b " * 5000, "b"), rows[0], rows[0], rows[1]]
    docs = spark.createDataFrame([(t, h, "taken", 5) for t, h in rows], "text string, source string, kept string, words int")
    for max_docs, max_share in ((2, 0.1), (5, 0.6)):
        found = judge(docs, max_docs=max_docs, max_share=max_share)
        assert found.columns[:3] == ["text", "source", "words"]
        got = [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.n_boilerplate_words,
                r.base_failed, r.kept, r.kept_text) for r in found.collect()]
        assert sorted(got, key=str) == expected(rows, max_docs, max_share)
        assert any(r[5] for r in got) and any(r[7] for r in got)


def test_depleted_documents_go(spark):
    menu = " ".join(f"item{chr(97 + i)}" for i in range(25))
    other = [" ".join(f"w{chr(97 + i % 26)}{chr(97 + k)}{chr(97 + i // 26)}" for i in range(40)) for k in range(20)]
    rows = [(k, f"{text}\n{menu}" if k < 15 else f"{text[:20]}\n{menu}\n{menu} {k}\n{menu}", "a") for k, text in enumerate(other)]
    kept = {r.doc_id: r.kept for r in judge(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert [k for k in kept if kept[k]] == list(range(15))


def test_odd_and_empty_tables(spark, odd, empty, tmp_path):
    assert judge(odd).count() == odd.count()
    assert judge(empty).count() == 0
    odd.write.parquet(f"{tmp_path}/documents.parquet")
    found = document_quality(spark, str(tmp_path)).where(F.col("doc_id").isNotNull()).collect()
    texts = {r.doc_id: r.text for r in odd.collect()}
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == base(texts[r.doc_id])
