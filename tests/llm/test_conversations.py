"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from functools import cache

from fraudlake.llm.conversations import Repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string, id int"
SPACE = " \t\n\x0b\x0c\r"


def expected(rows):
    """Per conversation the report's values, from rows of (conv_id, turn, role, text)."""
    found = defaultdict(list)
    for conversation, turn, role, text in rows:
        found[conversation].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    return {key: repaired(sorted(turns, key=lambda t: (*t[:3], hashlib.md5(t[3].encode()).digest()))) for key, turns in found.items()}


def repaired(turns):
    seen, faults = set(), []
    for _, _, role, text in turns:
        body = text.strip(SPACE)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else
                      "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))

    @cache
    def best(i, said, inserted):
        """Cheapest (cost, audit, turns) from turn ``i`` on after the roles ``said`` (last two)."""
        options = []
        if i == len(turns) and said in ("", "ua"):
            options.append((0, "", ()))
        if i < len(turns):
            _, _, role, text = turns[i]
            cost, edits, rest = best(i + 1, said, 0)
            options.append((cost + 2, "D" + edits, rest))
            if faults[i] in (None, "truncated"):
                for letter, name, price in (("K", role, 0), ("R", "user", 1), ("R", "assistant", 1)):
                    after = follow(said, name[:1])
                    if after:
                        cost, edits, rest = best(i + 1, after, 0)
                        options.append((cost + price + 5 * (faults[i] == "truncated"), letter + edits, ((name, text), *rest)))
        if inserted < 3:
            for name in ("user", "assistant"):
                after = follow(said, name[0])
                if after:
                    cost, edits, rest = best(i, after, inserted + 1)
                    options.append((cost + 5, "I" + edits, ((name, ""), *rest)))
        return min(options, key=lambda o: o[:2]) if options else (10**9, "", ())

    def follow(said, initial):
        if initial == "s":
            return "s" if not said else None
        if initial == "u":
            return "u" if said in ("", "s", "ua") else None
        return "ua" if initial == "a" and said == "u" else None

    cost, audit, rest = best(0, "", 0)
    numbers = [n for known, n, *_ in turns if known]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    pairs = [a[2][:1] + b[2][:1] for a, b in zip(turns, turns[1:])]
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in rest).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, digest)


def made_up(seed, conversations):
    # invented turns with all kinds of faults, nulls and ties
    rng = random.Random(seed)
    rows = []
    for c in range(conversations):
        for turn in range(rng.randint(0, 9)):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None, "User"])
            text = rng.choice(["One.", "Two!", "Three?", "Four. \t", "cut", "é", "", " \n", None, f"Number {turn}."])
            rows += [(c, rng.choice([turn] * 8 + [None, turn + 3]), role, text)] * rng.choice([1, 1, 1, 1, 2])
    return rows


def reported(repair, conversations=None):
    return {r.conv_id: tuple(r)[1:] for r in repair.report(conversations).collect()}


def test_repairs_match_a_search_over_all_edits(spark):
    rows = made_up(1, 400) + [(None, 1, "user", "No id."), (None, 2, "assistant", "None.")]
    rows += [(1000, i, ["user", "assistant"][i % 2], f"Turn {i}.") for i in range(200)]  # a long one
    turns = spark.createDataFrame([(*row, "other", 1) for row in rows], SCHEMA)
    repair = Repair(turns)
    want = expected(rows)
    assert reported(repair) == want
    sound = repair.repaired_turns().groupBy("conv_id").count().collect()
    assert {r.conv_id for r in sound} == {c for c, row in want.items() if row[-1] != hashlib.sha256().hexdigest()}


def test_conversations_without_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert reported(Repair(empty)) == {}
    assert reported(Repair(empty), spark.createDataFrame([(1,), (1,), (None,)], "conv_id long")) == {1: nothing, None: nothing}
