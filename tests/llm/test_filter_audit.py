"""The filter audit against a plain replay of every order on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

import numpy as np

from marketgraph.llm.filter_audit import audited_filters, interactions, positional_popcount, survival_words

COLUMNS = "doc_id long, text string, source string, part string, digest string, first long, good string, E string"


def made_up_rows() -> list[tuple]:
    """Texts that fail every mixture of filters, with repeats, nulls and a repeated row."""
    draw, texts = random.Random(3), [None, "", " \n", "A" * 50]
    for size in (20, 199, 200, 450):
        for distinct in (5, size // 2, size):
            for extra in ("", " #", " SHOUT LOUD NOW" * 20):
                texts.append(" ".join(f"w{draw.randrange(distinct) if distinct < size else i}" for i in range(size)) + extra)
    texts = texts * 2 + draw.choices(texts, k=30)
    rows = [(i, t, draw.choice(["hot", "hot", "b", "", None])) for i, t in enumerate(texts)]
    draw.shuffle(rows)
    return rows + [rows[0], (None, texts[9], "b"), (None, "only here " * 200, "b")]


def plain_audit(rows: list[tuple], labels: dict[int, tuple]) -> dict[tuple, tuple]:
    first: dict[str, int] = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    parts = defaultdict(list)
    for i, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = text in first and (i is None or first[text] < i)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": earlier}
        parts[source or ""].append(({f for f, bad in fails.items() if bad}, labels.get(i, (None, None))))
    out, removed_by = {}, defaultdict(int)
    for part, docs in parts.items():
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                removed_by[part, f] += len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(gone), sum(f in d[0] for d in docs) - len(gone), sum(d[0] == {f} for d in docs),
                    sum(d[1][0] == 1 for d in gone), sum(d[1][1] == 1 for d in gone))
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_every_order_equals_a_plain_replay(spark):
    rows = made_up_rows()
    labels = {i: (i % 3 % 2, 1 if i % 7 == 0 else None) for i in range(0, 100, 2)}
    docs = spark.createDataFrame([(*r, *[None] * 5) for r in rows], COLUMNS).repartition(5)
    marks = spark.createDataFrame([(i, *v, "x") for i, v in labels.items()] + [(None, 1, 1, "x")], "doc_id long, quality int, toxic int, part string")
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in audited_filters(docs, marks).collect()}
    assert found == plain_audit(rows, labels)
    assert audited_filters(docs.limit(0), marks).count() == 0


def test_fewer_filters_and_null_verdicts(spark):
    rows = spark.createDataFrame([("p", True, None), ("p", True, True), (None, None, None)], "part string, x boolean, y boolean")
    found = {(r["part"], r["filter_order"], r["step"]): (r["kept"], r["removed"], r["redundant"], r["unique_fails"], r["shapley"]) for r in interactions(rows, ["x", "y"]).collect()}
    assert found["p", "xy", 1] == (0, 2, 0, 1, 3) and found["p", "yx", 1] == (1, 1, 0, 0, 1)
    assert found["p", "xy", 2] == (0, 0, 1, 0, 1) and found["", "xy", 2] == (1, 0, 0, 0, 0)


def test_carry_save_counts_equal_plain_counts():
    draw = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 4, 100, 12_345):
        words = draw.integers(0, 1 << 32, n, dtype=np.uint32)
        assert positional_popcount(words).tolist() == [int((words >> np.uint32(i) & 1).sum()) for i in range(32)]
    assert survival_words(5)[0] == 0xFFFFFFFF and survival_words(5)[31] == 1
