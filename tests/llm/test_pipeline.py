"""The whole corpus pipeline on rows made up for the test, with odd ones and columns named like those used inside."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from marketgraph.llm import substring_dedup
from marketgraph.llm.common import hash_strings


def prose(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices("abcdefgh�é", k=draw.randint(2, 9))) for _ in range(n)) + "."


def test_pipeline_drops_bad_and_repeated_texts_and_packs_the_rest(spark, tmp_path):
    import corpus_pipeline
    draw = random.Random(8)
    bad = lambda: " ".join("".join(draw.choices("ABCDEFGH", k=4)) + "!!" for _ in range(90))
    good = [prose(draw, 120) for _ in range(60)]
    near = " ".join("changed" if i == 60 else w for i, w in enumerate(good[0].split()))
    texts = [*good, *[bad() for _ in range(60)], good[1], " " + good[2], near]
    rows = [(i, t, "en", "s", len(t), "x", 7, None, "kept") for i, t in enumerate(texts)] + [(None, good[3], *[None] * 7), (5, good[5], *[None] * 7), (None, None, *[None] * 7)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, rest string, row_key int, id string, class_id string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = defaultdict(int)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        packed[r["doc_id"]] += r["length"]
    assert set(packed) - {None} == set(range(60)) - {2} | {121}  # of texts equal but for white space, the longest stays
    assert min(n for i, n in packed.items() if i is not None) > 120


def test_cut_texts_keep_whole_characters(spark):
    draw = random.Random(9)
    passage = "é" + prose(draw, 60)
    rows = [(i, f"{i}� {prose(draw, 4)} {chr(0xE8 + i)}{passage} �{i}", 1, "x", 2) for i in range(2)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, rest string, row_key int")
    cut_ones = []
    for r in substring_dedup.cut_substrings(spark, table, "").collect():
        text = rows[r["doc_id"]][1]
        start = text.split(passage)[0]
        assert r["text"].startswith(start[:-1]) and r["text"].endswith(str(r["doc_id"])) and "�" in r["text"][:3]
        assert r["n_chars"] == len(r["text"]) and (r["rest"], r["row_key"]) == ("x", 2)
        cut_ones.append(len(r["text"]) < len(text) - 150)
        assert cut_ones[-1] or r["text"] == text
    assert sorted(cut_ones) == [False, True]  # one copy of the passage stays


def test_every_repeated_string_is_kept_once(spark):
    draw = random.Random(10)
    shared = prose(draw, 60).replace("�", "x").replace("é", "y")
    texts = [f"a {shared} b", f"c {shared} d {shared} e", None, "", "z" * 900, shared]
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int").coalesce(1)
    found = {r["doc_id"]: r["text"] for r in substring_dedup.cut_substrings(spark, table, "").collect()}
    seen, expected = set(), {}
    for i, t in enumerate(texts):
        stay = [True] * len(t or "")
        for at in range(len(t or "") - 199):
            if t[at:at + 200] in seen:
                stay[at:at + 200] = [False] * 200
            seen.add(t[at:at + 200])
        expected[i] = t and "".join(c for c, s in zip(t, stay) if s)
    assert found == expected and found[0] == texts[0]


def test_hashes_do_not_depend_on_the_pieces():
    draw = random.Random(1)
    values = pa.array([prose(draw, n) if n % 3 else "" for n in range(60)])
    whole = hash_strings(values)
    assert all((hash_strings(values, piece) == whole).all() for piece in (3, 64, 1000)) and len(np.unique(whole)) == 41
