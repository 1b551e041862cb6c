"""Each corpus operator against a plain version of itself on small rows made up for the test."""

from __future__ import annotations

import gzip
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marketgraph.llm import (
    exact_dedup, packing, passage_dedup, quality_classifier, quality_rules, similar_texts, substring_dedup, tokens, training_order, warc,
)
from marketgraph.llm.common import stored
from marketgraph.llm.repeats import Elements, repeated_spans
from marketgraph.llm.suffix_array import common_prefixes, suffix_array
from marketgraph.session import work_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id string, n long, kept string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up_texts() -> list[str | None]:
    """Invented texts: ordinary, odd, very long, copied, nearly copied and with shared passages."""
    draw = random.Random(7)
    vocabulary = ["".join(draw.choices("aeioustrnml", k=draw.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choices(vocabulary, k=n)) + ".\n" + " ".join(draw.choices(vocabulary, k=n // 3 + 1)) + "."
    passage, base = prose(90), prose(300).split(" ")
    out: list[str | None] = [None, "", " \n\t ", "one", "One two, three!", "don't <|endoftext|> É é ß 12,5 日本語", "a b " * 400, "x" * 3000]
    out += [prose(draw.randint(5, 200)) for _ in range(25)]
    out += [f"{prose(20)} {passage} {prose(15)}" for _ in range(6)]
    for _ in range(8):
        near = list(base)
        near[draw.randrange(len(near))] = "changed"
        out.append(" ".join(near))
    return out + [out[10]] * 3 + ["  " + out[10].replace(" ", "\n")] + [prose(6000)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names operators use inside, most of them null."""
    rows = [(i, t, None if i % 5 == 0 else "en" if i % 2 else "fr", None, None, "x", None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="module")
def strange(spark):
    """Rows repeated whole, without an id, or with nothing at all."""
    long = "word " * 80 + "end of the text"
    return spark.createDataFrame([(1, long, "en", *[None] * 5)] * 3 + [(None, long, *[None] * 6), (None,) * 8, (None, "z", *[None] * 6)], COLUMNS)


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return tokens.vocabulary_text()


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_every_operator_takes_empty_tables_and_strange_rows(spark, none, strange, vocabulary):
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    operators = [
        exact_dedup.exact_duplicates, quality_rules.quality_rules, similar_texts.similar_texts, passage_dedup.repeated_passages,
        substring_dedup.repeated_substrings, lambda d: tokens.encode_texts(d, vocabulary), lambda d: quality_classifier.quality_scores(d, labels),
    ]
    for operator in operators:
        assert operator(none).count() == 0
        assert operator(strange).count() == 6
    for table, rows in ((none, 0), (strange, 6)):
        assert packing.pack(table, vocabulary).where("start = 0").count() == rows
        written = training_order.write_training_order(table, work_dir(spark, "strange"), vocabulary, length=16)
        assert sum(len(r["doc_ids"]) for r in written.collect()) >= rows


def test_quality_counts(docs, texts):
    found = by_id(quality_rules.quality_rules(docs))
    for i, text in enumerate(texts):
        own, covered = words(text), set()
        windows = list(zip(own, own[1:], own[2:]))
        uses = Counter(windows)
        for at, window in enumerate(windows):
            covered |= {at, at + 1, at + 2} if uses[window] > 1 else set()
        lines = [x for x in (text or "").split("\n") if words(x)]
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))
        assert r["base_failed"] == (len(own) < 50 or 100 * len(covered) > 50 * len(own))


def test_divergence_tells_other_usage(spark):
    rows = spark.createDataFrame([([0.5, 0.5], [0.5, 0.5]), ([1.0, 0.0], [0.0, 1.0])], "p array<double>, q array<double>")
    assert [round(r[0], 6) for r in rows.select(quality_rules.divergence(rows.p, rows.q)).collect()] == [0.0, 1.0]


def test_clean_texts_of_rare_and_missing_languages_are_kept(spark):
    draw = random.Random(11)  # made-up languages: each has its own frequent words
    def text(lang: str) -> str:
        return " ".join(draw.choice([f"{lang}{draw.randrange(8)}", f"{lang}{draw.randrange(10_000)}x"]) for _ in range(150))
    langs = ["big"] * 900 + ["rare"] * 3 + ["other"] * 2
    rows = [(i, text(lang), None if i < 5 else lang) for i, lang in enumerate(langs)]
    rows.append((len(rows), "# | # | " * 10 + " ".join(f"{i}#|" for i in range(150)), "big"))
    found = by_id(quality_rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert [i for i, r in found.items() if not r["kept"]] == [len(rows) - 1]
    small = lambda i: i < 5 or 900 <= i < 905  # too few words of other texts in the language
    assert all((r["word_distance"] is None, r["class_distance"] is None) == (small(i), False) for i, r in found.items())


def test_junk_alone_in_its_language_is_dropped(spark):
    draw = random.Random(12)  # made-up texts: words of letters, and junk of digits and symbols
    word = lambda letters: "".join(draw.choices(letters, k=5))
    text = lambda letters: " ".join(word(letters) for _ in range(150)) + "."
    rows = [(i, text("abcdefghij"), "big") for i in range(100)]
    rows += [(100, text("0123456789#$%&"), "alone"), (101, text("klmnopq"), "single"), (102, text("日本語文字"), "script"), (103, text("0123456789#$%&"), None)]
    found = by_id(quality_rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert {i for i, r in found.items() if not r["kept"]} == {100, 103}

    own, rest = Counter(), Counter()  # a plain version of one distance: lower-case letters and full stops only
    for i, t, lang in rows[:100]:
        (rest if i else own).update("." if c == "." else "a" for c in t if c != " ")
    p, q = ([c[x] / c.total() for x in "a."] for c in (own, rest))
    expected = (sum(a * math.log2(2 * a / (a + b)) + b * math.log2(2 * b / (a + b)) for a, b in zip(p, q)) / 2) ** 0.5
    assert found[0]["class_distance"] == pytest.approx(expected, abs=1e-7)


def test_exact_duplicates(docs, texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups["".join(words(text))].append((-len(text or ""), i))
    found = by_id(exact_dedup.exact_duplicates(docs))
    for group in groups.values():
        for _, i in group:
            assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (min(group)[1], len(group), i == min(group)[1])


def test_duplicate_documents_gives_every_row_once(spark, strange, tmp_path):
    strange.write.parquet(f"{tmp_path}/documents.parquet")
    found = exact_dedup.duplicate_documents(spark, str(tmp_path)).collect()
    digest = lambda text: hashlib.sha256("".join(words(text)).encode()).hexdigest()
    assert sorted((r["doc_id"] or 0, r["text_sha256"]) for r in found) == sorted((r["doc_id"] or 0, digest(r["text"])) for r in strange.collect())


def test_stages_keep_one_of_repeated_rows_and_judge_those_without_an_id(spark, tmp_path):
    draw = random.Random(4)  # made-up texts
    one, two, three = (" ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(100)) for _ in range(3))
    rows = [(1, one), (1, one), (None, two), (None, two), (None, three), (7, three + " end")]
    table = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for stage in (exact_dedup.drop_duplicates, similar_texts.one_of_each, substring_dedup.cut_substrings):
        table = stored(stage(spark, table, ""), "stage")
    assert sorted((r["doc_id"] or 0, r["text"]) for r in table.collect()) == sorted([(1, one), (0, two), (7, three + " end")])
    bad = " ".join("".join(draw.choices("ABCDEFGH", k=4)) + "!!" for _ in range(90))
    rows = [(i, bad if i % 3 == 0 else " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(100))) for i in range(60)]
    spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in rows], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    table = spark.createDataFrame([*rows, (None, bad), (None, one)], "doc_id long, text string")
    assert [r["text"] for r in quality_classifier.keep_good(spark, table, str(tmp_path)).where("doc_id IS NULL").collect()] == [one]


def test_tokens_equal_the_librarys(docs, texts, vocabulary, library):
    found = by_id(tokens.encode_texts(docs, vocabulary))
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i]["ids"] == ids
        assert found[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_encoder_forgets_words_and_stays_right(texts, vocabulary, library):
    encoder = tokens.WordEncoder(vocabulary, most=50)
    for text in [t for t in texts if t] * 2:
        assert encoder.encode(pa.array([text]))[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_covers_every_token_once(docs, texts, vocabulary, library):
    pieces = packing.pack(docs, vocabulary, width=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in pieces:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for i, text in enumerate(texts):
        own = sorted(by_doc[i], key=lambda r: r["start"])
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert b"".join(r["ids"] for r in own) == ids.tobytes() and own[0]["doc_tokens"] == len(ids)
    padding = 0
    for own in by_sequence.values():
        own.sort(key=lambda r: r["offset"])
        ends = np.cumsum([r["length"] for r in own])
        assert [r["offset"] for r in own] == [0, *ends[:-1]] and ends[-1] <= 256
        padding += 0 if ends[-1] & (ends[-1] - 1) == 0 else 256 - ends[-1]
    assert padding < 0.1 * sum(r["length"] for r in pieces)


def test_best_cuts_are_the_cheapest():
    draw = random.Random(3)
    for _ in range(200):
        places = np.cumsum([0, *[draw.randint(1, 6) for _ in range(draw.randint(1, 12))]])
        tolls, width = np.array([draw.choice([0, 1, 4]) for _ in places]), 8
        cost = {0: 0}
        for j in range(1, len(places)):
            cost[j] = min(cost[i] + width - places[j] + places[i] + tolls[j] for i in range(j) if places[j] - places[i] <= width)
        cuts = packing.best_cuts(places, tolls, width)
        assert sum(width - np.diff(cuts)) + sum(tolls[np.searchsorted(places, cuts[1:])]) == cost[len(places) - 1]
        assert (np.diff(cuts) <= width).all()


def test_classifier_learns_without_the_held_out(spark):
    draw = random.Random(5)  # made-up good and bad texts
    good = lambda: " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 9))) for _ in range(120)) + "."
    bad = lambda: " ".join("".join(draw.choices("ABCDEFGH", k=4)) + "!!" for _ in range(90))
    rows = [(i, good() if i % 3 else bad(), int(i % 3 > 0)) for i in range(300)]
    labels = spark.createDataFrame([(i, 1 - q if zlib.crc32(str(i).encode()) % 5 == 0 else q) for i, _, q in rows], "doc_id long, quality int")
    found = by_id(quality_classifier.quality_scores(spark.createDataFrame(rows, "doc_id long, text string, quality int"), labels))
    for i, _, quality in rows:
        assert found[i]["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert found[i]["predicted"] == quality and 0 <= found[i]["score"] <= 1


def test_repeated_passages(docs, texts):
    first, own = {}, [words(t) for t in texts]
    for i, w in enumerate(own):
        for at in range(len(w) - 49):
            first.setdefault(tuple(w[at:at + 50]), i)
    found, removed = by_id(passage_dedup.repeated_passages(docs)), 0
    for i, w in enumerate(own):
        stay = [True] * len(w)
        for at in range(len(w) - 49):
            if first[tuple(w[at:at + 50])] < i:
                stay[at:at + 50] = [False] * 50
        removed += stay.count(False)
        assert bytes(found[i]["kept"]).decode() == " ".join(x for x, y in zip(w, stay) if y)
        assert (found[i]["n"], found[i]["n_removed"]) == (len(w), stay.count(False))
    assert removed > 1000


def plain_substrings(texts: list[str | None], width: int) -> list[np.ndarray]:
    uses, data = Counter(), [(t or "").encode() for t in texts]
    for b in data:
        uses.update(b[i:i + width] for i in range(len(b) - width + 1))
    out = []
    for b in data:
        stay = np.ones(len(b), bool)
        for i in range(len(b) - width + 1):
            if uses[b[i:i + width]] > 1:
                stay[i:i + width] = False
        out.append(stay)
    return out


def test_repeated_substrings(docs, texts):
    found = by_id(substring_dedup.repeated_substrings(docs))
    for i, (text, stay) in enumerate(zip(texts, plain_substrings(texts, 200))):
        data = np.frombuffer((text or "").encode(), np.uint8)
        assert bytes(found[i]["kept"]) == data[stay].tobytes()
        runs = int((np.diff(np.concatenate([[1], stay, [1]]).astype(int)) == -1).sum())
        assert (found[i]["n"], found[i]["n_removed"], found[i]["n_spans"]) == (len(data), int((~stay).sum()), runs)


def test_large_buckets_give_the_same_spans(docs):
    """With a limit of one string a bucket, all windows are counted by the way meant for very large buckets."""
    for module, kind in ((substring_dedup, Elements(200, 64, substring_dedup._codes, substring_dedup._strings, substring_dedup.found_twice(200), False)),
                         (substring_dedup, Elements(200, 64, substring_dedup._codes, substring_dedup._strings, substring_dedup.found_before(200), False, True)),
                         (passage_dedup, Elements(50, 16, passage_dedup._codes, passage_dedup._strings, passage_dedup.first_owner(50), True))):
        table = docs.select("doc_id", "text").selectExpr("doc_id AS id", "text")
        covered = []
        for bucket in (20_000, 1):
            places = set()
            for r in repeated_spans(table, kind, bucket).collect():
                places |= {(r["id"], i) for s in r["spans"] for i in range(s["start"], s["stop"])}
            covered.append(places)
        assert covered[0] == covered[1] and covered[0], module


def test_suffix_array():
    draw = np.random.default_rng(1)
    for _ in range(300):
        text = np.tile(draw.integers(0, draw.integers(1, 5), draw.integers(1, 20)).astype(np.uint8), draw.integers(1, 4))
        data = text.tobytes()
        order = suffix_array(text)
        assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
        before, shared = common_prefixes(text, order)
        for one, two in zip(order[:-1], order[1:]):
            assert before[two] == one and shared[two] == len(os.path.commonprefix([data[one:], data[two:]]))


def test_similar_texts(docs, texts):
    sets = []
    for text in texts:
        own = words(text)
        sets.append({tuple(own[i:i + 5]) for i in range(len(own) - 4)} or ({tuple(own)} if own else set()))
    links = {i: {j for j, b in enumerate(sets) if j != i and a and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)}
    found = by_id(similar_texts.similar_texts(docs))
    for i, others in links.items():
        reached, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        assert (found[i]["class_id"], found[i]["n_links"]) == (min(reached), len(others))


def test_large_buckets_of_sketches_lose_no_text(spark):
    """Sketches alike by 0.6 to 0.9 give a link a text, not one a pair; chains hold across blocks."""
    draw = np.random.default_rng(2)  # made-up sketches
    base, chain = draw.integers(0, 256, (2, 80)).astype(np.uint8)
    rows = []
    for i in range(300):
        own = base.copy()
        own[draw.choice(80, 12, replace=False)] = draw.integers(0, 256, 12)
        rows.append((1, i, own.tobytes()))
    for i in range(300, 360):  # each agrees with the next by 0.8, but not with those further on
        chain = chain.copy()
        chain[draw.choice(80, 16, replace=False)] = draw.integers(0, 256, 16)
        rows.append((1, i, chain.tobytes()))
    entries = spark.createDataFrame(rows, "key long, id long, sketch binary")
    for most, limit in ((1000, 358), (16, 300 * 5 + 60 * 23)):  # a link for each text in each block it is in
        links = [(r["src"], r["dst"]) for r in similar_texts.similar_sketches(entries, 0.58, most).collect()]
        root = similar_texts.roots(360, *np.array(links).T)
        assert root.tolist() == [0] * 300 + [300] * 60
        assert len(links) <= limit


def test_prefix_length_reaches_the_recall():
    length = similar_texts.prefix_length(20, 8, 0.8, 0.9999)
    assert 1 - (1 - 0.8 ** length) ** 20 >= 0.9999 > 1 - (1 - 0.8 ** (length + 1)) ** 20


def test_permutation_gives_each_slot_once():
    for size in (1, 2, 5, 64, 1000):
        slots = training_order.permuted(np.arange(size), size, key=9)
        assert sorted(slots) == list(range(size))
    assert (training_order.permuted(np.arange(1000), 1000, 1) != training_order.permuted(np.arange(1000), 1000, 2)).any()


def test_training_order_reads_back(spark, docs, texts, vocabulary, library):
    path = work_dir(spark, "order")
    rows = training_order.write_training_order(docs, path, vocabulary, length=64, shard_size=50).collect()
    assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
    read = training_order.read_training_order(path, 0, len(rows), length=64, shard_size=50)
    assert (training_order.read_training_order(path, 45, 20, length=64, shard_size=50) == read[45:65]).all()
    for r in rows:
        assert zlib.crc32(read[r["slot"]][:r["n_tokens"]].tobytes()) == r["ids_crc32"]
    uses = Counter(i for r in rows for i in read[r["slot"]][:r["n_tokens"]].tolist())
    assert uses == Counter(i for t in texts for i in [*library.encode(t or "", add_special_tokens=False).ids, training_order.END])


def test_all_shards_exist_before_a_row_is_read(spark, docs, vocabulary):
    path = work_dir(spark, "order")
    written = training_order.write_training_order(docs, path, vocabulary, length=64, shard_size=20, tasks=3)
    last = written.agg({"slot": "max"}).first()[0]
    assert sorted(os.listdir(path.removeprefix("file:"))) == [f"shard-{i:08d}.bin" for i in range(last // 20 + 1)] and last > 100


@pytest.mark.parametrize("form", ["one member", "a member a record", "plain"])
def test_archives_of_other_writers(spark, form):
    http = b"HTTP/1.1 200 OK\r\nServer: made-up\r\n\r\n"
    made = [("warcinfo", "w", b"software: made-up\r\n"), ("request", "q", b"GET / HTTP/1.1\r\n\r\n"), ("response", "a", http + b"page\r\n\r\nWARC/1.0\r\n" * 90_000),
            ("metadata", "m", b"x: y"), ("response", "dns", b"192.0.2.1"), ("response", "empty", http)]
    records = [b"WARC/1.0\r\nWARC-Type: %s\r\nwarc-record-id: %s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (k.encode(), i.encode(), len(b), b) for k, i, b in made]
    path = work_dir(spark, "foreign")
    os.makedirs(path.removeprefix("file:"), exist_ok=True)
    data = {"one member": gzip.compress(b"".join(records)), "a member a record": b"".join(map(gzip.compress, records)), "plain": b"".join(records)}[form]
    with open(f"{path.removeprefix('file:')}/x.warc{'' if form == 'plain' else '.gz'}", "wb") as f:
        f.write(data)
    found = {r["record_id"]: (r["record_type"], r["payload"] and bytes(r["payload"])) for r in warc.read_archives(spark, path).collect()}
    assert found == {i: (k, {"a": made[2][2][len(http):], "dns": b"192.0.2.1", "empty": b""}.get(i) or (b"" if i == "empty" else None)) for k, i, _ in made}
    assert [r["record_id"] for r in warc.read_archives(spark, path).where("record_type = 'metadata'").collect()] == ["m"]


def test_archives(spark):
    page = "<p>" + "made-up page " * 20
    rows = [(5, "http://a", page), (3, "http://b", page), (9, None, page), (1, "http://c", "short"), (2, "http://c", "short"), (4, "x\r\ny", None), (6, "u", "é\r\n\r\n" * 90_000)]
    path = work_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    back = {r["record_id"]: r for r in warc.read_archives(spark, path).collect()}
    for page_id, _, html in rows:
        r, data = back[f"<urn:page:{page_id}>"], (html or "").encode()
        assert r["payload_digest"] == "sha256:" + hashlib.sha256(data).hexdigest() and int(r["payload_length"]) == len(data)
        assert (r["record_type"], r["refers_to"]) == (("revisit", "<urn:page:3>") if page_id in (5, 9) else ("response", None))
        assert r["payload"] is None if page_id in (5, 9) else bytes(r["payload"]) == data
    revisits = warc.read_archives(spark, path, payload=False).where("record_type = 'revisit'")
    assert revisits.count() == 2
    files = [os.path.join(d, f) for d, _, names in os.walk(path.removeprefix("file:")) for f in names if f.endswith(".warc.gz")]
    assert sum(gzip.open(f).read().count(b"WARC/1.1\r\n") for f in files) == len(rows)  # any gzip reader can unpack them
