"""Token ids of whole texts, with each distinct word encoded once.

:class:`WordEncoder` does this inside a task. :func:`encode_texts` first builds one table of the
corpus's repeated words in Spark, encodes each of them once, and lets every task look its words up
there; decoding looks ids up in the table of the vocabulary's pieces.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketgraph.llm.common import SPACE, documents, pieces, ragged, split_words

VOCABULARY = "word_bpe_49k.json"
#: Marks that a plain word may end in. An apostrophe or the first character of a special token is none of them.
MARKS = """!"#$%&()*+,-./:;=>?@[\\]^_`{|}~"""


def vocabulary_text(path: str | None = None) -> str:
    """The tokenizer file at ``path`` (default: in the folder TOKENIZER_DIR names), to be sent to the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def as_list(strings: pa.Array) -> list[str]:
    return strings.to_numpy(zero_copy_only=False).tolist()


class WordEncoder:
    """Encodes texts as the tokenizers library does, word by word, remembering the words it has met.

    This is right for vocabularies whose tokens never span white space. Plain words, Latin letters and then
    perhaps marks, skip the library's normalising and splitting, which would only make them lower case
    and part the marks. At most ``most`` words are remembered; then the memory starts anew.
    """

    def __init__(self, vocabulary: str, most: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        spec = json.loads(vocabulary)
        spec |= {"truncation": None, "padding": None}
        self.whole, self.most = Tokenizer.from_str(json.dumps(spec)), most
        bare = spec | {"normalizer": None, "added_tokens": []}
        split, to_bytes = {"type": "WhitespaceSplit"}, {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        self.ascii = Tokenizer.from_str(json.dumps(bare | {"pre_tokenizer": split}))
        self.latin = Tokenizer.from_str(json.dumps(bare | {"pre_tokenizer": {"type": "Sequence", "pretokenizers": [split, to_bytes]}}))
        self.pieces = [self.whole.id_to_token(i) for i in range(self.whole.get_vocab_size())]
        self.last = np.array([x.endswith(spec["model"]["end_of_word_suffix"]) for x in self.pieces])
        self.learn(pa.array([], pa.large_string()), np.zeros(0, np.uint32), np.zeros(0, np.int64))

    @staticmethod
    def _ids(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each has."""
        found = [x.ids for x in tokenizer.encode_batch_fast(as_list(texts), add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths

    def _plain_ids(self, tokenizer: Tokenizer, cores: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for words without marks, many in one call: the last token of each shows where it ends."""
        cores = as_list(cores)
        ids, _ = self._ids(tokenizer, pa.array([" ".join(cores[i:i + 500]) for i in range(0, len(cores), 500)], pa.large_string()))
        return ids, np.diff(np.flatnonzero(self.last[ids]), prepend=-1)

    def learn(self, words: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Take this table of words, their ids and how many each has, in place of what is remembered."""
        self.words, self.ids, self.lengths = words, ids, lengths
        self.starts = np.cumsum(lengths) - lengths

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the distinct ``words`` in one array, and how many each word has."""
        plain = pc.match_substring_regex(words, f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{re.escape(MARKS)}]*$").to_numpy(zero_copy_only=False)
        simple, other = words.filter(pa.array(plain)), words.filter(pa.array(~plain))
        cores = pc.utf8_rtrim(simple, characters=MARKS)
        tails = pa.array([w[len(c):] for w, c in zip(as_list(simple), as_list(cores))], pa.large_string()).dictionary_encode()
        cores = pc.utf8_lower(cores).dictionary_encode()
        small = pc.string_is_ascii(cores.dictionary).to_numpy(zero_copy_only=False)
        order = np.empty(len(small), np.int64)  # place of each core among the encoded ones
        order[np.concatenate([np.flatnonzero(small), np.flatnonzero(~small)])] = np.arange(len(small))
        first = self._plain_ids(self.ascii, cores.dictionary.filter(pa.array(small)))
        second = self._plain_ids(self.latin, cores.dictionary.filter(pa.array(~small)))
        parts = [(np.flatnonzero(plain), order[cores.indices.to_numpy()], *map(np.concatenate, zip(first, second))),
                 (np.flatnonzero(plain), tails.indices.to_numpy(), *self._ids(self.whole, tails.dictionary)),
                 (np.flatnonzero(~plain), np.arange(len(other)), *self._ids(self.whole, other))]
        lengths = np.zeros(len(words), np.int64)
        for at, piece, _, counts in parts:
            lengths[at] += counts[piece]
        free, out = np.cumsum(lengths) - lengths, np.empty(int(lengths.sum()), np.uint32)
        for at, piece, ids, counts in parts:
            out[ragged(free[at], counts[piece])] = ids[ragged((np.cumsum(counts) - counts)[piece], counts[piece])]
            free[at] += counts[piece]
        return out, lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's begin and end. A null text has none."""
        words, ends = split_words(texts)
        coded = words.dictionary_encode()
        distinct, at = coded.dictionary, coded.indices.to_numpy()
        place = pc.fill_null(pc.index_in(distinct, value_set=self.words), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        missing = place < 0
        if missing.any():
            new = distinct.filter(pa.array(missing))
            ids, lengths = self.encode_words(new)
            if len(self.words) + len(new) > self.most and len(self.words):
                old = np.flatnonzero(~missing)  # what this batch still needs
                self.learn(self.words.take(pa.array(place[old])), self.ids[ragged(self.starts[place[old]], self.lengths[place[old]])], self.lengths[place[old]])
                place[old] = np.arange(len(old))
            place[missing] = len(self.words) + np.arange(len(new))
            self.learn(pa.concat_arrays([self.words, new]), np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths]))
        place = place[at] if len(at) else place[:0]
        counts = self.lengths[place]
        total = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[ragged(self.starts[place], counts)], total[ends]


@lru_cache(maxsize=2)
def shared_encoder(vocabulary: str) -> WordEncoder:
    """One encoder for each Python worker, which keeps its words from task to task."""
    return WordEncoder(vocabulary)


def word_table(docs: DataFrame, vocabulary: str, most: int = 200_000, text_col: str = "text") -> DataFrame:
    """(word, ids) of every word that makes up at least 1 / ``most`` of all words, so at most ``most`` rows."""
    words = docs.select(F.explode(F.split(F.coalesce(text_col, F.lit("")), SPACE)).alias("word")).where("word != ''")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    counts = counts.persist()
    total = counts.agg(F.sum("n")).first()[0] or 0

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(vocabulary)
        for batch in batches:
            ids, lengths = encoder.encode_words(batch.column("word").cast(pa.large_string()))
            ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.ListArray.from_arrays(ends, pa.array(ids.astype(np.int32)))], ["word", "ids"])

    return counts.where(F.col("n") * most >= total).select("word").mapInArrow(encode, "word string, ids array<int>")


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids, decoded) of every row: its text's token ids, and the text they decode to.

    The table of repeated words goes to every task; it has a fixed size at most. Words outside it are
    rare and are encoded where they occur. A null text counts as empty, and both give no
    ids. Repeated rows are encoded one by one; the id is only carried along.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    table = word_table(docs, vocabulary).toArrow()
    table = docs.sparkSession.sparkContext.broadcast(table.combine_chunks())

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary)
        lists = pa.array([], pa.list_(pa.int32())) if not len(table.value) else table.value.column("ids").combine_chunks()
        words = table.value.column("word").cast(pa.large_string())
        encoder.learn(pa.concat_arrays(words.chunks) if words.num_chunks else pa.array([], pa.large_string()),
                      lists.flatten().to_numpy().astype(np.uint32), pc.list_value_length(lists).to_numpy().astype(np.int64))
        names = pa.array(encoder.pieces, pa.string())
        for batch in pieces(batches, most=4 << 20):
            ids, ends = encoder.encode(batch.column("text"))
            ends = pa.array(ends.astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.ListArray.from_arrays(ends, pa.array(ids.astype(np.int32))),
                pc.binary_join(pa.ListArray.from_arrays(ends, names.take(pa.array(ids))), " ")], ["id", "ids", "decoded"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(encode, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of tokens, and digests of its ids and of the text they decode to."""
    coded = encode_texts(documents(spark, folder), vocabulary_text())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
