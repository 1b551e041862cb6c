"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgraph.session import work_dir
from marketgraph.sources.tables import read_table

#: ASCII white space as a Java regular expression; words are what lies between it.
SPACE = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return read_table(spark, folder, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read again: its lineage ends there."""
    spark, path = df.sparkSession, work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused(docs: DataFrame, name: str) -> str:
    """``name`` with as many underscores in front as it takes to differ from all columns."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = "_" + name
    return name


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, DataFrame, str]:
    """``docs``, stored, with a number that no two rows share, also where ids repeat or are missing.

    Also gives that table's (row_key, doc_id, text) alone, on which to decide about the rows, and what the number is called in the whole table.
    """
    key = unused(docs, "row_key")
    rows = stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-rows")
    return rows, rows.select(F.col(key).alias("row_key"), "doc_id", "text"), key


def without_rows(docs: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """``docs``, whose rows ``key`` numbers, without those whose ``row_key`` is in ``dropped``, and without the number."""
    return docs.join(dropped.select(F.col("row_key").alias(key)), key, "left_anti").drop(key)


def row_order(id_col: str = "doc_id") -> Column:
    """Orders rows by id, those without one last, then by ``row_key``; no two rows are equal."""
    return F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), "row_key")


def with_group(rows: DataFrame, keys: list[str], spread: Column, partial: dict[str, Column],
               merge: dict[str, Callable[[str], Column]], salts: int = 256) -> DataFrame:
    """``rows`` with aggregates of their group added, safe for groups of any size.

    ``partial`` has an aggregate for each new column, ``merge`` how partial values combine.
    A group is spread over ``salts`` pieces by ``spread``, in the aggregation and in the join
    back, so no task holds a whole large group. Keys must not be null. ``rows`` is read twice.
    """
    rows = rows.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(salts)))
    parts = rows.groupBy(*keys, "_salt").agg(*[c.alias(n) for n, c in partial.items()])
    totals = parts.groupBy(*keys).agg(*[merge[n](n).alias(n) for n in partial])
    return rows.join(parts.select(*keys, "_salt").join(totals, keys), [*keys, "_salt"]).drop("_salt")


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` has about ``most`` bytes in each; a longer value comes alone."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            base = size[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(size, base + most, side="right")))
            yield batch.slice(at, end - at)
            at = end


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, size_of: str, most: int) -> Iterator[pa.Table]:
    """Tables of whole groups of rows that share ``key``, of about ``most`` bytes in ``size_of`` each.

    The rows must come sorted by ``key``; a table ends only where the key changes.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in pieces(batches, size_of, most // 4 + 1):
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if held and size >= most:
            last = held[-1].column(key)[-1].as_py()
            cut = int(np.argmax(keys != last)) if (keys != last).any() else len(keys)
            if cut < len(keys):
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held, size, batch = [], 0, batch.slice(cut)
        held.append(batch)
        size += pc.sum(pc.binary_length(batch.column(size_of))).as_py() or 0
    if held:
        yield pa.Table.from_batches(held)


def steps(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... for each length in turn, in one array."""
    lengths = np.asarray(lengths, dtype=np.int64)
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of each range in turn, in one array."""
    return np.repeat(np.asarray(starts, dtype=np.int64), lengths) + steps(lengths)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts in one array, and where each text's words begin and end in it."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    words, ends = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    ends = ends - ends[0]
    full = pc.greater(pc.binary_length(words), 0)
    kept = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))]).astype(np.int64)
    return words.filter(full), kept[ends]


def text_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array in one array, and where each value begins and ends."""
    values = pc.fill_null(values, b"" if pa.types.is_binary(values.type) else "")
    wide = pa.types.is_large_string(values.type) or pa.types.is_large_binary(values.type)
    _, offsets, data = values.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[values.offset:values.offset + len(values) + 1].astype(np.int64)
    if not len(ends):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[ends[0]:ends[-1]], ends - ends[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def hash_strings(values: pa.Array, piece: int = 1 << 20) -> np.ndarray:
    """A 64-bit hash of each string, from its bytes and its length. ``piece`` bytes are worked on at a time, also of one long string."""
    data, ends = text_bytes(values)
    lengths, power = np.diff(ends), 0x9E3779B97F4A7C15
    out = lengths.astype(np.uint64)
    powers = np.full(min(int(lengths.max(initial=0)), piece), power, np.uint64).cumprod(dtype=np.uint64)
    for start in range(0, len(data), piece):
        stop = min(start + piece, len(data))
        first, last = int(np.searchsorted(ends, start, "right")) - 1, int(np.searchsorted(ends, stop, "left"))
        cuts = np.clip(ends[first:last + 1], start, stop)
        own = np.diff(cuts)
        terms = (data[start:stop].astype(np.uint64) + np.uint64(1)) * powers[steps(own)]
        terms[:own[0]] *= np.uint64(pow(power, int(start - ends[first]), 1 << 64))  # the string may have begun in an earlier piece
        full = own > 0
        out[first:last][full] += np.add.reduceat(terms, (cuts[:-1] - start)[full])
    return mix(out)


def hash_sequences(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive codes; none if there are fewer."""
    if len(codes) < length:
        return np.zeros(0, np.uint64)
    n, power, span, done, out = len(codes) - length + 1, 0xC2B2AE3D27D4EB4F, 1, 0, np.zeros(len(codes) - length + 1, np.uint64)
    whole = codes.astype(np.uint64)  # hashes of every `span` codes; `power` shifts one by `span` places
    while True:
        if length & span:
            out = out * np.uint64(power) + whole[done:done + n]
            done += span
        if span * 2 > length:
            return mix(out)
        whole = whole[:-span] * np.uint64(power) + whole[span:]
        power, span = power * power % (1 << 64), span * 2


def window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values
