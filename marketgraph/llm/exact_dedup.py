"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then a full hash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgraph.llm.common import SPACE, documents, row_order, stored, with_group, with_row_keys, without_rows


def normalised(text: str = "text"):
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACE, "")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix: int = 256,
                     digest_col: str | None = None) -> DataFrame:
    """(id, keep_id, group_size, kept) of every row: which of the texts that are equal but for white space stays.

    Rows are grouped by the length of the normalised text, those left with a partner by a
    hash of its first ``prefix`` characters too; only texts that still have one are read again and
    hashed in full. The row with the longest original text, then the smallest id, stays. Null
    texts equal empty ones. Of rows repeated with their id, all have the same ``keep_id`` and
    ``kept``. A null id counts as larger than all others. An empty table gives an empty result.
    With ``digest_col``, that column has the SHA-256 of each row's normalised text.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    norm, whole = normalised(), {"n": F.count(F.lit(1))}
    add = {"n": lambda n: F.sum(n)}
    short = stored(docs.select("id", F.length(norm).alias("length"), F.xxhash64(F.substring(norm, 1, prefix)).alias("start")), "text-lengths")
    met = with_group(short, ["length"], F.struct("id", "start"), whole, add).where("n > 1").drop("n")
    met = with_group(met, ["length", "start"], F.col("id"), whole, add).where("n > 1")
    again = met.select(F.col("id").alias("met")).distinct().withColumn("again", F.lit(True))
    read = docs.join(again, F.col("id").eqNullSafe(F.col("met")), "left")
    digest = [F.sha2(norm, 256).alias("digest")] if digest_col else []
    hashed = stored(read.select(
        "id", *digest, F.length(F.coalesce("text", F.lit(""))).alias("chars"),
        F.when(F.col("again"), F.sha2(norm, 256)).otherwise(F.concat_ws(" ", F.length(norm), F.xxhash64(F.substring(norm, 1, prefix)))).alias("same"),
    ), "text-hashes")
    first = F.min(F.struct((-F.col("chars")).alias("chars"), F.col("id").isNull().alias("none"), "id"))
    grouped = with_group(hashed, ["same"], F.col("id"), {"first": first, "group_size": F.count(F.lit(1))},
                         {"first": lambda n: F.min(n), "group_size": lambda n: F.sum(n)})
    return grouped.select(F.col("id").alias(id_col), F.col("first.id").alias("keep_id"), "group_size",
                          (F.col("id").eqNullSafe(F.col("first.id"))).alias("kept"), *[F.col("digest").alias(digest_col) for _ in digest])


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the copy that stays, its group's size and the SHA-256 of its normalised text."""
    return exact_duplicates(documents(spark, folder), digest_col="text_sha256")


def drop_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without those that only repeat another; one row of each group stays, whatever its id."""
    whole, rows, key = with_row_keys(docs)
    dropped = exact_duplicates(rows.withColumn("row", row_order()), "row").where("NOT kept").select("row.row_key")
    return without_rows(whole, dropped, key)
