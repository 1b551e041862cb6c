"""Erasing users who ask for it from the event log and from all published graphs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgraph.operators.cleaning import lower_ascii
from marketgraph.session import work_dir
from marketgraph.sources.tables import read_table

#: The columns of each table in which a user's id can stand.
ID_COLUMNS = {"market_events": ["user_id", "product_id", "seller_id"], "graph_nodes": ["id"], "graph_links": ["src", "dst"]}


def plain_id(value: Column) -> Column:
    """``value`` without Unicode white space at its ends, its letters A-Z in lower case."""
    return lower_ascii(F.regexp_replace(value, r"(?U)\A\s+|\s+\z", ""))


def without_users(table: DataFrame, columns: Sequence[str], users: Sequence[str]) -> DataFrame:
    """``table`` without the rows that have one of ``users`` in one of ``columns``, however it is spelled. Nulls match nothing."""
    wanted = [plain_id(F.lit(u)) for u in users]
    hit = F.lit(False)
    for c in columns:
        hit = hit | F.coalesce(plain_id(F.col(c)).isin(wanted), F.lit(False)) if wanted else hit
    return table.where(~hit)


def erase_users(spark: SparkSession, folder: str, target: str, users: Sequence[str]) -> DataFrame:
    """Write the event log and the graph tables of ``folder`` to ``target`` without ``users``: (table_name, rows_erased, rows_kept).

    The tables in ``folder`` stay as they are; put those in ``target`` in their place once all three are there. Doing it again erases nothing.
    """
    counts = []
    for name, columns in ID_COLUMNS.items():
        table, path = read_table(spark, folder, name), f"{target}/{name}.parquet"
        without_users(table, columns, users).write.parquet(path)
        kept = spark.read.schema(table.schema).parquet(path).count()  # both counts come from the files' footers
        counts.append((name, table.count() - kept, kept))
    return spark.createDataFrame(counts, "table_name string, rows_erased long, rows_kept long")


def user_data_erasure(spark: SparkSession, folder: str, users: Sequence[str] = ("usr_4242",)) -> DataFrame:
    """How many rows of each table were erased with the users, and how many kept."""
    return erase_users(spark, folder, work_dir(spark, "without-users"), users)
