"""From raw documents to packed training sequences, one stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketgraph.llm.common import documents, stored
from marketgraph.llm.exact_dedup import drop_duplicates
from marketgraph.llm.packing import pack_documents
from marketgraph.llm.quality_classifier import keep_good
from marketgraph.llm.similar_texts import one_of_each
from marketgraph.llm.substring_dedup import cut_substrings

#: Name and function (spark, docs, folder) of each stage. All but the last return the columns of ``documents``.
STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_duplicates),
    ("near duplicates", one_of_each),
    ("repeated substrings", cut_substrings),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` in ``folder``; each reads what the one before has written."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
