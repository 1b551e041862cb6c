"""Quality rules: basic counts, and how far a text's histograms lie from those of its language.

All of it runs as DataFrame expressions. A text's characters fall into six classes, its words
into the language's most common words and the rest. Each histogram is compared with the one of
the whole language by the Jensen-Shannon distance (0: equal, 1: nothing in common).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketgraph.llm.common import SPACE, documents, stored

#: Characters counted as symbols.
SYMBOLS = "#*$%&|<>"
CLASSES = ["lower", "upper", "digit", "punctuation", "symbol", "other"]


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _count(text: Column, others: str) -> Column:
    """Characters of ``text`` outside the character class ``others``."""
    return F.length(F.regexp_replace(text, others, "")).cast("long")


def _repeated(words: Column, width: int = 3) -> Column:
    """Words that lie in a window of ``width`` words found twice or more."""
    def count(w: Column) -> Column:
        windows = F.sort_array(F.transform(F.slice(w, F.lit(1), F.size(w) - width + 1), lambda x, i: F.struct(
            F.xxhash64(x, *[F.get(w, i + k) for k in range(1, width)]).alias("h"), i.alias("i"))))
        return let(windows, lambda s: let(
            F.sort_array(F.transform(F.filter(s, lambda x, k: F.coalesce(
                (F.get(s, k - 1)["h"] == x["h"]), F.lit(False)) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))), lambda x: x["i"])),
            lambda at: F.aggregate(F.transform(at, lambda i, k: F.least(F.lit(width), F.coalesce(F.get(at, k + 1) - i, F.lit(width)))),
                                   F.lit(0).cast("long"), lambda a, b: a + b)))
    return F.when(F.size(words) < width, F.lit(0).cast("long")).otherwise(count(words))


def common_words(docs: DataFrame, most: int = 32) -> DataFrame:
    """(lang, common) with the most frequent words of each language, of those found twice or more."""
    words = docs.where("lang IS NOT NULL").select("lang", F.explode(F.split(F.coalesce("text", F.lit("")), SPACE)).alias("word")).where("word != ''")
    counts = words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))).where(F.col("rank") <= most)
    return ranked.groupBy("lang").agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "word"))), lambda x: x["word"]).alias("common"))


def text_counts(docs: DataFrame, common: Column) -> DataFrame:
    """``docs`` with its counts and histograms in place of the text.

    The counts are n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, the histograms
    ``classes`` and ``usage`` (of each common word, then of all others). A null text has no words and
    no lines. Windows of words are told apart by a 64-bit hash within their own text.
    """
    whole = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rest = F.regexp_replace(whole, r"[\p{Ll}\x20\x09-\x0D]+", "")

    def usage(w: Column, c: Column) -> Column:
        found = F.filter(F.transform(w, lambda x: F.array_position(c, x)), lambda i: i > 0)
        return let(found, lambda at: F.concat(
            F.transform(c, lambda _, k: (F.size(at) - F.size(F.array_remove(at, k.cast("long") + 1))).cast("long")),
            F.array((F.size(w) - F.size(at)).cast("long"))))

    words = let(F.array_remove(F.split(whole, SPACE), ""), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated(w).alias("n_repeat_words"), usage(w, common).alias("usage")))
    kinds = let(rest, lambda r: F.struct(
        F.length(r).cast("long").alias("rest"), _count(r, r"[^\p{Lu}]+").alias("upper"), _count(r, r"[^\p{Nd}]+").alias("digit"),
        _count(r, r"""[^.,;:!?'"()-]+""").alias("punctuation"), _count(r, f"[^{SYMBOLS}]+").alias("symbol")))
    w, k = F.col("_words"), F.col("_kinds")
    return docs.withColumns({"_words": words, "_kinds": kinds}).select(
        *[c for c in docs.columns if c != "text"], w["n_words"].alias("n_words"), w["word_chars"].alias("word_chars"),
        k["symbol"].alias("n_symbols"), let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
        w["n_repeat_words"].alias("n_repeat_words"), w["usage"].alias("usage"),
        F.array(w["word_chars"] - k["rest"], k["upper"], k["digit"], k["punctuation"], k["symbol"],
                k["rest"] - k["upper"] - k["digit"] - k["punctuation"] - k["symbol"]).alias("classes"))


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms given as arrays of shares."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(F.lit(0.0))
    total = F.aggregate(F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a)), F.lit(0.0), lambda a, b: a + b)
    return F.sqrt(F.greatest(F.lit(0.0), F.least(F.lit(1.0), total / 2)))


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", common: int = 32,
                  class_limit: float = 0.32, word_limit: float = 0.34, least_chars: int = 200, least_words: int = 100,
                  least_reference: int = 20) -> DataFrame:
    """Every row's counts, its two distances and the verdict ``kept``.

    ``base_failed`` marks texts of under 50 words, or with over half of their words in repeated
    windows. Of the others, a text is dropped if its character classes lie further than
    ``class_limit`` from its language's, or its word usage further than ``word_limit``. Short texts have
    unsteady histograms: under ``least_chars`` or ``least_words`` that distance is null and rejects nothing.
    A text is held against all other texts of its language. Where these have fewer than ``least_reference`` times
    ``least_chars`` characters, or the language isn't given, its characters are held against those of all languages
    together, with letters of every script as one class; with fewer than ``least_reference`` times ``least_words`` words, the distance of its
    words is null. Repeated rows are judged one by one; an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    docs = docs.join(F.broadcast(common_words(docs, common)), "lang", "left")
    counts = stored(text_counts(docs, F.coalesce("common", F.array().cast("array<string>"))).drop("common"), "text-counts")

    def total(x: Column) -> Column:
        return F.aggregate(x, F.lit(0).cast("long"), lambda a, b: a + b)

    def share(x: Column) -> Column:
        return let(total(x), lambda n: F.transform(x, lambda v: v / F.greatest(n, F.lit(1))))

    def summed(name: str, n: int) -> Column:
        return F.array(*[F.coalesce(F.sum(F.get(name, F.lit(i))), F.lit(0)) for i in range(n)]).alias(f"all_{name}")

    totals = counts.where("lang IS NOT NULL").groupBy("lang").agg(summed("classes", len(CLASSES)), summed("usage", common + 1))
    scored = counts.join(F.broadcast(totals), "lang", "left")
    every = F.array(*[F.lit(n) for n in counts.agg(summed("classes", len(CLASSES))).first()[0]])

    def scripts(x: Column) -> Column:  # lower-case letters and those without case as one class
        return F.concat(F.array(F.get(x, F.lit(0)) + F.get(x, F.lit(5))), F.slice(x, 2, 4))

    def others(name: str, whole: Column) -> Column:
        return F.zip_with(F.slice(whole, F.lit(1), F.size(name)), F.col(name), lambda a, b: a - b)

    far = lambda own, rest, least: let(rest, lambda r: F.when(total(r) >= least_reference * least, divergence(share(own), share(r))))
    scored = scored.withColumns({
        "class_distance": F.when(F.col("word_chars") >= least_chars, F.coalesce(
            far(F.col("classes"), others("classes", F.col("all_classes")), least_chars),
            far(scripts(F.col("classes")), scripts(others("classes", every)), least_chars))),
        "word_distance": F.when(F.col("n_words") >= least_words, far(F.col("usage"), others("usage", F.col("all_usage")), least_words)),
        "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))})
    odd = F.coalesce(F.col("class_distance") > class_limit, F.lit(False)) | F.coalesce(F.col("word_distance") > word_limit, F.lit(False))
    return scored.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & ~odd).alias("kept"), "class_distance", "word_distance")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules over every document."""
    return quality_rules(documents(spark, folder))
