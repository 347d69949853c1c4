"""Quality rules on document text: counts with fixed limits, and divergence from how the language usually looks.

The fixed rules drop very short texts and texts that repeat themselves. For the rest, two histograms are
compared with the average of the documents in the same language by Jensen-Shannon distance: the classes of the
characters, and how often the language's commonest words occur. Those words come from the documents themselves, so
every language is judged. Short texts are not judged by distance, since their histograms vary by chance. Everything
runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestflow.operators.compute import bounded_broadcast, evaluate_once
from ingestflow.session import land
from ingestflow.sources.tables import read_table

_WORD = r"[^\x20\x09-\x0D]+"
_SPACE = r"[\x20\x09-\x0D]"
_SYMBOL = "[#*$%&|<>]"
_WINDOW = 5
#: Character classes counted beside white space, symbols and all other characters.
_CLASSES = ("[A-Z]", "[0-9]", "[.,;:]", r"[!?'\"()\-]")
#: How many of a language's commonest words are counted in each text.
COMMON_WORDS = 10


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def _repeated_words(places: Column) -> Column:
    """Words covered by windows that start at ``places`` (ascending)."""
    return _total(F.transform(places, lambda p, i: F.least(
        F.lit(_WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(_WINDOW))).cast("long")))


def _times(values: str, value: int) -> Column:
    """How often ``value`` is in the array ``values``."""
    return F.size(F.filter(values, lambda x: x == value)).cast("long")


def common_words(docs: DataFrame, number: int = COMMON_WORDS) -> DataFrame:
    """The ``number`` words found in most documents of each ``lang`` (null is a language of its own), as
    ``lang`` and the array ``words``, commonest first and ties in order of the words.

    Documents are counted, not occurrences, so a text that repeats a word for pages does not make it common. A
    language whose documents have fewer different words gets a shorter list; one without any words gets no row.
    """
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(_WORD), F.lit(0)))
    counted = docs.select("lang", F.explode(words).alias("word")).groupBy("lang", "word").count()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    first = counted.withColumn("place", place).filter(F.col("place") <= number)
    ranked = F.array_sort(F.collect_list(F.struct("place", "word")))
    return first.groupBy("lang").agg(F.transform(ranked, lambda x: x.word).alias("words"))


def text_counts(docs: DataFrame, common: DataFrame, number: int = COMMON_WORDS) -> DataFrame:
    """Counts of each text: the inputs of the fixed rules, and the two histograms ``classes`` and ``common``.

    A null text counts as empty. ``common`` (``lang``, ``words``) lists up to ``number`` words of each language; the
    histogram of that name has one bin for each of them and a last one for all other words, and is null for a
    language without a list.
    """
    text, words, hashes, n = F.col("_text"), F.col("_words"), F.col("_hashes"), F.col("n_words")
    lists = bounded_broadcast(common.select(F.col("lang").alias("_lang"), F.col("words").alias("_list")))
    df = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("_text"))
    df = df.join(lists, F.col("lang").eqNullSafe(F.col("_lang")), "left").drop("_lang")
    df = evaluate_once(df, {"_words": F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))})
    df = evaluate_once(df, {"_hashes": F.transform(words, lambda w: F.xxhash64(w))})
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    windows = F.when(F.size(hashes) >= _WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(hashes) - _WINDOW),
        lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(_WINDOW)])))
    df = evaluate_once(df, {
        "n_words": F.size(words).cast("long"), "_windows": windows, "_lines": lines,
        "_length": F.length(text).cast("long"),
        "word_chars": (F.length(text) - F.regexp_count(text, F.lit(_SPACE))).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)).cast("long"),
        "_counts": F.array(*[F.regexp_count(text, F.lit(c)).cast("long") for c in _CLASSES]),
        "_hits": F.filter(F.transform(words, lambda w: F.array_position("_list", w)), lambda p: p > 0)})
    # Only texts in which some window recurs need their windows in order.
    recurs = F.size(F.array_distinct("_windows")) < F.size("_windows")
    df = evaluate_once(df, {"_ordered": F.when(recurs, F.array_sort(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))})
    ordered = F.col("_ordered")
    again = F.transform(ordered, lambda x, i: F.when(
        (x.h == F.get(ordered, F.greatest(i - 1, F.lit(0))).h) & (i > 0) | (x.h == F.get(ordered, i + 1).h), x.i))
    df = evaluate_once(df, {"_places": F.array_sort(F.filter(again, lambda i: i.isNotNull()))})
    named = F.array(F.col("_length") - F.col("word_chars"), F.col("n_symbols"), *[F.get("_counts", F.lit(k)) for k in range(len(_CLASSES))])
    found = [_times("_hits", k) for k in range(1, number + 1)]
    return df.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_repeated_words(F.col("_places")), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.concat(named, F.array(F.col("_length") - _total(named))).alias("classes"),
        F.when(F.col("_list").isNotNull(), F.array(*found, n - F.size("_hits"))).alias("common"))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms of the same bins; 0 when one is null or empty."""
    def norm(h: Column) -> Column:
        total = F.aggregate(h, F.lit(0.0), lambda a, x: a + x)
        return F.when(total > 0, F.transform(h, lambda x: x / total))

    def gain(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    parts = F.zip_with(norm(p), norm(q), lambda a, b: (gain(a, b) + gain(b, a)) / 2)
    return F.coalesce(F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x), F.lit(0.0))), F.lit(0.0))


def judge_documents(docs: DataFrame, most_classes: float = 0.3, most_common: float = 0.45,
                    most_lacking: float = 0.75, least_words: int = 50) -> DataFrame:
    """Counts, distances and verdicts for each row of ``docs`` (``doc_id``, ``text``, ``lang``).

    ``base_failed``: fewer than 10 words, or over 20 % of the words in five-word windows found twice or more.
    ``kept``: not failed, and, from ``least_words`` words on, no farther from the language's average than
    ``most_classes`` by character classes and ``most_common`` by common words. Most words of any text are not
    common, so a text without a single common word is still near the average: texts with a smaller share of
    them than usual may only go ``most_lacking`` of the way to such a text. Averages are taken over all documents
    of the same ``lang`` that pass the fixed rules; null is a language of its own. A text in a language without any
    words is not judged by words.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    common = land(common_words(docs), "common-words")
    counted = land(text_counts(docs, common).withColumn("base_failed", failed), "quality-rules")

    def average(name: str) -> list[Column]:
        n = len(_CLASSES) + 3 if name == "classes" else COMMON_WORDS + 1
        return F.array(*[F.sum(F.get(name, F.lit(k))).cast("double") for k in range(n)]).alias(f"usual_{name}")

    usual = counted.filter("not base_failed").groupBy(F.col("lang").alias("_lang")).agg(
        average("classes"), average("common"))
    without = F.array(*[F.lit(0.0)] * COMMON_WORDS, F.lit(1.0))
    words = F.aggregate("usual_common", F.lit(0.0), lambda a, x: a + x)
    usual = usual.withColumn("_without", distance(without, F.col("usual_common"))).withColumn(
        "_others", F.when(words > 0, F.get("usual_common", F.lit(COMMON_WORDS)) / words))
    judged = counted.join(usual, F.col("lang").eqNullSafe(F.col("_lang")), "left")
    far = [distance(F.col(c).cast("array<double>"), F.col(f"usual_{c}")) for c in ("classes", "common")]
    judged = judged.select(*counted.columns, far[0].alias("classes_distance"), far[1].alias("common_distance"),
                           (F.get("common", F.lit(COMMON_WORDS)) > F.col("_others") * F.col("n_words")).alias("_fewer"), "_without")
    lacking = F.coalesce("_fewer", F.lit(False)) & (F.col("common_distance") > most_lacking * F.col("_without"))
    strange = (F.col("n_words") >= least_words) & (
        (F.col("classes_distance") > most_classes) | (F.col("common_distance") > most_common) | lacking)
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(strange, F.lit(False))).drop("_fewer", "_without")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict of every row of the ``documents`` table."""
    return judge_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "classes_distance", "common_distance")
