r"""Quality rules: documents that look like the ordinary text of their language.

Fixed rules refuse short and repetitive texts. The others are compared with
their language twice: how characters spread over classes (small letters, white
space, punctuation, ...), and how often the language's most common words come.
Texts too far away in Jensen-Shannon distance are refused. What is ordinary is
learned from all documents of the language. Everything here is built from
Spark's own functions.

A word is a run of characters outside `[\x20\x09-\x0D]`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.plans.storage import scratch_path, write_and_read

#: Fewer words than this say too little about a text: it fails.
MIN_WORDS = 50
#: A text fails when more than this percent of its words lie in runs of three words that come again.
MAX_REPEATED_PERCENT = 50
#: Largest distances from the language's ordinary characters and common words.
MAX_CHARACTER_DISTANCE, MAX_WORD_DISTANCE = 0.25, 0.42
#: Words that stand for a language, and the length up to which a word can be one of them.
COMMON_WORDS, COMMON_LENGTH = 16, 5
#: Languages with a smaller share of all short words than one in this many are compared with all such languages together.
RARE_LANGUAGE = 1000
#: Ordinary histograms over fewer words than this judge nobody.
MIN_REFERENCE_WORDS = 1000

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
#: Character classes, each taken from what the ones before it leave; the last one is everything else.
CLASSES = (r"\p{Ll}+", r"[\s\x1C-\x1F]+", r"\p{Lu}+", r"""[.,;:!?'"()\-]+""", r"\p{N}+", r"[\p{L}\p{M}]+")
#: The first classes hold no symbols; they are most of a text.
WORDLIKE_CLASSES = 3


def _words(text: str) -> Column:
    return F.array_remove(F.split(text, f"{SPACE}+"), "")


def _filled(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(*columns, F.col("lang").cast("string").alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def common_words(docs: DataFrame) -> DataFrame:
    """The most common words of each language, most common first: language (null: all rare ones together), common."""
    counts = write_and_read(_filled(docs).select("lang", F.explode(_words("text")).alias("word")).where(F.length("word") <= COMMON_LENGTH)
                            .groupBy("lang", "word").agg(F.count("*").alias("n")), scratch_path(docs.sparkSession, "words"))
    sizes = counts.groupBy("lang").agg(F.sum("n").alias("size"))
    # At most RARE_LANGUAGE languages can hold such a share.
    large = sizes.where(F.col("lang").isNotNull() & (F.col("size") * RARE_LANGUAGE >= counts.agg(F.sum("n")).scalar())).select(F.col("lang").alias("language"))
    merged = (counts.join(F.broadcast(large), F.col("lang") == F.col("language"), "left")
              .groupBy("language", "word").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("language").orderBy(F.desc("n"), "word")
    top = merged.withColumn("place", F.row_number().over(order)).where(F.col("place") <= COMMON_WORDS)
    return top.groupBy("language").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))), lambda t: t["word"]).alias("common"))


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Adds n_repeat_words: words that lie in a run of three words that the text holds more than once."""
    docs = docs.withColumn("runs", F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
                                               lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2))))
    again = F.size(F.array_distinct("runs")) < F.size("runs")
    placed = F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at")))
    docs = docs.withColumn("runs", F.when(again, F.sort_array(placed)).otherwise(F.slice(placed, 1, 0)))

    def places(run: Column, i: Column) -> Column:
        same = (F.get("runs", i + 1)["run"] == run["run"]) | (F.when(i > 0, F.get("runs", i - 1)["run"]) == run["run"])
        return F.when(same, F.array(run["at"], run["at"] + 1, run["at"] + 2)).otherwise(F.array().cast("array<int>"))

    return docs.withColumn("n_repeat_words", F.size(F.array_distinct(F.flatten(F.transform("runs", places)))).cast("long")).drop("runs")


def _class_counts(docs: DataFrame) -> DataFrame:
    """Adds n_symbols, and classes: how many characters of the text fall into each class."""
    docs, left = docs.withColumn("left0", F.col("text")), []
    for i, pattern in enumerate(CLASSES):
        if i == WORDLIKE_CLASSES:
            symbols = F.length(f"left{i}") - F.length(F.regexp_replace(f"left{i}", f"[{SYMBOLS}]+", ""))
            docs = docs.withColumn("n_symbols", symbols.cast("long"))
        docs = docs.withColumn(f"left{i + 1}", F.regexp_replace(f"left{i}", pattern, ""))
        docs = docs.withColumn(f"length{i}", F.length(f"left{i}") - F.length(f"left{i + 1}")).drop(f"left{i}")
        left.append(f"length{i}")
    last = f"left{len(CLASSES)}"
    return docs.withColumn("classes", F.array(*left, F.length(last))).drop(*left, last)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of each text: those of the fixed rules, and histograms over character classes and common words.

    Besides doc_id: language, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, classes and commons, whose last entry counts all other words.
    """
    known = common_words(docs)
    rare = known.where("language is null").select("common").scalar()
    rows = (_filled(docs, "doc_id").join(F.broadcast(known.where("language is not null")), F.col("lang") == F.col("language"), "left")
            .withColumn("common", F.coalesce("common", rare, F.array().cast("array<string>"))).withColumn("words", _words("text")))
    rows = _class_counts(_repeated_words(rows))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    short = F.filter("words", lambda word: F.length(word) <= COMMON_LENGTH)
    found = F.array_remove(F.transform(short, lambda word: F.array_position("common", word)), 0)
    rows = rows.withColumn("lines", lines).withColumn("found", found)
    each = F.transform(F.sequence(F.lit(1).cast("long"), F.lit(COMMON_WORDS).cast("long")), lambda place: F.size("found") - F.size(F.array_remove("found", place)))
    return rows.select(
        "doc_id", "language", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words", "classes",
        F.concat(each, F.array(F.size("words") - F.size("found"))).alias("commons"))


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0).cast("double"), lambda total, n: total + n)
    return F.transform(counts, lambda n: F.when(total > 0, n / total).otherwise(F.lit(0.0)))


def divergence(one: str | Column, other: str | Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, of two arrays of shares."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(F.lit(0.0))

    sums = F.aggregate(F.zip_with(one, other, lambda a, b: part(a, b) + part(b, a)), F.lit(0.0), lambda total, x: total + x)
    return F.sqrt(F.greatest(sums / 2, F.lit(0.0)))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Apply the fixed rules and compare each document with the ordinary text of its language.

    Reads doc_id, text and lang; other columns are ignored. Returns one row per
    input row: doc_id, n_words, word_chars (characters in words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier one), n_repeat_words
    (words in runs of three words that come more than once), base_failed (fewer
    than 50 words, or more than half of them repeated), kept, and the distances
    character_distance and word_distance. Null texts count as empty and fail.
    Rows without a language are compared with the rare languages; where a
    language has under 1000 words in all, distances are null and refuse nothing.
    """
    counted = write_and_read(text_statistics(docs), scratch_path(docs.sparkSession, "quality"))
    sums = {name: F.array(*(F.sum(F.get(name, F.lit(i))) for i in range(size)))
            for name, size in (("classes", len(CLASSES) + 1), ("commons", COMMON_WORDS + 1))}
    ordinary = (counted.groupBy(F.col("language").alias("of")).agg(F.sum("n_words").alias("size"), *(total.alias(f"all_{name}") for name, total in sums.items()))
                .where(F.col("size") >= MIN_REFERENCE_WORDS).select("of", *(_shares(F.col(f"all_{name}")).alias(f"usual_{name}") for name in sums)))
    rows = counted.join(F.broadcast(ordinary), F.col("language").eqNullSafe(F.col("of")), "left")
    rows = rows.withColumns({f"own_{name}": _shares(F.col(name)) for name in sums})
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    distances = {short: divergence(F.col(f"own_{name}"), F.col(f"usual_{name}")) for short, name in (("character_distance", "classes"), ("word_distance", "commons"))}
    rows = rows.withColumns({"base_failed": failed, **distances})
    near = reduce(Column.__and__, (F.coalesce(F.col(name) <= most, F.lit(True)) for name, most in
                                   (("character_distance", MAX_CHARACTER_DISTANCE), ("word_distance", MAX_WORD_DISTANCE))))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                       (~F.col("base_failed") & near).alias("kept"), *distances)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of all `documents`."""
    return judge_quality(spark.read.parquet(f"{tables}/documents.parquet"))
