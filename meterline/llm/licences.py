"""Licence texts in documents, found by the digest of their canonical wording.

Case, punctuation, line breaks, copyright statements and equivalent spellings
do not count, every other word does. A known wording may be a whole document or
stand anywhere within one: wherever its first words occur, the text that
follows is cut to the wording's length and its digest looked up. Everything here
is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .licence_texts import LICENCE_TEXTS, NAMES

#: Spellings that count as the same word.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense", "sub license": "sublicense",
    "acknowledgement": "acknowledgment", "organisation": "organization", "favour": "favor", "fulfil": "fulfill", "wilful": "willful",
    "non commercial": "noncommercial", "non infringement": "noninfringement", "per cent": "percent", "https": "http",
    "copyright owner": "copyright holder", "copyright owners": "copyright holder", "copyright holders": "copyright holder",
}

#: A statement of who holds the copyright since when, up to the end of its sentence or line, or to the licence that follows.
_COPYRIGHT = (r"(?:copyright|\(c\)|©)[^\n.]{0,60}?(?:\b(?:19|20)\d\d\b|[\[<{](?:yyyy|year))[^\n.]{0,120}?"
              r"(?:\.|(?=\n|$|\s(?:permission|redistribution|licensed|released|distributed|this|all rights reserved)\b))|\ball rights reserved\b")
#: The clause in which each organisation names itself.
_ENDORSEMENT = r" neither the names? of (?:\S+ ){1,15}?nor the names? of (?:\S+ )?contributors "

#: Words by which the beginning of a wording is recognised.
FIRST_WORDS = 5


def _canonical(text: Column) -> Column:
    """The words that count, in lower case, each between single spaces."""
    words = F.regexp_replace(F.regexp_replace(F.lower(text), _COPYRIGHT, " "), r"[^\p{L}\p{N}]+", " ")
    line = F.concat(F.lit(" "), F.trim(words), F.lit(" "))
    for spelling, same in SPELLINGS.items():
        line = F.replace(line, F.lit(f" {spelling} "), F.lit(f" {same} "))
    return F.regexp_replace(line, _ENDORSEMENT, " neither the name of the copyright holder nor the names of its contributors ")


def licence_digests(licences: DataFrame) -> DataFrame:
    """Known wordings as (digest, licence, start, length), one row per distinct digest; reads licence and text."""
    words = licences.select("licence", F.ltrim(_canonical(F.col("text"))).alias("words")).where("words != ''")
    start = F.concat(F.substring_index(F.rtrim("words"), " ", FIRST_WORDS), F.lit(" "))
    return (words.groupBy(F.sha2("words", 256).alias("digest"))
            .agg(F.min("licence").alias("licence"), F.min(start).alias("start"), F.min(F.length("words")).alias("length")))


def _beginnings(known: list[tuple[str, int]]) -> str:
    """A pattern that gives, wherever a wording may begin, the text from there on, as long as the longest such wording."""
    longest: dict[str, int] = {}
    for start, length in sorted(known):
        last = next(reversed(longest), None)
        shared = last if last and start.startswith(last) else start
        longest[shared] = max(longest.get(shared, 0), length)
    first = "|".join(sorted({start.split(" ", 1)[0] for start in longest}))
    return f" (?=(?:{first}) )(?=({'|'.join(f'{start}.{{0,{length - len(start)}}}' for start, length in longest.items())}))"


def _title() -> str:
    """A pattern of a licence's name at the very beginning of a text that goes on."""
    names = {name.removeprefix("the ").lower().replace("-", " ").replace(",", "").replace(".", " ") for names in NAMES.values() for name in names}
    return f"^ (?:the )?(?:{'|'.join(sorted(names, reverse=True))}) (?:mit )?(?=.)"


def find_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """Known wordings that documents hold, word for word.

    Reads doc_id and text of `docs`, licence and text of `licences` (a table of
    thousands of texts at most: its beginnings go into the plan); other columns
    are ignored. Returns one row per document and licence found: doc_id,
    licence, scope (`text` if the longest wording found is all of the document
    but for its title and copyright statements, else `passage`) and found (how
    often that wording occurs). Null and empty texts match nothing. Rows that
    share an id, or have none, count as one document.
    """
    known = licence_digests(licences)
    wordings = [(row["start"], row["length"]) for row in known.select("start", "length").distinct().collect()]
    if not wordings:
        return docs.select("doc_id", F.lit("").alias("licence"), F.lit("").alias("scope"), F.lit(0).cast("long").alias("found")).where(F.lit(False))
    texts = docs.select("doc_id", _canonical(F.col("text").cast("string")).alias("words"))
    places = (texts.select("doc_id", F.length("words").alias("all"), F.length(F.regexp_replace("words", _title(), " ")).alias("untitled"),
                           F.regexp_extract_all("words", F.lit(_beginnings(wordings)), F.lit(1)).alias("places")).where(F.size("places") > 0)
              .select("doc_id", F.array(F.col("all") - 1, F.col("untitled") - 1).alias("whole"), F.explode("places").alias("rest")))
    lengths = F.filter(F.array(*(F.struct(F.lit(start).alias("start"), F.lit(length).alias("length")) for start, length in sorted(wordings))),
                       lambda w: F.startswith(F.col("rest"), w["start"]) & (w["length"] <= F.length("rest")))
    cut = places.select("doc_id", "whole", "rest", F.explode(F.array_distinct(F.transform(lengths, lambda w: w["length"]))).alias("length"))
    matched = (cut.select("doc_id", "whole", F.sha2(F.substring("rest", F.lit(1), F.col("length")), 256).alias("digest"))
               .join(known.select("digest", "licence", "length"), "digest"))
    counted = matched.groupBy("doc_id", "licence", "length").agg(F.count("*").alias("found"), F.max(F.array_contains("whole", F.col("length"))).alias("all"))
    best = counted.groupBy("doc_id", "licence").agg(F.max(F.struct("length", "all", "found")).alias("best"))
    return best.select("doc_id", "licence", F.when(F.col("best.all"), "text").otherwise("passage").alias("scope"), "best.found")


def known_licences(spark: SparkSession) -> DataFrame:
    rows = F.explode(F.array(*(F.struct(F.lit(licence).alias("licence"), F.lit(text).alias("text")) for licence, text in LICENCE_TEXTS)))
    return spark.range(1).select(rows.alias("l")).select("l.*")


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Known licences and licence notices in all `documents`."""
    return find_licences(spark.read.parquet(f"{tables}/documents.parquet"), known_licences(spark))
