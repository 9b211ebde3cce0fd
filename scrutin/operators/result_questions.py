"""Answers to result questions: who leads in the places a question names, or how the candidate it names did.

Names of places and people grow with the data, so a question is not tried
against each of them. A phrase and a text that holds it have all the phrase's
words in common; every phrase is indexed by its rarest word, meets only the
texts with that word, and is then compared as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrutin.functions.columns import WS_CLASS, strip_spaces
from scrutin.operators.model import results_with_constituency

LEADERS = 3
# Characters that may not stand directly beside a named phrase.
INNER = r"\p{L}\p{Nd}\-"
WORD = rf"[{INNER}]+|[^{INNER}\s]"

ANSWER_COLUMNS = ["code_circ", "nom_circ", "nom_region", "nom_candidat", "nom_parti", "voix_obtenues", "pourcentage", "est_elu"]


def named_phrases(texts: DataFrame, phrases: DataFrame, id_col: str = "question_id", text_col: str = "clean_question") -> DataFrame:
    """(id, phrase) for every phrase that a text names.

    A text names a phrase if it contains it in any case, with no letter, digit
    or hyphen directly before or after it. Blank phrases are never named.
    """
    low = texts.select(id_col, F.lower(text_col).alias("_text"))
    words = low.select(id_col, F.explode(F.array_distinct(F.regexp_extract_all("_text", F.lit(WORD), 0))).alias("_word"))
    known = phrases.select("phrase").distinct().withColumn("_low", F.lower("phrase"))
    parts = known.select("phrase", "_low", F.explode(F.array_distinct(F.regexp_extract_all("_low", F.lit(WORD), 0))).alias("_word"))
    # A phrase with a word that no text has is named nowhere; its count is the lowest, and it drops out below.
    counts = words.groupBy("_word").agg(F.count(F.lit(1)).alias("_n"))
    by_count = F.struct(F.coalesce("_n", F.lit(0)), "_word")
    index = parts.join(counts, "_word", "left").groupBy("phrase", "_low").agg(F.min(by_count)["_word"].alias("_word"))
    met = words.join(index, "_word").join(low, id_col).filter(F.contains("_text", "_low"))
    quoted = F.concat(F.lit("\\Q"), F.replace(F.col("_low"), F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    alone = F.concat(F.lit(f"(?<![{INNER}])"), quoted, F.lit(f"(?![{INNER}])"))
    return met.filter(F.regexp_like("_text", alone)).select(id_col, "phrase")


def place_name(nom_circ: Column) -> Column:
    """A constituency's name up to its first comma."""
    return strip_spaces(F.substring_index(nom_circ, ",", 1))


def person_name(nom_candidat: Column) -> Column:
    """The first two words of a candidate's name."""
    return F.array_join(F.slice(F.split(strip_spaces(nom_candidat), WS_CLASS + "+"), 1, 2), " ")


def _leaders(rows: DataFrame, key: str) -> DataFrame:
    """The rows with most votes of every ``key``, numbered by ``rang``."""
    ties = [F.asc_nulls_last(c) for c in ("code_circ", "nom_candidat", "nom_parti", "pourcentage", "est_elu")]
    order = Window.partitionBy(key).orderBy(F.desc("voix_obtenues"), *ties)
    return rows.withColumn("rang", F.row_number().over(order)).filter(F.col("rang") <= LEADERS)


def answer_result_questions(questions: DataFrame, flat: DataFrame) -> DataFrame:
    """Up to three result rows for every question of (question_id, clean_question), by ``rang``.

    A question covers the constituencies whose region or name it names. If it
    also names a candidate there, only such candidates count. The leaders of a
    place are found once, however many questions name it. ``est_elu`` tells who
    won. Questions that cover nothing give no row.
    """
    results = results_with_constituency(flat).select(*ANSWER_COLUMNS).distinct()
    results = results.select("*", place_name(F.col("nom_circ")).alias("_place"), person_name(F.col("nom_candidat")).alias("_person"))
    by_place = results.withColumn("phrase", F.explode(F.array_distinct(F.array("_place", "nom_region"))))

    places = named_phrases(questions, by_place.select("phrase"))
    people = named_phrases(questions, results.select(F.col("_person").alias("phrase")))
    of_people = people.join(by_place.withColumnRenamed("phrase", "_where"), F.col("phrase") == F.col("_person"))
    there = of_people.drop("phrase").withColumnRenamed("_where", "phrase").join(places, ["question_id", "phrase"], "left_semi")
    there = there.select("question_id", *ANSWER_COLUMNS)

    others = places.join(there.select("question_id"), "question_id", "left_anti")
    leading = others.join(_leaders(by_place, "phrase").select("phrase", *ANSWER_COLUMNS), "phrase").select("question_id", *ANSWER_COLUMNS)
    # A constituency can be covered by its name and its region.
    answers = _leaders(there.unionByName(leading).distinct(), "question_id")
    return answers.select("question_id", F.col("rang").cast("int").alias("rang"), *ANSWER_COLUMNS)
