"""Question-log jobs: read the log, the rule tables and the results from a folder.

Place keywords are derived from the constituency names of ``results_flat``
every run, so new constituencies are recognised without editing any list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrutin.operators import routing as RT
from scrutin.operators import text as TX
from scrutin.operators.model import build_constituencies
from scrutin.operators.result_questions import answer_result_questions as answer_questions
from scrutin.sources.rules import rule_map, word_list, word_lists
from scrutin.sources.tables import read_table


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "question_log")


def _aliases(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    return rule_map(read_table(spark, folder, "rule_maps"), "alias")


def _regions(spark: SparkSession, folder: str) -> list[str]:
    return [v for _, v in rule_map(read_table(spark, folder, "rule_maps"), "region")]


def _words(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    return word_lists(read_table(spark, folder, "word_rules"))


def _keywords(spark: SparkSession, folder: str, words: dict[str, list[str]]) -> DataFrame:
    names = build_constituencies(read_table(spark, folder, "results_flat")).select("nom_circ")
    return RT.place_keywords(names, words.get("stopword", []))


def place_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return _keywords(spark, folder, _words(spark, folder))


def flag_blocked(spark: SparkSession, folder: str) -> DataFrame:
    return RT.flag_blocked(_log(spark, folder), word_list(read_table(spark, folder, "word_rules"), "blocked"))


def expand_aliases(spark: SparkSession, folder: str) -> DataFrame:
    return RT.expand_aliases(_log(spark, folder), _aliases(spark, folder))


def answer_result_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Leading candidates of the places that each logged question names, or the candidate it names there."""
    return answer_questions(expand_aliases(spark, folder), read_table(spark, folder, "results_flat"))


def detect_locations(spark: SparkSession, folder: str) -> DataFrame:
    words = _words(spark, folder)
    return RT.detect_locations(
        _log(spark, folder), _aliases(spark, folder), _regions(spark, folder), words, _keywords(spark, folder, words)
    )


def suggest_places(spark: SparkSession, folder: str) -> DataFrame:
    words = _words(spark, folder)
    return RT.suggest_places(_log(spark, folder), _aliases(spark, folder), _keywords(spark, folder, words))


def flag_ambiguous(spark: SparkSession, folder: str) -> DataFrame:
    return RT.flag_ambiguous(_log(spark, folder), _words(spark, folder), _regions(spark, folder))


def classify_intents(spark: SparkSession, folder: str) -> DataFrame:
    words = _words(spark, folder)
    return RT.classify_intents(
        _log(spark, folder), _aliases(spark, folder), _regions(spark, folder), words, _keywords(spark, folder, words)
    )


def route_question_log(spark: SparkSession, folder: str) -> DataFrame:
    words = _words(spark, folder)
    return RT.route_question_log(
        _log(spark, folder), _aliases(spark, folder), _regions(spark, folder), words, _keywords(spark, folder, words)
    )


def audit_sql_log(spark: SparkSession, folder: str) -> DataFrame:
    return TX.audit_sql_log(_log(spark, folder), word_list(read_table(spark, folder, "word_rules"), "write_keyword"))


def conversation_context(spark: SparkSession, folder: str) -> DataFrame:
    return TX.conversation_context(read_table(spark, folder, "chat_turns"))


def clean_party_labels(spark: SparkSession, folder: str) -> DataFrame:
    slogans = word_list(read_table(spark, folder, "word_rules"), "slogan", ordered=True)
    return TX.clean_party_labels(read_table(spark, folder, "results_flat"), slogans)


def session_question_counts(spark: SparkSession, folder: str) -> DataFrame:
    return TX.session_question_counts(_log(spark, folder), word_list(read_table(spark, folder, "word_rules"), "blocked"))


def intent_fallback_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Route the log and label its unresolved questions, learning from those labelled by hand."""
    from scrutin.operators.answers import intent_fallback

    routed = route_question_log(spark, folder)
    return intent_fallback(routed, labelled=read_table(spark, folder, "labelled_questions"))


def answer_context_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Retrieval context for every logged question: passages, memories, conversation history, question."""
    from scrutin.operators.answers import answer_context
    from scrutin.operators.memory import kept_memories

    memories = kept_memories(read_table(spark, folder, "exchanges"))
    return answer_context(
        _log(spark, folder),
        read_table(spark, folder, "passages"),
        memories,
        asked=read_table(spark, folder, "question_vectors"),
        turns=read_table(spark, folder, "chat_turns"),
    )
