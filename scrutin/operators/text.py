"""Text operators over logs and labels: SQL audit, conversation context, label cleaning, usage counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrutin.functions.columns import strip_spaces
from scrutin.functions.ranking import previous_rows
from scrutin.operators.routing import _java_quote, distinct_questions, first_matching_term

# ---------------------------------------------------------------------------
# Logged model SQL
# ---------------------------------------------------------------------------

_STATEMENT = r"(?is)\b(?:SELECT|WITH)\b.*?;"
_FENCE_LINE = r"(?m)^[ \t]*```[A-Za-z0-9_+-]*[ \t]*(?:\r?\n|$)"


def extract_sql(output: Column) -> Column:
    """The first SELECT/WITH ... ';' span (else the whole text), fence lines removed, trimmed."""
    span = F.regexp_extract(output, _STATEMENT, 0)
    text = F.when(span != "", span).otherwise(output)
    return strip_spaces(F.regexp_replace(text, _FENCE_LINE, ""))


def audit_sql_log(log: DataFrame, write_keywords: list[str]) -> DataFrame:
    """Audit logged model SQL: extracted statement, write keywords two ways, missing LIMIT.

    ``write_substring`` is the loose test (a keyword other than CREATE
    anywhere, so ``updated_at`` counts); ``write_word`` the whole-word test
    with CREATE. They disagree by design: these are audit labels.
    """
    q = distinct_questions(log).filter(F.col("model_output").isNotNull())
    sql = extract_sql(F.col("model_output"))
    low = F.lower(F.col("sql_text"))
    loose = [k.lower() for k in write_keywords if k.lower() != "create"]
    substring = F.lit(False)
    for k in loose:
        substring = substring | low.contains(k)
    if write_keywords:
        word_re = r"(?iU)\b(?:" + "|".join(_java_quote(k) for k in sorted(write_keywords, key=len, reverse=True)) + r")\b"
        word = F.col("sql_text").rlike(word_re)
    else:
        word = F.lit(False)
    return q.select("question_id", sql.alias("sql_text")).select(
        "question_id",
        "sql_text",
        F.coalesce(substring, F.lit(False)).alias("write_substring"),
        F.coalesce(word, F.lit(False)).alias("write_word"),
        (~F.coalesce(F.col("sql_text").rlike(r"(?iU)\bLIMIT\b"), F.lit(False))).alias("missing_limit"),
    )


# ---------------------------------------------------------------------------
# Conversation history
# ---------------------------------------------------------------------------


def conversation_context(turns: DataFrame, exchanges: int = 3, max_chars: int = 200) -> DataFrame:
    """For every user message, the role-prefixed text of the last ``2 * exchanges`` messages.

    Empty assistant messages are skipped and each message is cut to
    ``max_chars`` characters. The previous messages are found by rank
    equi-joins within each conversation, so one very long conversation does
    not land in a single task.
    """
    n = 2 * exchanges
    line = F.when(
        F.col("role") == "user", F.concat(F.lit("Utilisateur: "), F.coalesce(F.substring("text", 1, max_chars), F.lit("")))
    ).when(
        F.col("text").isNotNull() & (F.col("text") != ""), F.concat(F.lit("Assistant: "), F.substring("text", 1, max_chars))
    )
    with_prev = previous_rows(turns.withColumn("_line", line), ["conv_id"], ["turn"], "_line", n - 1, "_prev")
    users = with_prev.filter(F.col("role") == "user")
    ctx = F.array_join(F.concat(F.col("_prev"), F.array(F.col("_line"))), "\n")
    return users.select("conv_id", "turn", strip_spaces(ctx).alias("context"))


# ---------------------------------------------------------------------------
# Party labels
# ---------------------------------------------------------------------------


def clean_label_column(label: Column, slogans: list[str], maxlen: int = 30) -> Column:
    """Cut a label at the first listed slogan that leaves 3+ characters before it, then truncate."""
    s = strip_spaces(label)
    up = F.upper(s)
    out = F.substring(s, 1, maxlen)
    for sl in reversed(slogans):
        idx = F.instr(up, sl.upper())
        prefix = F.btrim(F.substring(s, F.lit(1), idx - 1), F.lit(" ,()-"))
        out = F.when((idx > 0) & (F.length(prefix) >= 3), F.substring(prefix, 1, maxlen)).otherwise(out)
    return out


def clean_party_labels(flat: DataFrame, slogans: list[str], maxlen: int = 30) -> DataFrame:
    """Display labels for every distinct party."""
    parties = flat.select("parti").filter(F.col("parti").isNotNull()).distinct()
    return parties.select("parti", clean_label_column(F.col("parti"), slogans, maxlen).alias("label"))


# ---------------------------------------------------------------------------
# Usage figures
# ---------------------------------------------------------------------------


def session_question_counts(log: DataFrame, blocked_terms: list[str]) -> DataFrame:
    """Questions and blocked questions per session and UTC day (late rows count on their own day)."""
    q = distinct_questions(log).select(
        "question_id",
        "ts",
        "session_id",
        first_matching_term(F.lower("question"), blocked_terms).isNotNull().alias("blocked"),
    )
    return q.groupBy("session_id", F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_questions"),
        F.count_if("blocked").alias("n_blocked"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named like the tables.
# ---------------------------------------------------------------------------

# White space as Java's Unicode class sees it, for RE2; and a trim built on it.
_WS = r"[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip_sql(expr: str) -> str:
    return "regexp_replace(" + expr + ", '^" + _WS + "+|" + _WS + "+$', '', 'g')"


AUDIT_SQL_LOG_SQL = (
    r"""
WITH q AS (SELECT DISTINCT ON (question_id) question_id, model_output FROM question_log WHERE model_output IS NOT NULL),
s AS (SELECT question_id, model_output, regexp_extract(model_output, '(?is)\b(?:SELECT|WITH)\b.*?;', 0) AS span FROM q),
t AS (
  SELECT question_id,
         @STRIP(regexp_replace(CASE WHEN span <> '' THEN span ELSE model_output END,
                '(?m)^[ \t]*```[A-Za-z0-9_+-]*[ \t]*(?:\r?\n|$)', '', 'g')) AS sql_text
  FROM s
),
k AS (SELECT DISTINCT lower(term) AS term FROM word_rules WHERE list_name = 'write_keyword')
SELECT question_id, sql_text,
       coalesce((SELECT bool_or(contains(lower(sql_text), term)) FROM k WHERE term <> 'create'), false) AS write_substring,
       coalesce((SELECT bool_or(regexp_matches(sql_text, '(?i)(?:^|[^\pL\pN_])' || term || '(?:$|[^\pL\pN_])')) FROM k), false)
         AS write_word,
       NOT regexp_matches(sql_text, '(?i)(?:^|[^\pL\pN_])limit(?:$|[^\pL\pN_])') AS missing_limit
FROM t
"""
    .replace("@STRIP(", "regexp_replace(")
    .replace("'', 'g')) AS sql_text", "'', 'g'), '^" + _WS + "+|" + _WS + "+$', '', 'g') AS sql_text")
)

CONVERSATION_CONTEXT_SQL = (
    """
WITH t AS (
  SELECT *, CASE WHEN role = 'user' THEN 'Utilisateur: ' || coalesce(substr(text, 1, 200), '')
                 WHEN text IS NOT NULL AND text <> '' THEN 'Assistant: ' || substr(text, 1, 200) END AS line
  FROM chat_turns
),
w AS (
  SELECT conv_id, turn, role,
         list(line) OVER (PARTITION BY conv_id ORDER BY turn ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS lines
  FROM t
)
SELECT conv_id, turn, @CTX AS context
FROM w WHERE role = 'user'
"""
    .replace("@CTX", _strip_sql("array_to_string(list_filter(lines, lambda x: x IS NOT NULL), chr(10))"))
)

CLEAN_PARTY_LABELS_SQL = (
    """
WITH sl AS (SELECT term, row_number() OVER () AS o FROM word_rules WHERE list_name = 'slogan'),
p AS (SELECT DISTINCT parti FROM results_flat WHERE parti IS NOT NULL),
s AS (SELECT parti, @S AS s FROM p),
c AS (
  SELECT s.parti, sl.o, trim(substr(s.s, 1, strpos(upper(s.s), upper(sl.term)) - 1), ' ,()-') AS prefix
  FROM s, sl WHERE strpos(upper(s.s), upper(sl.term)) > 0
),
b AS (SELECT parti, arg_min(prefix, o) AS prefix FROM c WHERE length(prefix) >= 3 GROUP BY parti)
SELECT s.parti, substr(coalesce(b.prefix, s.s), 1, 30) AS label FROM s LEFT JOIN b USING (parti)
"""
    .replace("@S", _strip_sql("parti"))
)

SESSION_QUESTION_COUNTS_SQL = """
WITH q AS (SELECT DISTINCT ON (question_id) question_id, ts, session_id, question FROM question_log),
b AS (
  SELECT q.question_id,
         coalesce((SELECT bool_or(contains(lower(q.question), w.term)) FROM word_rules w WHERE w.list_name = 'blocked'), false)
           AS blocked
  FROM q
)
SELECT session_id, CAST(ts AS DATE) AS day, count(*) AS n_questions, count(*) FILTER (WHERE blocked) AS n_blocked,
       CAST(min(ts) AS TIMESTAMP) AS first_ts, CAST(max(ts) AS TIMESTAMP) AS last_ts
FROM q JOIN b USING (question_id) GROUP BY session_id, CAST(ts AS DATE)
"""
