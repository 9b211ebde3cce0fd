"""Routing a question log: aliases, blocked phrases, locations, spelling, intents.

The answering app routes one question at a time. Here the same rules run
over a whole log as column expressions, so a day of questions is one job:

* word lists and ordered alias rules are small configuration, compiled into
  CASE chains and OR-ed substring tests (generated code, no Python per row);
* place keywords come from the data (constituency names) and grow with it, so
  they are matched with an exact n-gram equi-join instead of a literal list;
* spelling suggestions score distinct question words against keywords with a
  longest-common-subsequence similarity, after exact length and edit-distance
  prefilters that cannot drop a match above the cutoff.

A question is identified by ``question_id``; repeated log rows count once.
"""

from __future__ import annotations

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrutin.functions.columns import LETTER_CLASS, WS_CLASS, contains_any, strip_spaces

# Precomposed lower-case Latin letters and the base letter each folds to.
ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
UNACCENTED = "aaaaaaceeeeiiiinooooouuuuyy"

INTENTS = ["BLOCKED", "GREETING", "AMBIGUOUS", "SQL", "RAG", "UNRESOLVED"]


def fold_text(c: Column) -> Column:
    """Lower-case, drop accents (precomposed and combining), collapse white space, trim."""
    low = F.lower(c)
    no_marks = F.regexp_replace(low, "[\\u0300-\\u036f]", "")
    folded = F.translate(no_marks, ACCENTED, UNACCENTED)
    return strip_spaces(F.regexp_replace(folded, WS_CLASS + "+", " "))


def distinct_questions(log: DataFrame) -> DataFrame:
    """One row per question_id (repeated log rows are copies)."""
    return log.dropDuplicates(["question_id"])


def _java_quote(term: str) -> str:
    """Quote a literal for a Java regular expression."""
    return "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def _java_word(term: str, flags: str = "U") -> str:
    return f"(?{flags})\\b" + _java_quote(term) + "\\b"


def _replacement(value: str) -> str:
    """Escape a literal for the replacement side of ``regexp_replace``."""
    return value.replace("\\", "\\\\").replace("$", "\\$")


# ---------------------------------------------------------------------------
# Blocked phrases
# ---------------------------------------------------------------------------


def first_matching_term(text: Column, terms: list[str]) -> Column:
    """The smallest (binary order) term that is a substring of ``text``; NULL if none."""
    out = F.lit(None).cast("string")
    for t in sorted(set(terms), reverse=True):
        out = F.when(text.contains(t), F.lit(t)).otherwise(out)
    return out


def flag_blocked(log: DataFrame, blocked_terms: list[str]) -> DataFrame:
    """Flag questions containing a blocked instruction phrase (inside words too)."""
    q = distinct_questions(log)
    matched = first_matching_term(F.lower("question"), blocked_terms)
    return q.select("question_id", matched.alias("matched_term")).select(
        "question_id", F.col("matched_term").isNotNull().alias("blocked"), "matched_term"
    )


# ---------------------------------------------------------------------------
# Aliases
# ---------------------------------------------------------------------------


def expand_aliases_column(question: Column, aliases: list[tuple[str, str]]) -> Column:
    """Expand the first alias (in rule order) found as a whole word; only that one.

    Every whole-word occurrence of that alias, in any case, becomes the full
    name. Other aliases are left alone even if present.
    """
    low = F.lower(question)
    out = question
    for alias, value in reversed(aliases):
        # The substring test is cheap and rules out most questions before the word-boundary regex.
        found = F.coalesce(low.contains(alias) & low.rlike(_java_word(alias)), F.lit(False))
        out = F.when(found, F.regexp_replace(question, _java_word(alias, "iU"), _replacement(value))).otherwise(out)
    return out


def expand_aliases(log: DataFrame, aliases: list[tuple[str, str]]) -> DataFrame:
    q = distinct_questions(log)
    return q.select("question_id", "question", expand_aliases_column(F.col("question"), aliases).alias("clean_question"))


# ---------------------------------------------------------------------------
# Place keywords and locations
# ---------------------------------------------------------------------------

_HYPHEN_RUN = f"[{LETTER_CLASS}]+(?:-[{LETTER_CLASS}]+)+"
_WORD5 = f"[{LETTER_CLASS}]{{5,}}"


def place_keywords(names: DataFrame, stopwords: list[str], col: str = "nom_circ") -> DataFrame:
    """Distinctive keywords of constituency names (hyphenated compounds glued, words of 5+ letters)."""
    low = F.translate(F.lower(F.col(col)), "·'", "  ")
    glued = F.transform(F.regexp_extract_all(low, F.lit(_HYPHEN_RUN), 0), lambda s: F.regexp_replace(s, "-", ""))
    words = F.regexp_extract_all(F.regexp_replace(low, "-", " "), F.lit(_WORD5), 0)
    cands = F.array_union(F.filter(glued, lambda s: F.length(s) >= 5), words)
    kw = names.filter(F.col(col).isNotNull()).select(F.explode(cands).alias("keyword")).distinct()
    if stopwords:
        kw = kw.filter(~F.col("keyword").isin(*stopwords))
    return kw


def keyword_hits(texts: DataFrame, keywords: DataFrame, id_col: str = "question_id", text_col: str = "q") -> DataFrame:
    """(id, keyword) pairs where a keyword of 5+ characters is a substring of the text.

    Exact: every position of a text is equi-joined to the keywords that start
    with its five characters, then compared with the whole keyword. A text is
    cut into overlapping pieces first and a position carries no more than the
    longest keyword, so cost grows with a text's length and not its square.
    """
    kw = keywords.filter(F.length("keyword") >= 5).select("keyword", F.substring("keyword", 1, 5).alias("gram"))
    longest = kw.agg(F.max(F.length("keyword"))).first()[0] or 5
    size = max(256, longest)
    cut = texts.select(id_col, F.regexp_extract_all(text_col, F.lit(f"(?s).{{1,{size}}}"), 0).alias("_cut"))
    overlap = lambda i: F.coalesce(F.substring(F.get("_cut", i + 1), 1, longest - 1), F.lit(""))
    pieces = cut.select(id_col, F.explode(F.transform("_cut", lambda c, i: F.concat(c, overlap(i)))).alias("_piece")).filter(F.length("_piece") >= 5)
    starts = F.sequence(F.lit(1), F.least(F.lit(size), F.length("_piece") - 4))
    windows = pieces.select(id_col, F.explode(F.transform(starts, lambda p: F.substring(F.col("_piece"), p, F.lit(longest)))).alias("_at"))
    hits = windows.withColumn("gram", F.substring("_at", 1, 5)).join(kw, "gram").filter(F.col("_at").startswith(F.col("keyword")))
    return hits.select(id_col, "keyword").distinct()


def location_flags(
    texts: DataFrame,
    aliases: list[tuple[str, str]],
    regions: list[str],
    words: dict[str, list[str]],
    keywords: DataFrame,
    id_col: str = "question_id",
    text_col: str = "question",
) -> DataFrame:
    """(id, has_location) by the location rules; see :func:`detect_locations`."""
    q = F.lower(F.col(text_col))
    literal_terms = [a for a, _ in aliases] + [r.lower() for r in regions] + list(words.get("geo_word", []))
    by_literal = contains_any(q, literal_terms)
    number_word = F.coalesce(q.rlike(r"(?U)\b\d{1,3}\b"), F.lit(False)) & contains_any(q, list(words.get("constituency_word", [])))
    a_number = F.coalesce(q.rlike(r"(?U)à\s+\d{1,3}\b"), F.lit(False))
    preps = words.get("preposition", [])
    if preps:
        prep_re = r"(?U)\b(?:" + "|".join(_java_quote(p) for p in sorted(preps, key=len, reverse=True)) + r")\s+[A-ZÀ-Ü][a-zA-ZÀ-ÿ\-]{3,}"
        by_prep = F.coalesce(F.col(text_col).rlike(prep_re), F.lit(False))
    else:
        by_prep = F.lit(False)
    base = texts.select(id_col, text_col, (by_literal | number_word | a_number | by_prep).alias("_rule"), q.alias("_q"))
    hit_ids = keyword_hits(base.select(id_col, F.col("_q").alias("q")), keywords, id_col, "q").select(id_col).distinct()
    hit_ids = hit_ids.withColumn("_kw", F.lit(True))
    out = base.join(hit_ids, id_col, "left")
    return out.select(id_col, (F.col("_rule") | F.coalesce(F.col("_kw"), F.lit(False))).alias("has_location"))


def detect_locations(
    log: DataFrame,
    aliases: list[tuple[str, str]],
    regions: list[str],
    words: dict[str, list[str]],
    keywords: DataFrame,
) -> DataFrame:
    """Flag questions that mention a location.

    True on any of: an alias, a region name, a geographic word or a place
    keyword as a substring of the lower-cased question; a 1-3 digit number
    with a constituency word; 'à' then a 1-3 digit number; a preposition then
    a capitalised word of 4+ letters in the original question.
    """
    return location_flags(distinct_questions(log), aliases, regions, words, keywords)


# ---------------------------------------------------------------------------
# Spelling suggestions
# ---------------------------------------------------------------------------

def lcs_length(a: str, b: str) -> int:
    """Longest-common-subsequence length, bit-parallel over the positions of ``b``.

    Each character of ``a`` updates one bit vector with an addition and a few
    masks (the classic bit-vector LCS recurrence), so a pair costs
    ``len(a)`` word operations instead of ``len(a) * len(b)`` cell updates.
    """
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for j, ch in enumerate(b):
        masks[ch] = masks.get(ch, 0) | (1 << j)
    full = (1 << len(b)) - 1
    v = full
    for ch in a:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(b) - bin(v).count("1")


def _lcs_column(a: Column, b: Column) -> Column:
    """LCS length of two string columns, in Arrow batches (only for pairs that passed the exact filters)."""
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("int")
    def lcs(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([lcs_length(p or "", q or "") for p, q in zip(x, y)], dtype="int32")

    return lcs(a, b)


# Pairs that may meet in one task through one letter pair or length.
MEETING_PAIRS = 4_000_000


def _letter_pairs(df: DataFrame, col: str) -> DataFrame:
    """(col, g) for every letter pair of ``col``; a repeated one counts as ``ab1``, ``ab2``, ..."""
    pairs = F.transform(F.sequence(F.lit(1), F.length(col) - 1), lambda i: F.substring(F.col(col), i, 2))
    seen = lambda g, i: F.size(F.filter(F.slice(F.col("_g"), F.lit(1), i + 1), lambda o: o == g))
    numbered = F.transform("_g", lambda g, i: F.concat(g, seen(g, i).cast("string")))
    return df.withColumn("_g", pairs).select(*df.columns, F.explode(numbered).alias("g"))


def _rarest(df: DataFrame, col: str, weight: DataFrame, shared: Column) -> DataFrame:
    """The rarest letter pairs of ``col``: all but as many as ``shared`` less one.

    Strings with ``shared`` letter pairs in common have one among these.
    """
    grams = _letter_pairs(df.withColumn("_need", shared), col).join(weight, "g")
    ranked = F.array_sort(F.collect_list(F.struct("n", "g")))
    first = grams.groupBy(col, "_need").agg(ranked.alias("_r"))
    return first.select(col, F.explode(F.slice("_r", F.lit(1), F.greatest(F.size("_r") - F.col("_need") + 1, F.lit(0)))["g"]).alias("g"))


def _meet(words: DataFrame, keywords: DataFrame, key: str) -> DataFrame:
    """Join on ``key``; a key that many words and keywords share is spread over several tasks."""
    sizes = words.groupBy(key).agg(F.count(F.lit(1)).alias("_nw")).join(keywords.groupBy(key).agg(F.count(F.lit(1)).alias("_nk")), key)
    sizes = sizes.select(key, F.ceil(F.col("_nw") * F.col("_nk") / MEETING_PAIRS).cast("int").alias("_parts"))
    some = words.join(sizes, key).withColumn("_part", F.pmod(F.xxhash64("w"), F.col("_parts")).cast("int")).drop("_parts")
    every = keywords.join(sizes, key).withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")
    return some.join(every, [key, "_part"])


def best_keyword_per_word(words: DataFrame, keywords: DataFrame, cutoff: float = 75.0) -> DataFrame:
    """For each distinct word, the keyword with the highest similarity >= cutoff (first in sorted order on ties).

    similarity = 200 * LCS / (len w + len k). A pair reaching the cutoff has
    LCS >= L = ceil(cutoff * (lw + lk) / 200), hence at least 3L - lw - lk - 1
    letter pairs in common (each of the lw + lk - 2L skipped characters
    breaks at most one run of the common subsequence), a length ratio of at
    least cutoff / (200 - cutoff), and a Levenshtein distance of at most
    lw + lk - 2L. Strings that must share letter pairs are indexed by their
    rarest ones only and meet through these; the others,
    short strings at the usual cutoffs, meet by length. Only the survivors get
    the exact LCS.
    """
    ratio = cutoff / (200.0 - cutoff)
    w = words.select("w").distinct().filter(F.length("w") >= 2)
    k = keywords.select(F.col("keyword").alias("k")).distinct().filter(F.length("k") >= 2)
    shared = lambda a, b: F.lit(3) * F.ceil(F.lit(cutoff) * (a + b) / F.lit(200.0)) - a - b - F.lit(1)
    partners = lambda n: F.sequence(F.ceil(n * F.lit(ratio)).cast("int"), F.floor(n / F.lit(ratio)).cast("int"))
    lw, lk = F.length("w"), F.length("k")
    near = F.levenshtein("w", "k") <= lw + lk - F.lit(2) * F.ceil(F.lit(cutoff) * (lw + lk) / F.lit(200.0))

    apart = w.withColumn("lk", F.explode(partners(lw))).filter(shared(lw, F.col("lk")) < 1)
    by_length = _meet(apart, k.withColumn("lk", lk), "lk")

    # The fewest letter pairs that a string shares with any partner it must share some with.
    fewest = lambda n: F.array_min(F.filter(F.transform(partners(n), lambda m: shared(n, m)), lambda c: c >= 1))
    rarity = _letter_pairs(w, "w").select("g").unionByName(_letter_pairs(k, "k").select("g")).groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    indexed = lambda df, col: _rarest(df.filter(fewest(F.length(col)).isNotNull()), col, rarity, fewest(F.length(col)))
    by_pair = _meet(indexed(w, "w"), indexed(k, "k"), "g")

    met = by_length.select("w", "k").unionByName(by_pair.select("w", "k")).filter((F.least(lw, lk) >= F.greatest(lw, lk) * F.lit(ratio)) & near)
    return _best_by_lcs(met.distinct().withColumns({"lw": lw, "lk": lk}), cutoff)


def _best_by_lcs(pairs: DataFrame, cutoff: float) -> DataFrame:
    """Exact LCS similarity for candidate pairs; the best keyword per word (ties: smallest keyword)."""
    scored = pairs.withColumn("score", F.lit(200.0) * _lcs_column(F.col("w"), F.col("k")) / (F.col("lw") + F.col("lk")))
    scored = scored.filter(F.col("score") >= F.lit(cutoff))
    best = scored.groupBy("w").agg(F.min(F.struct((-F.col("score")).alias("s"), F.col("k").alias("k"))).alias("b"))
    return best.select("w", F.col("b.k").alias("keyword"), (-F.col("b.s")).alias("score"))


def suggest_places(
    log: DataFrame, aliases: list[tuple[str, str]], keywords: DataFrame, cutoff: float = 75.0
) -> DataFrame:
    """Suggest a place keyword for a misspelled place in each question.

    No suggestion when an alias or a keyword already occurs in the question.
    Otherwise the first word (5+ letters once non-letters are removed) whose
    best keyword exists and differs from it gives the suggestion.
    """
    q = distinct_questions(log).select("question_id", F.lower("question").alias("q"))
    has_alias = contains_any(F.col("q"), [a for a, _ in aliases])
    kw_hit = keyword_hits(q, keywords).select("question_id").distinct().withColumn("_kw", F.lit(True))
    base = q.join(kw_hit, "question_id", "left").withColumn("_skip", has_alias | F.coalesce("_kw", F.lit(False)))
    pieces = base.filter(~F.col("_skip")).select(
        "question_id", F.posexplode(F.split(F.coalesce("q", F.lit("")), WS_CLASS + "+")).alias("pos", "piece")
    )
    words = pieces.filter(F.length("piece") >= 5).select(
        "question_id", "pos", F.regexp_replace("piece", f"[^{LETTER_CLASS}]", "").alias("w")
    ).filter(F.length("w") >= 5)
    # Words and keywords are each used twice (sized, then paired); compute them once.
    words = words.persist(StorageLevel.MEMORY_AND_DISK)
    best = best_keyword_per_word(words, keywords.persist(StorageLevel.MEMORY_AND_DISK), cutoff)
    cand = words.join(best, "w").filter(F.col("keyword") != F.col("w"))
    first = cand.groupBy("question_id").agg(F.min(F.struct("pos", "keyword", "score")).alias("f"))
    return base.select("question_id").join(first, "question_id", "left").select(
        "question_id", F.col("f.keyword").alias("suggestion"), F.col("f.score").alias("score")
    )


# ---------------------------------------------------------------------------
# Ambiguity and intents (rules over accent-folded text)
# ---------------------------------------------------------------------------


def ambiguity_flag(text: Column, words: dict[str, list[str]], regions: list[str]) -> Column:
    """Too vague to answer without asking which constituency or region is meant.

    In order: a listed vague question (ignoring a trailing '?') -> true; a
    precision word -> false; 'résultat(s) dans (la) région' -> false; a bare
    region name in at most 4 words -> true; at most 2 words -> true.
    """
    qn = fold_text(text)
    bare = strip_spaces(F.regexp_replace(qn, r"\?+$", ""))
    vague_terms = sorted({fold_term(v).rstrip("?").strip() for v in words.get("vague_question", [])})
    is_vague = bare.isin(*vague_terms) if vague_terms else F.lit(False)
    precise = contains_any(qn, [fold_term(p) for p in words.get("precision", [])])
    region_phrase = F.coalesce(qn.rlike(r"resultats?\s+dans\s+(la\s+)?region"), F.lit(False))
    cleaned = F.regexp_replace(qn, r"resultats?\s*(pour|de|en|sur)?\s*", "")
    cleaned = F.regexp_replace(cleaned, r"(la\s+)?(region\s+)?(de\s+)?", "")
    cleaned = strip_spaces(F.regexp_replace(cleaned, r"\?", ""))
    n_words = F.size(F.split(qn, " "))
    region_names = sorted({fold_term(r) for r in regions})
    bare_region = (cleaned.isin(*region_names) if region_names else F.lit(False)) & (n_words <= 4)
    return F.coalesce(
        F.when(is_vague, True)
        .when(precise, False)
        .when(region_phrase, False)
        .when(bare_region, True)
        .when(n_words <= 2, True)
        .otherwise(False),
        F.lit(False),
    )


def fold_term(term: str) -> str:
    """Python twin of :func:`fold_text` for configuration terms."""
    import unicodedata

    t = unicodedata.normalize("NFD", term.lower())
    t = "".join(ch for ch in t if not unicodedata.combining(ch))
    return " ".join(t.split())


def flag_ambiguous(log: DataFrame, words: dict[str, list[str]], regions: list[str], text_col: str = "question") -> DataFrame:
    q = distinct_questions(log)
    return q.select("question_id", ambiguity_flag(F.col(text_col), words, regions).alias("ambiguous"))


def _any_word(text: Column, terms: list[str]) -> Column:
    if not terms:
        return F.lit(False)
    pat = r"(?U)\b(?:" + "|".join(_java_quote(fold_term(t)) for t in sorted(terms, key=len, reverse=True)) + r")\b"
    return F.coalesce(text.rlike(pat), F.lit(False))


def intent_column(text: Column, words: dict[str, list[str]], has_location: Column) -> Column:
    """The ordered intent cascade over accent-folded text.

    blocked phrase -> BLOCKED; greeting word -> GREETING; destructive verb ->
    BLOCKED; winner word without a location, or a vague opening -> AMBIGUOUS;
    numeric-question word -> SQL; explanation word -> RAG; else UNRESOLVED
    (left to a fallback classifier).
    """
    qn = fold_text(text)
    folded = {k: [fold_term(t) for t in v] for k, v in words.items()}
    openings = folded.get("vague_opening", [])
    bare = strip_spaces(F.regexp_replace(qn, r"\?+$", ""))
    opening = F.lit(False)
    for v in openings:
        opening = opening | (bare == v) | bare.startswith(v)
    return (
        F.when(contains_any(qn, folded.get("blocked", [])), F.lit("BLOCKED"))
        .when(_any_word(qn, folded.get("greeting", [])), F.lit("GREETING"))
        .when(contains_any(qn, folded.get("destructive", [])), F.lit("BLOCKED"))
        .when(contains_any(qn, folded.get("winner_word", [])) & ~F.coalesce(has_location, F.lit(False)), F.lit("AMBIGUOUS"))
        .when(F.coalesce(opening, F.lit(False)), F.lit("AMBIGUOUS"))
        .when(contains_any(qn, folded.get("numeric", [])), F.lit("SQL"))
        .when(contains_any(qn, folded.get("explain", [])), F.lit("RAG"))
        .otherwise(F.lit("UNRESOLVED"))
    )


def classify_intents(
    log: DataFrame,
    aliases: list[tuple[str, str]],
    regions: list[str],
    words: dict[str, list[str]],
    keywords: DataFrame,
) -> DataFrame:
    """Label every question BLOCKED, GREETING, AMBIGUOUS, SQL, RAG or UNRESOLVED."""
    q = distinct_questions(log)
    loc = location_flags(q, aliases, regions, words, keywords)
    return q.join(loc, "question_id").select(
        "question_id", "question", intent_column(F.col("question"), words, F.col("has_location")).alias("intent")
    )


def route_question_log(
    log: DataFrame,
    aliases: list[tuple[str, str]],
    regions: list[str],
    words: dict[str, list[str]],
    keywords: DataFrame,
) -> DataFrame:
    """Expand aliases, classify the cleaned question, then let ambiguity override.

    Ambiguity replaces every label except BLOCKED and GREETING. ``route`` is
    the final label; ``intent`` the cascade's label before the override.
    """
    q = distinct_questions(log).select(
        "question_id", "ts", "session_id", "question", expand_aliases_column(F.col("question"), aliases).alias("clean_question")
    )
    loc = location_flags(q, aliases, regions, words, keywords, text_col="clean_question")
    out = q.join(loc, "question_id")
    intent = intent_column(F.col("clean_question"), words, F.col("has_location"))
    out = out.withColumn("intent", intent).withColumn("ambiguous", ambiguity_flag(F.col("clean_question"), words, regions))
    route = F.when(F.col("intent").isin("BLOCKED", "GREETING"), F.col("intent")).when(F.col("ambiguous"), F.lit("AMBIGUOUS")).otherwise(F.col("intent"))
    return out.select(
        "question_id", "ts", "session_id", "question", "clean_question", "has_location", "intent", "ambiguous", route.alias("route")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named like the tables.
# ---------------------------------------------------------------------------

FLAG_BLOCKED_SQL = """
WITH q AS (SELECT DISTINCT ON (question_id) question_id, question FROM question_log),
t AS (SELECT DISTINCT term FROM word_rules WHERE list_name = 'blocked')
SELECT q.question_id, min(t.term) IS NOT NULL AS blocked, min(t.term) AS matched_term
FROM q LEFT JOIN t ON contains(lower(q.question), t.term) GROUP BY q.question_id
"""

PLACE_KEYWORDS_SQL_BODY = """
n AS (
  SELECT replace(replace(lower(nom_circ), '·', ' '), chr(39), ' ') AS s
  FROM (SELECT DISTINCT max(nom_circ) AS nom_circ FROM results_flat GROUP BY code_circ) WHERE nom_circ IS NOT NULL
),
g AS (SELECT replace(unnest(regexp_extract_all(s, '[a-zA-ZÀ-ÿ]+(?:-[a-zA-ZÀ-ÿ]+)+')), '-', '') AS k FROM n),
w AS (SELECT unnest(regexp_extract_all(replace(s, '-', ' '), '[a-zA-ZÀ-ÿ]{5,}')) AS k FROM n),
kw AS (
  SELECT DISTINCT k AS keyword FROM (SELECT k FROM g WHERE length(k) >= 5 UNION ALL SELECT k FROM w)
  WHERE k NOT IN (SELECT term FROM word_rules WHERE list_name = 'stopword')
)
"""

PLACE_KEYWORDS_SQL = "WITH " + PLACE_KEYWORDS_SQL_BODY + " SELECT keyword FROM kw"

# Word edges for RE2, whose \b only knows ASCII word characters.
_L = r"(?:^|[^\pL\pN_])"
_R = r"(?:$|[^\pL\pN_])"
_SP = r"[\s\x{00A0}\x{202F}]"

DETECT_LOCATIONS_SQL = (
    "WITH "
    + PLACE_KEYWORDS_SQL_BODY
    + r""",
q AS (SELECT DISTINCT ON (question_id) question_id, question, lower(question) AS l FROM question_log),
lit AS (
  SELECT pattern AS t FROM rule_maps WHERE map_name = 'alias'
  UNION SELECT lower(value) FROM rule_maps WHERE map_name = 'region'
  UNION SELECT term FROM word_rules WHERE list_name = 'geo_word'
  UNION SELECT keyword FROM kw
),
cw AS (SELECT term FROM word_rules WHERE list_name = 'constituency_word'),
pr AS (SELECT string_agg(term, '|' ORDER BY length(term) DESC, term) AS alt FROM word_rules WHERE list_name = 'preposition')
SELECT question_id, coalesce(
     (SELECT bool_or(contains(q.l, lit.t)) FROM lit)
  OR (regexp_matches(q.l, '@L[0-9]{1,3}@R') AND (SELECT bool_or(contains(q.l, cw.term)) FROM cw))
  OR regexp_matches(q.l, 'à@SP+[0-9]{1,3}@R')
  OR regexp_matches(q.question, '@L(?:' || (SELECT alt FROM pr) || ')@SP+[A-ZÀ-Ü][a-zA-ZÀ-ÿ\-]{3,}'),
  false) AS has_location
FROM q
""".replace("@L", _L).replace("@R", _R).replace("@SP", _SP)
)
