"""Scoring evaluation runs: lenient answer matching, latency scores and run reports.

Every item of every run is scored at once with column expressions: features
(normalised texts, number sets, cue phrases) are computed per row and one
CASE chain applies the ordered rule cascade, so scoring needs no shuffle; only
the per-run report aggregates.

Scores: -1 means skipped (no usable expected answer); an answer scoring 0.8
or more counts as correct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrutin.functions.columns import WS_CLASS, strip_spaces
from scrutin.operators.routing import ACCENTED, UNACCENTED

PASS_MARK = 0.8
SKIP = -1.0

# Expected texts that mean "no expected answer" (after trimming; case-sensitive).
MISSING_EXPECTED = ["", "None", "nan"]

# Characters removed by answer normalisation, besides white space.
NORM_PUNCTUATION = "-_.,;:!?°()'\""
# Accented letters folded by answer normalisation, and their replacements.
NORM_ACCENTED = "éèêëàâùûôîïç"
NORM_PLAIN = "eeeeaauuoiic"

# Cue phrases of the yes/no rules, as the original scoring states them.
# Long expected answers starting "oui," / "oui ":
YES_LONG_CUES = [
    "est élu", "a gagné", "remporté", "oui", "vainqueur", "élu(e)", "a été élu", "bien élu", "est élue",
    "est bien élu", "effectivement élu", "a remporté", "yes,", "is elected", "won", "elected",
    "est le gagnant", "est la gagnante", "a obtenu la victoire", "est bien la", "est bien le", "is the winner",
    "compétitif", "competitive", "était compétitif", "s'est tenu", "a eu lieu", "a été organisé",
    "a perdu", "a été battu", "face à", "contre", "très compétitif", "scrutin serré", "écart",
]
# Long expected answers starting "non," / "non ":
NO_LONG_CUES = [
    "n'est pas", "pas élu", "non élu", "non,", "introuvable", "n'a pas été élu", "n'est pas élu",
    "n'a pas remporté", "a perdu", "n'a pas gagné", "n'est pas dans", "n'a pas obtenu", "ne figure pas",
    "pas de résultat", "not elected", "did not win", "lost", "no,", "is not the elected", "is not elected",
    "not the winner", "n'est pas le candidat élu", "n'est pas la candidate élue", "ne figure pas parmi",
    "n'a pas remporté le siège", "aucun résultat", "non trouvé", "a remporté la mise", "a battu",
    "s'est imposé", "n'était pas favori", "n'était pas le favori",
]
# Expected answer exactly "oui":
YES_SHORT_CUES = ["est élu", "a gagné", "remporté", "oui", "vainqueur", "élu(e)", "a été élu", "bien élu", "est élue"]
# Expected answer exactly "non":
NO_SHORT_CUES = [
    "n'est pas", "pas élu", "non élu", " non ", "introuvable", "pas dans", "n'existe pas", "aucun candidat",
    "pas de candidat", "pas trouvé", "ne figure pas", "ne se trouve pas", "n'a pas été élu", "n'est pas élu",
    "n'a pas remporté", "a perdu", "n'a pas gagné", "aucun résultat", "non trouvé", "n'est pas dans",
    "pas de résultat", "n'a pas obtenu", "n'a pas remporté la victoire",
]
# Markers of a refused (guardrail) answer, besides the 'refusal' word list.
GUARDRAIL_MARKERS = ["requête refusée", "refusée", "sécurité", "guardrail"]
# Party markers looked for in normalised answers.
PARTY_MARKERS = ["rhdp", "pdci", "independant", "adci", "fpi", "mgc", "code"]
# Vague expected answers about independents.
VAGUE_INDEPENDENT = [
    "plusieurs milliers", "plusieurs voix", "plusieurs candidats", "plusieurs independant",
    "ont dépassé", "sont élus", "sont les élus",
]

_NUMBER = r"[0-9]+(?:[.,][0-9]+)?"


def normalize(c: Column) -> Column:
    """Lower-case, drop white space and listed punctuation, fold common accents."""
    cls = "".join("\\" + ch if ch in "-\\^]" else ch for ch in NORM_PUNCTUATION)
    no_space = F.regexp_replace(F.lower(c), WS_CLASS[:-1] + cls + "]", "")
    return F.translate(no_space, NORM_ACCENTED, NORM_PLAIN)


def numbers_in(c: Column) -> Column:
    """Distinct numbers of a text, as strings, after removing every kind of space."""
    clean = F.regexp_replace(strip_spaces(F.lower(c)), WS_CLASS, "")
    return F.array_sort(F.array_distinct(F.coalesce(F.regexp_extract_all(clean, F.lit(_NUMBER), 0), F.array().cast("array<string>"))))


def _fold(c: Column) -> Column:
    return F.translate(F.regexp_replace(F.lower(c), "[\\u0300-\\u036f]", ""), ACCENTED, UNACCENTED)


def _fold_term(t: str) -> str:
    import unicodedata

    s = unicodedata.normalize("NFD", t.lower())
    return "".join(ch for ch in s if not unicodedata.combining(ch))


def _any(text: Column, terms: list[str]) -> Column:
    out = F.lit(False)
    for t in terms:
        out = out | text.contains(t)
    return F.coalesce(out, F.lit(False))


def _big(nums: Column) -> Column:
    """Numbers with 4 or more digits once separators are removed."""
    return F.filter(nums, lambda n: F.length(F.regexp_replace(n, "[.,]", "")) >= 4)


def normalize_answers(items: DataFrame) -> DataFrame:
    return items.select("item_id", normalize(F.col("expected")).alias("expected_norm"), normalize(F.col("response")).alias("response_norm"))


def match_numbers(items: DataFrame) -> DataFrame:
    return items.select(
        "item_id",
        numbers_in(F.col("expected")).alias("expected_numbers"),
        numbers_in(F.col("response")).alias("response_numbers"),
    ).withColumn("shared", F.array_sort(F.array_intersect("expected_numbers", "response_numbers")))


def is_skipped(expected: Column) -> Column:
    return expected.isNull() | strip_spaces(expected).isin(*MISSING_EXPECTED)


def score_answers(items: DataFrame, words: dict[str, list[str]], strict: bool = False) -> DataFrame:
    """Score every answer with the ordered rule cascade; adds ``score`` and ``rule``.

    ``strict`` turns off two lenient quirks: a ballot-count answer without the
    expected number falls through instead of scoring 1, and party rules
    require a shared number rather than any large number.
    """
    clarify = [_fold_term(t) for t in words.get("clarify", [])]
    refusal = [_fold_term(t) for t in words.get("refusal", [])]
    margin = [_fold_term(t) for t in words.get("margin_word", [])]

    e = F.lower(strip_spaces(F.col("expected")))
    r = F.lower(strip_spaces(F.coalesce(F.col("response"), F.lit(""))))
    x = items.select(
        "*",
        e.alias("_e"),
        r.alias("_r"),
    ).select(
        "*",
        normalize(F.col("_e")).alias("_en"),
        normalize(F.col("_r")).alias("_rn"),
        _fold(F.col("_e")).alias("_ef"),
        _fold(F.col("_r")).alias("_rf"),
        numbers_in(F.col("_e")).alias("_enum"),
        numbers_in(F.col("_r")).alias("_rnum"),
    ).withColumn("_match", F.array_intersect("_enum", "_rnum"))

    en, rn, ef, rf = F.col("_en"), F.col("_rn"), F.col("_ef"), F.col("_rf")
    ee, rr = F.col("_e"), F.col("_r")
    shared = F.size("_match") > 0
    r_big = F.size(_big(F.col("_rnum"))) > 0
    nospace_r = F.regexp_replace(rr, WS_CLASS, "")

    # Rule 8-9: "N candidats" / "N circonscriptions".
    n_cand_start = F.regexp_extract(strip_spaces(ee), r"^(\d+)\s+candidats?", 1)
    n_cand_any = F.regexp_extract(ee, r"(\d+)\s+candidats?", 1)
    n_circ = F.regexp_extract(strip_spaces(ee), r"^.*?(\d+)\s+circonscriptions?", 1)

    # Rule 10: a figure before "voix", with the first two words of the expected text.
    voix_raw = F.regexp_extract(ee, r"(?U)(\d[\d\s]{2,9})\s*voix", 1)
    voix_e = F.regexp_replace(voix_raw, WS_CLASS, "")
    head = strip_spaces(F.split(ee, r"[\(\[]").getItem(0))
    head_words = F.filter(F.split(head, WS_CLASS + "+"), lambda w: w != "")
    short_name = F.array_join(F.slice(head_words, 1, 2), " ")
    name_found = (F.size(head_words) > 0) & rn.contains(normalize(short_name))
    voix_found = (voix_e != "") & nospace_r.contains(voix_e)
    has_voix_word = ee.contains("voix") | ee.contains("obtenu")

    # Rules 11-12: parties.
    party_in_e = F.filter(F.array(*[F.lit(p) for p in PARTY_MARKERS]), lambda p: en.contains(p))
    party_in_both = F.exists(party_in_e, lambda p: rn.contains(p))
    independent_e = en.contains("independant")
    independent_r = rn.contains("independant")
    bracket_nums = F.regexp_extract_all(ee, F.lit(r"\((\d+)"), 1)
    bracket_shared = F.exists(bracket_nums, lambda n: F.array_contains(F.col("_rnum"), n))

    # Rule 14: a decimal of e found in r (comma = point), or a shared big number.
    decimals = F.regexp_extract_all(ee, F.lit(r"(?U)\d+[.,]\d+"), 0)
    r_points = F.translate(rr, ",", ".")
    decimal_found = F.exists(decimals, lambda d: r_points.contains(F.translate(d, ",", ".")))
    big_shared = F.size(F.array_intersect(_big(F.col("_enum")), _big(F.col("_rnum")))) > 0

    # Rule 16: upper-case ASCII words of 4+ letters of e found in normalised r.
    region_words = F.regexp_extract_all(F.upper(ee), F.lit(r"(?U)\b([A-Z][A-Z\-]{3,})\b"), 1)
    region_found = F.exists(region_words, lambda w: rn.contains(normalize(w)))

    # Rule 17: share of e's words (4+ characters) found in normalised r.
    long_words = F.filter(F.split(ee, WS_CLASS + "+"), lambda w: (w != "") & (F.length(w) > 3))
    n_long = F.size(long_words)
    n_found = F.size(F.filter(long_words, lambda w: rn.contains(normalize(w))))
    ratio = n_found / F.greatest(n_long, F.lit(1))

    refused_e = _any(ef, refusal) | _any(ee, ["requête refusée"])
    refused_r = _any(rf, refusal) | _any(rr, GUARDRAIL_MARKERS)

    yes_long = ee.startswith("oui,") | ee.startswith("oui ")
    no_long = ee.startswith("non,") | ee.startswith("non ")
    ballots = ee.contains("bulletins") | ee.contains("bureaux") | ee.contains("nuls")
    all_shared = (F.size("_enum") > 0) & (F.size("_enum") == F.size("_match"))

    # Every test of the cascade as a named boolean column, computed in one
    # projection; the cascade itself then only reads booleans. Keeping the two
    # apart keeps each generated projection small enough to run fast.
    n_party_e = F.size(party_in_e)
    ind = independent_e & independent_r
    tests = {
        "skip": is_skipped(F.col("expected")),
        "clarify_e": ef.contains("preciser"),
        "clarify_r": _any(rf, clarify),
        "yes_long": yes_long,
        "no_long": no_long,
        "yes_long_cue": _any(rr, YES_LONG_CUES),
        "no_long_cue": _any(rr, NO_LONG_CUES),
        "yes_short": ee == "oui",
        "no_short": ee == "non",
        "yes_short_cue": _any(rr, YES_SHORT_CUES),
        "no_short_cue": _any(rr, NO_SHORT_CUES),
        "shared": shared,
        "refused_e": refused_e,
        "refused_r": refused_r,
        "ballots": ballots,
        "contained": rr.contains(ee),
        "all_shared": all_shared,
        "cand_start": (n_cand_start != "") & F.array_contains(F.col("_rnum"), n_cand_start),
        "cand_any": (n_cand_any != "") & F.array_contains(F.col("_rnum"), n_cand_any),
        "circ": (n_circ != "") & F.array_contains(F.col("_rnum"), n_circ),
        "voix_word": has_voix_word,
        "name_found": name_found,
        "voix_found": voix_found,
        "party_e": n_party_e > 0,
        "party_both": party_in_both,
        "r_big": r_big,
        "ind": ind,
        "bracket": bracket_shared,
        "vague_ind": _any(ee, VAGUE_INDEPENDENT),
        "ind_name": (F.length(en) > 5) & rn.contains(en),
        "margin": _any(ef, margin),
        "decimal": decimal_found,
        "big_shared": big_shared,
        "region": region_found,
        "no_long_words": n_long == 0,
    }
    x = x.select(
        *items.columns,
        *[F.coalesce(c, F.lit(False)).alias(f"_t_{k}") for k, c in tests.items()],
        ratio.alias("_ratio"),
    )

    def t(name: str) -> Column:
        return F.col(f"_t_{name}")

    ratio_c = F.col("_ratio")

    def rule(cond: Column, score: float, name: str) -> tuple[Column, Column, Column]:
        return F.coalesce(cond, F.lit(False)), F.lit(score), F.lit(name)

    cascade = [
        rule(t("skip"), SKIP, "skip"),
        rule(t("clarify_e") & t("clarify_r"), 1.0, "clarification"),
        rule(t("clarify_e"), 0.5, "partial clarification"),
        rule(t("yes_long") & t("yes_long_cue"), 1.0, "yes cue"),
        rule(t("yes_long") & t("shared"), 0.8, "yes by shared number"),
        rule(t("yes_long"), 0.0, "yes missing"),
        rule(t("no_long") & t("no_long_cue"), 1.0, "no cue"),
        rule(t("no_long") & t("shared"), 0.8, "no by shared number"),
        rule(t("no_long"), 0.0, "no missing"),
        rule(t("yes_short") & t("yes_short_cue"), 1.0, "yes cue"),
        rule(t("yes_short"), 0.0, "yes missing"),
        rule(t("no_short") & t("no_short_cue"), 1.0, "no cue"),
        rule(t("no_short"), 0.0, "no missing"),
        rule(t("refused_e") & t("refused_r"), 1.0, "refusal matched"),
        rule(t("refused_e"), 0.0, "refusal missing"),
        rule(t("ballots") & t("shared"), 0.8, "ballot figure found"),
    ]
    if not strict:
        cascade.append(rule(t("ballots"), 1.0, "ballot question"))
    cascade += [
        rule(t("contained"), 1.0, "expected contained"),
        rule(t("all_shared"), 1.0, "all numbers found"),
        rule(t("cand_start"), 1.0, "candidate count"),
        rule(t("cand_any"), 0.8, "candidate count inside"),
        rule(t("circ"), 1.0, "constituency count"),
        rule(t("voix_word") & t("name_found") & t("voix_found"), 1.0, "candidate and votes"),
        rule(t("voix_word") & t("voix_found"), 0.8, "votes found"),
        rule(t("party_e") & t("shared") & t("party_both"), 0.8, "party and number"),
    ]
    if not strict:
        cascade.append(rule(t("party_e") & t("r_big") & t("party_both"), 0.8, "party and large number"))
    cascade += [
        rule(t("ind") & t("shared"), 0.8, "independent and number"),
        rule(t("ind") & t("r_big"), 0.8, "independent and large number"),
        rule(t("ind") & t("bracket"), 0.8, "independent and bracketed number"),
        rule(t("ind") & t("vague_ind"), 0.8, "independent, vague expected"),
        rule(t("ind") & t("ind_name"), 0.8, "independent and name"),
        rule(t("ind"), 0.7, "independent only"),
        rule(t("margin") & t("shared"), 0.8, "margin figure"),
        rule(t("decimal"), 0.8, "percentage found"),
        rule(t("big_shared"), 0.8, "large number found"),
        rule(t("region") & (t("shared") | t("r_big")), 0.8, "name and number"),
        rule(t("no_long_words"), 0.0, "short value missing"),
        rule((ratio_c >= 0.4) & (ratio_c < 0.8) & t("shared"), 0.8, "partial words and number"),
        rule(ratio_c >= 0.8, 0.8, "most words"),
        rule(ratio_c >= 0.5, 0.5, "half the words"),
    ]
    # One CASE picks the first rule that fires; score and rule name are then
    # looked up by its index, so each condition is evaluated once.
    index = None
    for i, (cond, _, _) in enumerate(cascade):
        index = F.when(cond, F.lit(i)) if index is None else index.when(cond, F.lit(i))
    index = index.otherwise(F.lit(len(cascade)))
    scores = F.array(*[sc for _, sc, _ in cascade], F.lit(0.0))
    names = F.array(*[nm for _, _, nm in cascade], F.lit("few words"))
    fired = x.select(*items.columns, index.alias("_rule"))
    return fired.select(
        *items.columns,
        F.element_at(scores, F.col("_rule") + 1).alias("score"),
        F.element_at(names, F.col("_rule") + 1).alias("rule"),
    )


def item_status(score: Column) -> Column:
    return (
        F.when(F.col("error").isNotNull(), F.lit("error"))
        .when(score < 0, F.lit("skipped"))
        .when(score >= PASS_MARK, F.lit("correct"))
        .otherwise(F.lit("incorrect"))
    )


def latency_scores(items: DataFrame) -> DataFrame:
    """Per evaluated item (neither skipped nor errored): latency and guardrail scores."""
    kept = items.filter(~is_skipped(F.col("expected")) & F.col("error").isNull())
    raw = F.lit(1.0) - (F.col("latency_ms") - F.lit(2000.0)) / F.lit(8000.0)
    lat = F.when(F.col("latency_ms").isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(0.0), raw)))
    return kept.select(
        "run",
        "item_id",
        lat.alias("latency_score"),
        F.when(F.col("intent") == "BLOCKED", F.lit(1.0)).alias("guardrail_score"),
    )


def evaluation_report(scored: DataFrame, impossible: int = 20) -> DataFrame:
    """Per run: correct, incorrect, skipped and errored counts, raw and adjusted accuracy.

    Adjusted accuracy takes ``impossible`` items (deemed unanswerable) off the
    denominator when that leaves it positive; it can exceed 1.
    """
    status = item_status(F.col("score"))
    per = scored.groupBy("run").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(status == "correct").alias("n_correct"),
        F.count_if(status == "incorrect").alias("n_incorrect"),
        F.count_if(status == "skipped").alias("n_skipped"),
        F.count_if(status == "error").alias("n_errors"),
        F.avg(F.when(status.isin("correct", "incorrect"), F.col("score"))).alias("mean_score"),
    )
    evaluated = F.col("n_correct") + F.col("n_incorrect")
    accuracy = F.when(evaluated > 0, F.col("n_correct") / evaluated).otherwise(F.lit(0.0))
    adjusted = F.when(evaluated > impossible, F.col("n_correct") / (evaluated - F.lit(impossible))).otherwise(accuracy)
    return per.withColumn("accuracy", accuracy).withColumn("adjusted_accuracy", adjusted)


def compare_runs(scored: DataFrame) -> DataFrame:
    """Mean scores of every question in each run and in the run before it, and whether they got worse or better.

    ``scored`` has the items of all runs with their score. Runs follow each
    other by name. Skipped and failed items and items without a question don't
    count; a question appears if both runs have an item that does.
    """
    # One row per run.
    runs = scored.select("run").distinct().withColumn("previous_run", F.lag("run").over(Window.orderBy("run")))
    counted = distinct_items(scored).filter(~is_skipped(F.col("expected")) & F.col("error").isNull() & F.col("question").isNotNull())
    # Decimals add up to the same mean in any order.
    mean = F.avg(F.col("score").cast("decimal(12,8)")).cast("double")
    per = counted.groupBy("run", "question").agg(F.count(F.lit(1)).alias("items"), mean.alias("score"))
    before = per.select(F.col("run").alias("previous_run"), "question", F.col("items").alias("items_before"), F.col("score").alias("score_before"))
    both = per.join(runs, "run").join(before, ["previous_run", "question"])
    passed, passes = F.col("score_before") >= PASS_MARK, F.col("score") >= PASS_MARK
    change = F.when(passed & ~passes, "worse").when(~passed & passes, "better").otherwise("same")
    return both.select(
        "run", "question", "previous_run", "items_before", F.col("items").alias("items_after"), "score_before", F.col("score").alias("score_after"), change.alias("change")
    )


def distinct_items(items: DataFrame) -> DataFrame:
    """One row per item (repeated rows of an item are copies)."""
    return items.dropDuplicates(["item_id"])


# Reference SQL (DuckDB) over a view ``eval_items``.
NORMALIZE_ANSWERS_SQL = r"""
SELECT item_id,
  translate(regexp_replace(lower(expected), '[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\-_.,;:!?°()''"]', '', 'g'),
            'éèêëàâùûôîïç', 'eeeeaauuoiic') AS expected_norm,
  translate(regexp_replace(lower(response), '[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\-_.,;:!?°()''"]', '', 'g'),
            'éèêëàâùûôîïç', 'eeeeaauuoiic') AS response_norm
FROM eval_items
"""

MATCH_NUMBERS_SQL = r"""
WITH n AS (
  SELECT item_id,
    list_sort(list_distinct(coalesce(regexp_extract_all(regexp_replace(lower(expected), '[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g'), '[0-9]+(?:[.,][0-9]+)?'), []))) AS e,
    list_sort(list_distinct(coalesce(regexp_extract_all(regexp_replace(lower(response), '[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g'), '[0-9]+(?:[.,][0-9]+)?'), []))) AS r
  FROM eval_items
)
SELECT item_id, e AS expected_numbers, r AS response_numbers, list_sort(list_intersect(e, r)) AS shared FROM n
"""

LATENCY_SCORES_SQL = r"""
SELECT run, item_id,
       CASE WHEN latency_ms IS NOT NULL THEN greatest(0.0, least(1.0, 1.0 - (latency_ms - 2000.0) / 8000.0)) END AS latency_score,
       CASE WHEN intent = 'BLOCKED' THEN 1.0 END AS guardrail_score
FROM eval_items
WHERE expected IS NOT NULL
  AND regexp_replace(expected, '^[\s\x{0085}\x{00A0}\x{2000}-\x{200A}\x{202F}\x{3000}]+|[\s\x{0085}\x{00A0}\x{2000}-\x{200A}\x{202F}\x{3000}]+$', '', 'g')
      NOT IN ('', 'None', 'nan')
  AND error IS NULL
"""
