"""Small configuration tables: ordered spelling rules and word lists.

``rule_maps`` (map_name, priority, pattern, value) and ``word_rules``
(list_name, term) are configuration, not data: a few dozen rows that the
operators turn into literal expressions (CASE chains, OR-ed substring tests)
compiled into generated code. They are read to the driver only behind an
explicit row bound, so a mis-pointed path cannot pull a large table through
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows read from a configuration table.
MAX_RULE_ROWS = 20_000


def _bounded_collect(df: DataFrame, what: str, max_rows: int) -> list:
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it is not a configuration table")
    return rows


def rule_map(rule_maps: DataFrame, map_name: str, max_rows: int = MAX_RULE_ROWS) -> list[tuple[str, str]]:
    """(pattern, value) pairs of one map, by ascending priority; repeated priorities count once."""
    df = (
        rule_maps.filter(F.col("map_name") == map_name)
        .dropDuplicates(["map_name", "priority"])
        .select("priority", "pattern", "value")
    )
    rows = _bounded_collect(df, f"rule map '{map_name}'", max_rows)
    rows = sorted(rows, key=lambda r: r["priority"])
    return [(r["pattern"], r["value"]) for r in rows]


def stored_order(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row`` giving the order rows are stored in (file path, then row).

    Uses the Parquet source's hidden ``_metadata`` columns, so it reflects the
    files rather than how Spark split them into tasks.
    """
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def word_list(word_rules: DataFrame, list_name: str, ordered: bool = False, max_rows: int = MAX_RULE_ROWS) -> list[str]:
    """Terms of one list; in stored order when ``ordered`` (else distinct, sorted)."""
    if ordered:
        df = stored_order(word_rules).filter(F.col("list_name") == list_name).select("term", "_file", "_row")
        rows = _bounded_collect(df, f"word list '{list_name}'", max_rows)
        rows = sorted(rows, key=lambda r: (r["_file"], r["_row"]))
        out: list[str] = []
        for r in rows:
            if r["term"] not in out:
                out.append(r["term"])
        return out
    df = word_rules.filter(F.col("list_name") == list_name).select("term").distinct()
    return sorted(r["term"] for r in _bounded_collect(df, f"word list '{list_name}'", max_rows))


def word_lists(word_rules: DataFrame, max_rows: int = MAX_RULE_ROWS) -> dict[str, list[str]]:
    """Every list at once (distinct terms, sorted), in one bounded read."""
    rows = _bounded_collect(word_rules.select("list_name", "term").distinct(), "word_rules", max_rows)
    out: dict[str, list[str]] = {}
    for r in rows:
        out.setdefault(r["list_name"], []).append(r["term"])
    return {k: sorted(v) for k, v in out.items()}
