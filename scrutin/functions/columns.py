"""Column expressions shared by the operators.

Everything here builds JVM-side expressions from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters as the place rules define them: ASCII letters and the Latin-1
# supplement block U+00C0..U+00FF (which also holds × and ÷, as in the rules).
LETTER_CLASS = "a-zA-ZÀ-ÿ"

# White-space characters as Python's str.strip() sees them (ASCII controls,
# the separators U+001C..U+001F, next line, no-break, narrow no-break and the
# other Unicode spaces).
WHITESPACE_CHARS = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a Java regular-expression character class (no Unicode flag needed).
WS_CLASS = r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
ANY_SPACE = WS_CLASS


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, digits: int = 2) -> Column:
    """Round a double half away from zero.

    Scaling first and rounding to an integer keeps the result stable on
    binary ties (``round(1.005, 2)`` style inputs) and matches the SQL engines
    the results are checked against.
    """
    scale = float(10**digits)
    return F.round(col_or_name(c) * F.lit(scale), 0) / F.lit(scale)


def ratio_pct(num: Column | str, den: Column | str) -> Column:
    """100 * num / den as a double, NULL when den is 0 or NULL."""
    den_c = col_or_name(den)
    return F.when(den_c != 0, F.lit(100.0) * col_or_name(num).cast("double") / den_c.cast("double"))


def turnout(votants: Column | str, inscrits: Column | str, digits: int | None = 2) -> Column:
    """Turnout in percent, rounded half away from zero; NULL without registered voters."""
    raw = ratio_pct(votants, inscrits)
    return raw if digits is None else round_half_away(raw, digits)


def upper_contains(c: Column | str, text: str) -> Column:
    """Case-insensitive literal substring test (upper-cased on both sides)."""
    return F.upper(col_or_name(c)).contains(text.upper())


def is_oui(c: Column | str = "est_elu") -> Column:
    """The elected flag compared exactly: only 'OUI' counts."""
    return F.coalesce(col_or_name(c) == F.lit("OUI"), F.lit(False))


def strip_spaces(c: Column | str) -> Column:
    """Trim any white space, no-break spaces and newlines included (no regular expression)."""
    return F.btrim(col_or_name(c), F.lit(WHITESPACE_CHARS))


def contains_any(text: Column, terms: list[str]) -> Column:
    """True when any of the literal terms is a substring of ``text``."""
    if not terms:
        return F.lit(False)
    out = None
    for t in terms:
        cond = text.contains(t)
        out = cond if out is None else (out | cond)
    return F.coalesce(out, F.lit(False))
