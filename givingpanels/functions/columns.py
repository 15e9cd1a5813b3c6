"""Column-level building blocks used by every job.

All are native Spark expressions (no Python UDFs), so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from givingpanels.functions import presets

# White space trimmed from text: blank, tab, newline, carriage return,
# vertical tab and form feed (Spark's trim removes blanks only).
WHITESPACE = " \t\n\r\x0b\x0c"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of every kind."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def normalized_text(c: Column | str) -> Column:
    """Trimmed, lower-cased text with NULL read as the empty string."""
    return F.lower(strip_ws(F.coalesce(col_(c), F.lit(""))))


def _alternation(patterns: Sequence[str]) -> str:
    return "|".join(f"(?:{p})" for p in patterns)


def matches_occupation(occ: Column | str,
                       include: Sequence[str] = presets.PHYSICIAN_INCLUDE,
                       exclude: Sequence[str] = presets.PHYSICIAN_EXCLUDE) -> Column:
    """True when normalized text matches an include pattern and no exclude pattern."""
    text = normalized_text(occ)
    return text.rlike(_alternation(include)) & ~text.rlike(_alternation(exclude))


def classify_occupation(kind: Column | str, occ: Column | str,
                        include: Sequence[str] = presets.PHYSICIAN_INCLUDE,
                        exclude: Sequence[str] = presets.PHYSICIAN_EXCLUDE,
                        wanted_kind: str = "I") -> Column:
    """Never-NULL flag: contributor type exactly ``wanted_kind`` and occupation matches."""
    return F.coalesce(col_(kind) == F.lit(wanted_kind), F.lit(False)) & matches_occupation(
        occ, include, exclude)


def recode_party(raw: Column | str,
                 democrat: Sequence[str] = presets.DEMOCRAT_CODES,
                 republican: Sequence[str] = presets.REPUBLICAN_CODES) -> Column:
    """'democrat', 'republican' or NULL from a raw party code."""
    p = F.lower(strip_ws(col_(raw)))
    return (F.when(p.isin(*democrat), F.lit("democrat"))
            .when(p.isin(*republican), F.lit("republican")))


def numeric_party(raw: Column | str) -> Column:
    """'democrat' for code 100, 'republican' for 200, 'other' otherwise (NULL included)."""
    n = try_number(raw)
    return (F.when(n == 100, F.lit("democrat")).when(n == 200, F.lit("republican"))
            .otherwise(F.lit("other")))


_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGER = r"^[+-]?[0-9]+$"


def try_number(c: Column | str) -> Column:
    """Double from text that is a plain number after trimming, else NULL."""
    t = strip_ws(col_(c))
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))


def try_integer(c: Column | str) -> Column:
    """Integer from text that is a whole number after trimming, else NULL."""
    t = strip_ws(col_(c))
    return F.when(t.rlike(_INTEGER), t.try_cast("int"))


def normalize_zip(raw: Column | str, state: Column | str | None = None,
                  zero_led_states: Sequence[str] = presets.ZERO_LED_ZIP_STATES) -> Column:
    """Five-digit ZIP from raw text.

    Keep digits only (NULL when none remain); an 8-digit value in a state
    whose ZIPs start with 0 lost that zero and gets it back; then the first
    five digits, left-padded with zeros.
    """
    digits = F.regexp_replace(col_(raw), r"[^0-9]", "")
    digits = F.when(F.length(digits) > 0, digits)
    if state is not None:
        st = F.upper(F.regexp_replace(col_(state), r"\s", ""))
        digits = F.when((F.length(digits) == 8) & st.isin(*zero_led_states),
                        F.concat(F.lit("0"), digits)).otherwise(digits)
    return F.lpad(F.substring(digits, 1, 5), 5, "0")


def pad_code(c: Column | str, width: int) -> Column:
    """Zero-padded text of an integer code; never truncates; NULL stays NULL."""
    v = col_(c).cast("long")
    return F.when(v.isNotNull(), F.format_string(f"%0{width}d", v))


def county_code(state: Column | str, county: Column | str) -> Column:
    """Five-character county code from a state and a county number."""
    s, c = pad_code(state, 2), pad_code(county, 3)
    return F.when(s.isNotNull() & c.isNotNull(), F.concat(s, c))


def clean_county_code(raw: Column | str) -> Column:
    """County code text: the integer value of its digits padded to at least five; junk is NULL."""
    t = strip_ws(col_(raw))
    v = F.when(t.rlike(r"^[0-9]+$"), t.try_cast("long"))
    return F.when(v.isNotNull(), F.format_string("%05d", v))


def state_of(county: Column | str) -> Column:
    """Integer state code: the first two characters of a county code."""
    return F.substring(col_(county), 1, 2).try_cast("int")


def percent_of(num: Column | str, den: Column | str) -> Column:
    """100 x num / den; NULL when either is NULL or den is 0."""
    return F.try_divide(F.lit(100.0) * col_(num), col_(den))


def share(num: Column | str, den: Column | str) -> Column:
    """num / den; NULL when either is NULL or den is 0."""
    return F.try_divide(col_(num).cast("double"), col_(den))


def positive_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den only when den > 0."""
    return F.when(col_(den) > 0, col_(num) / col_(den))


def flag(cond: Column) -> Column:
    """0/1 integer of a condition; NULL counts as 0."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def format_fixed(x: Column | str, digits: int) -> Column:
    """Fixed-decimal text with comma thousands separators.

    Rounds half to even on the binary value, as C printf does.
    """
    return F.format_number(col_(x).cast("double"), digits)
