"""``Column -> Column`` helpers.

All of these are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "col_of", "clip", "composite_key", "render_key_part", "map_values", "letters_only",
    "digits_only", "split_part_int", "after_separator", "text_after_first", "prefix_before",
    "canonical_device", "DEVICE_BRAND_RULES", "parse_day_month_year", "months_since",
    "offset_to_time", "calendar_parts", "period_index", "month_of_year", "days_in_month",
    "log_transform", "row_sum", "row_null_count", "row_zero_count", "cyclical",
    "json_flag", "right_closed_bin", "argmax_class", "safe_divide",
]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Clamp to ``[lo, hi]``; NULL stays NULL (``greatest`` would turn NULL into ``lo``)."""
    x = col_of(c)
    return F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """Division that gives NULL for a zero or NULL divisor instead of failing under ANSI."""
    return F.try_divide(col_of(a), col_of(b))


def render_key_part(c: str | Column) -> Column:
    """Text form of one key part: integers as digits, doubles like ``321.0``, NULL as ``nan``."""
    return F.coalesce(col_of(c).cast("string"), F.lit("nan"))


def composite_key(*cols: str | Column, sep: str = "_") -> Column:
    """Join parts with ``sep``; a missing part becomes ``nan`` so the key is never NULL."""
    return F.concat_ws(sep, *[render_key_part(c) for c in cols])


def map_values(c: str | Column, mapping: Mapping, default=None) -> Column:
    """Dictionary recode; values not in ``mapping`` (and NULL) become ``default``."""
    x = col_of(c)
    expr = None
    for k, v in mapping.items():
        cond = x == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def letters_only(c: str | Column, fill: str = "unknown_device") -> Column:
    """Lower-cased text with NULL filled, keeping only letters (``iOS 11.2.1`` -> ``ios``)."""
    return F.regexp_replace(F.lower(F.coalesce(col_of(c), F.lit(fill))), r"[^\p{L}]", "")


def digits_only(c: str | Column, fill: str = "unknown_device") -> Column:
    """Lower-cased text with NULL filled, keeping only digits (``iOS 11.2.1`` -> ``1121``)."""
    return F.regexp_replace(F.lower(F.coalesce(col_of(c), F.lit(fill))), r"[^\p{Nd}]", "")


def split_part_int(c: str | Column, sep: str, index: int) -> Column:
    """Integer part ``index`` of ``c`` split on literal ``sep``; NULL if the separator or
    the part is absent or not numeric."""
    x = col_of(c)
    part = F.get(F.split(x, _regex_literal(sep)), index)
    return F.when(F.instr(x, sep) > 0, part.try_cast("int"))


def after_separator(c: str | Column, sep: str) -> Column:
    """Integer after the last ``sep`` (``match_status:2`` -> 2); NULL if absent."""
    x = col_of(c)
    return F.when(F.instr(x, sep) > 0, F.substring_index(x, sep, -1).try_cast("int"))


def text_after_first(c: str | Column, sep: str) -> Column:
    """Text after the first ``sep``; NULL when ``sep`` does not occur."""
    x = col_of(c)
    pos = F.instr(x, sep)
    return F.when(pos > 0, F.substr(x, pos + F.lit(len(sep))))


def prefix_before(c: str | Column, sep: str) -> Column:
    """Text before the first ``sep``, or the whole text when ``sep`` does not occur."""
    return F.substring_index(col_of(c), sep, 1)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in ".^$*+?()[]{}|\\" else ch for ch in sep)


# Device brand rules: ordered, case-sensitive substrings of the device text before its
# first '/', each mapped to a brand; the first rule that matches wins.
DEVICE_BRAND_RULES: list[tuple[str, str]] = [
    ("SM", "Samsung"), ("SAMSUNG", "Samsung"), ("GT-", "Samsung"),
    ("Moto G", "Motorola"), ("Moto", "Motorola"), ("moto", "Motorola"),
    ("LG-", "LG"), ("rv:", "RV"),
    ("HUAWEI", "Huawei"), ("ALE-", "Huawei"), ("-L", "Huawei"),
    ("Blade", "ZTE"), ("BLADE", "ZTE"),
    ("Linux", "Linux"), ("XT", "Sony"), ("HTC", "HTC"), ("ASUS", "Asus"),
]


def canonical_device(c: str | Column, fill: str = "unknown_device",
                     rules: Sequence[tuple[str, str]] = DEVICE_BRAND_RULES) -> Column:
    """Brand of a free-text device string.

    The text is cut at its first '/'.  Rules match the original-case text; when none
    matches, the lower-cased cut text is returned.
    """
    raw = F.coalesce(col_of(c), F.lit(fill))
    head = F.substring_index(raw, "/", 1)
    expr = None
    for needle, brand in rules:
        cond = F.instr(head, needle) > 0
        expr = F.when(cond, F.lit(brand)) if expr is None else expr.when(cond, F.lit(brand))
    lowered = F.substring_index(F.lower(raw), "/", 1)
    return lowered if expr is None else expr.otherwise(lowered)


def parse_day_month_year(c: str | Column) -> Column:
    """Parse ``dd.MM.yyyy`` text to a DATE; NULL (not an error) when it is not a valid day."""
    x = col_of(c)
    ok = x.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$")
    return F.when(ok, F.to_date(F.try_to_timestamp(x, F.lit("dd.MM.yyyy"))))


def months_since(d: str | Column, year: int, month: int = 1) -> Column:
    """Whole calendar months from ``year-month`` to the month of date ``d``."""
    x = col_of(d)
    return (F.year(x) - year) * 12 + F.month(x) - month


def offset_to_time(seconds: str | Column, origin: str = "2017-11-30 00:00:00") -> Column:
    """Origin (no time zone) plus a number of seconds, as TIMESTAMP_NTZ."""
    secs = col_of(seconds).cast("long")
    return F.lit(origin).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


def calendar_parts(ts: str | Column, base_year: int = 2017) -> dict[str, Column]:
    """Weekday with Monday = 0, hour, day of month, month, and months since ``base_year``."""
    x = col_of(ts)
    return {
        "day_of_week": F.weekday(x),
        "hour": F.hour(x),
        "day": F.dayofmonth(x),
        "month": F.month(x),
        "year_month": (F.year(x) - base_year) * 12 + F.month(x),
    }


def period_index(ts: str | Column, grain: str, base_year: int = 2017) -> Column:
    """Years since ``base_year`` times periods per year, plus the period within the year.

    ``grain`` is ``month``, ``week`` (ISO week) or ``day`` (day of year).  Mixing the
    calendar year with the ISO week is kept as a stable feature definition.
    """
    x = col_of(ts)
    years = F.year(x) - base_year
    if grain == "month":
        return years * 12 + F.month(x)
    if grain == "week":
        return years * 52 + F.weekofyear(x)
    if grain == "day":
        return years * 365 + F.dayofyear(x)
    raise ValueError(grain)


def month_of_year(period: str | Column) -> Column:
    return F.pmod(col_of(period), F.lit(12))


# Days in each month of the year, January first; February always has 28.
MONTH_DAYS = [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]


def days_in_month(period: str | Column) -> Column:
    return F.element_at(F.array(*[F.lit(d) for d in MONTH_DAYS]), month_of_year(period) + 1)


def log_transform(c: str | Column, shift_min: Column | None = None) -> Column:
    """``ln(1 + x)``; with ``shift_min`` (the column minimum), ``log10(x + 1 - min(0, m))``."""
    x = col_of(c)
    if shift_min is None:
        return F.log1p(x)
    return F.log10(x + 1 - F.least(F.lit(0.0), shift_min))


def _arr(cols: Iterable[str | Column]) -> Column:
    return F.array(*[col_of(c).cast("double") for c in cols])


def row_sum(cols: Iterable[str | Column]) -> Column:
    """Sum across columns skipping NULLs; 0 when all are NULL."""
    return F.aggregate(F.filter(_arr(cols), lambda v: v.isNotNull()), F.lit(0.0), lambda a, v: a + v)


def row_null_count(cols: Iterable[str | Column]) -> Column:
    return F.size(F.filter(_arr(cols), lambda v: v.isNull())).cast("int")


def row_zero_count(cols: Iterable[str | Column]) -> Column:
    return F.size(F.filter(_arr(cols), lambda v: v == 0)).cast("int")


def cyclical(c: str | Column, period: float) -> Column:
    return F.sin(2 * F.pi() * col_of(c) / F.lit(float(period)))


def json_flag(payload: str | Column, field: str, value: str, substring: bool = False) -> Column:
    """True when JSON ``field`` of ``payload`` equals ``value`` (``true``/``false``).

    ``substring=True`` reproduces the looser test that looks for the word anywhere in
    the payload (an event can then count as both outcomes).
    """
    p = col_of(payload)
    if substring:
        return F.instr(p, value) > 0
    return F.coalesce(F.get_json_object(p, f"$.{field}") == F.lit(value), F.lit(False))


def right_closed_bin(c: str | Column, cuts: Sequence[float]) -> Column:
    """Number of (sorted) cuts strictly below the value: a value equal to a cut falls in
    the lower bin.  NULL stays NULL."""
    x = col_of(c)
    total = None
    for cut in sorted(cuts):
        term = (x > F.lit(float(cut))).cast("int")
        total = term if total is None else total + term
    return F.when(x.isNotNull(), total if total is not None else F.lit(0))


def argmax_class(probs: str | Column) -> Column:
    """Zero-based index of the largest element of an array of class scores."""
    p = col_of(probs)
    return (F.array_position(p, F.array_max(p)) - 1).cast("int")
