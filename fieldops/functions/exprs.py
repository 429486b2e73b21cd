"""Column expressions shared by the jobs: rounding, durations, dates, text and geometry.

Everything here is a built-in Spark expression, so it stays inside whole-stage code
generation; there are no Python UDFs in the package.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldops.schemas import DONE_STATUSES, OPEN_STATUSES

# Characters removed by the job form's trim: every code point up to U+0020.
JAVA_TRIM_CHARS = "".join(chr(i) for i in range(0x21))

# White space for user fields: Unicode White_Space plus Java's U+001C-U+001F separators, as code
# points (tab to carriage return, U+001C-U+0020, next line, no-break space, the Unicode space,
# line and paragraph separators). Spark (Java regex) and the reference SQL (RE2) share it.
_WS = (r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
       r"\x{202F}\x{205F}\x{3000}")
WHITE_SPACE_CLASS = f"[{_WS}]"
BLANK_PATTERN = f"^[{_WS}\\x{{00}}-\\x{{20}}]*$"
STRIP_PATTERN = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jround(c: str | Column, digits: int) -> Column:
    """floor(x * 10^d + 0.5) / 10^d in doubles: halves go toward plus infinity."""
    scale = float(10 ** digits)
    return F.floor(col(c).cast("double") * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end``; null unless both exist; negatives kept."""
    return F.unix_micros(col(end)) - F.unix_micros(col(start))


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return (micros_between(start, end) / F.lit(1_000_000)).cast("long")


def _dec(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for a >= 0 and b > 0 on integral decimals."""
    return _dec((a - a % b) / b)


def half_up_div(num: Column, den: Column) -> Column:
    """round(num / den) to an integer, halves away from zero, computed exactly.

    ``num`` is integral (long or decimal), ``den`` a positive integer; a zero or null ``den``
    gives null. Exact integer arithmetic avoids the double rounding that a decimal quotient
    with a capped scale can introduce on large groups.
    """
    n = _dec(num)
    d = F.nullif(_dec(den), _dec(F.lit(0)))
    q = floor_div(F.abs(n) * F.lit(2) + d, d * F.lit(2))
    return F.when(n < 0, -q).otherwise(q)


def mean_seconds_2dp(total_micros: Column, count: Column) -> Column:
    """Mean of microsecond durations in seconds, rounded half away from zero to 2 decimals."""
    hundredths = half_up_div(total_micros, _dec(count) * F.lit(10_000))
    return (hundredths / F.lit(100)).cast("decimal(12,2)")


def ratio_2dp(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half away from zero to 2 decimals, as decimal(5,2)."""
    hundredths = half_up_div(_dec(part) * F.lit(10_000), whole)
    return (hundredths / F.lit(100)).cast("decimal(5,2)")


def sum_micros(c: Column) -> Column:
    """Overflow-safe sum of microsecond durations."""
    return F.sum(c.cast("decimal(38,0)"))


def reporting_day(*cols: str) -> Column:
    """UTC date of the first non-null of the given instants."""
    return F.to_date(F.coalesce(*[F.col(c) for c in cols]))


def job_reporting_day() -> Column:
    """A job's reporting day: first of planned, started and created time."""
    return reporting_day("planned_at", "started_at", "created_at")


def job_last_activity() -> Column:
    """A job's latest activity: greatest non-null of its lifecycle and audit times."""
    return F.greatest(*[F.col(c) for c in ("validated_at", "completed_at", "updated_at", "started_at", "created_at")])


def is_open(status: str | Column = "status") -> Column:
    return col(status).isin(*OPEN_STATUSES)


def is_done(status: str | Column = "status") -> Column:
    return col(status).isin(*DONE_STATUSES)


def java_trim(c: str | Column) -> Column:
    """Remove every character up to U+0020 from both ends."""
    return F.regexp_replace(col(c), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def unicode_strip(c: str | Column) -> Column:
    """Remove Unicode white space from both ends (see ``WHITE_SPACE_CLASS``)."""
    return F.regexp_replace(col(c), STRIP_PATTERN, "")


def is_blank(c: str | Column) -> Column:
    """Null, empty, or only characters up to U+0020."""
    return F.coalesce(java_trim(c) == F.lit(""), F.lit(True))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a 6371 km sphere, rounded half up to 2 decimals."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    s_lat, s_lon = F.sin(dlat / 2), F.sin(dlon / 2)
    a = s_lat * s_lat + F.cos(p1) * F.cos(p2) * s_lon * s_lon
    km = F.lit(2 * 6371.0) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))
    return jround(km, 2)


def like_pattern(text: str) -> str:
    """Turn search text into a LIKE pattern that finds it anywhere.

    ``%`` and ``_`` stay wildcards and a backslash makes the next character literal; a
    backslash before an ordinary character, or at the end, is taken literally.
    """
    out = []
    i = 0
    while i < len(text):
        ch = text[i]
        if ch == "\\":
            if i + 1 < len(text):
                nxt = text[i + 1]
                out.append("\\" + nxt if nxt in "%_\\" else nxt)
                i += 2
                continue
            out.append("\\\\")
        else:
            out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def tenths_text(tenths: Column, signed: bool = False, negative: Column | None = None) -> Column:
    """Text of an exact number of tenths with one decimal and a decimal comma ("-6,3").

    With ``signed`` a '+' is added to non-negative values; ``negative`` marks values that
    rounded to zero from below, which print as "-0,0".
    """
    value = (tenths.cast("decimal(38,0)") / F.lit(10)).cast("decimal(38,1)")
    text = F.translate(value.cast("string"), ".", ",")
    if negative is not None:
        text = F.when((tenths == 0) & negative, F.lit("-0,0")).otherwise(text)
    if signed:
        text = F.when(text.startswith("-"), text).otherwise(F.concat(F.lit("+"), text))
    return text
