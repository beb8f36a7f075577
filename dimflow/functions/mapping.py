"""The mapping expression language's scalar functions as Spark Columns.

Each function returns a built-in Column expression, so it runs inside
whole-stage code generation; none is a Python UDF. Semantics follow the
mapping language where it differs from Spark SQL's function of the same
name (DECODE never matches null, TRUNC of a number goes toward zero,
DATE_DIFF in months is fractional, and so on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def _v(x) -> Column:
    """A value argument: Columns pass through, Python values become literals."""
    return x if isinstance(x, Column) else F.lit(x)


def iif(cond: Column, then, otherwise=None) -> Column:
    """IIF(cond, a, b): a null condition chooses b."""
    return F.when(F.coalesce(cond, F.lit(False)), _v(then)).otherwise(_v(otherwise))


def isnull(x: ColumnOrName) -> Column:
    return _c(x).isNull()


def decode(x: ColumnOrName, *search_result_default) -> Column:
    """DECODE(x, s1, r1, s2, r2, ..., default); a null x never equals a search value."""
    args = list(search_result_default)
    default = args.pop() if len(args) % 2 == 1 else None
    col = _c(x)
    expr = None
    for search, result in zip(args[0::2], args[1::2]):
        cond = col == _v(search)
        expr = F.when(cond, _v(result)) if expr is None else expr.when(cond, _v(result))
    if expr is None:
        return _v(default)
    return expr.otherwise(_v(default))


def nvl(x: ColumnOrName, default) -> Column:
    return F.coalesce(_c(x), _v(default))


def nvl2(x: ColumnOrName, if_not_null, if_null) -> Column:
    return F.when(_c(x).isNotNull(), _v(if_not_null)).otherwise(_v(if_null))


def zeroifnull(x: ColumnOrName) -> Column:
    return F.zeroifnull(_c(x))


def nullifzero(x: ColumnOrName) -> Column:
    return F.nullifzero(_c(x))


# Date format tokens of the mapping language and their Spark pattern letters,
# longest first so that 'YYYY' wins over 'YY' and 'MON' over 'MM'.
DATE_MASK_TOKENS = [
    ("YYYY", "yyyy"), ("YY", "yy"), ("MONTH", "MMMM"), ("MON", "MMM"), ("MM", "MM"),
    ("DDD", "DDD"), ("DD", "dd"), ("DY", "EEE"), ("HH24", "HH"), ("HH12", "hh"), ("HH", "hh"),
    ("MI", "mm"), ("SS", "ss"), ("US", "SSSSSS"), ("MS", "SSS"), ("AM", "a"), ("PM", "a"),
]


def date_mask(mask: str) -> str:
    """Translate a mapping-language date mask to a Spark datetime pattern."""
    out, i, upper = [], 0, mask.upper()
    while i < len(mask):
        for token, pattern in DATE_MASK_TOKENS:
            if upper.startswith(token, i):
                out.append(pattern)
                i += len(token)
                break
        else:
            ch = mask[i]
            out.append(f"'{ch}'" if ch.isalpha() else ch)
            i += 1
    return "".join(out)


def to_char(d: ColumnOrName, mask: str) -> Column:
    return F.date_format(_c(d), date_mask(mask))


def to_date(s, mask: str) -> Column:
    """TO_DATE(text, mask); month names are matched without regard to case."""
    text = _v(s)
    pattern = date_mask(mask)
    if "MMM" in pattern:
        text = F.initcap(F.lower(text))
    return F.to_date(text, pattern)


def add_months(d: ColumnOrName, n) -> Column:
    """ADD_MONTHS: same day of month, clamped to the month end (29 Feb + 1 = 29 Mar)."""
    return F.add_months(_c(d), _v(n))


def last_day(d: ColumnOrName) -> Column:
    return F.last_day(_c(d))


def trunc_date(d: ColumnOrName, unit: str = "MM") -> Column:
    return F.trunc(_c(d), unit)


def trunc_number(x: ColumnOrName) -> Column:
    """TRUNC(number): toward zero, so -1.5 gives -1."""
    col = _c(x)
    return F.when(col < 0, F.ceil(col)).otherwise(F.floor(col))


def date_diff_months(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """DATE_DIFF(a, b, 'MM') as fractional months, rounded to 8 decimals.

    Whole months when both days of month are equal or both are month ends;
    otherwise whole months plus the day-and-time difference (to the
    microsecond) over 31 days. Works on the wall-clock fields, so it does
    not depend on the session time zone.
    """
    a, b = _c(later).cast("timestamp_ntz"), _c(earlier).cast("timestamp_ntz")
    months = (F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))

    def day_seconds(t: Column) -> Column:
        return (F.dayofmonth(t) * 86400 + F.hour(t) * 3600 + F.minute(t) * 60).cast("decimal(20,6)") + F.extract(
            F.lit("SECOND"), t
        )

    whole = (F.dayofmonth(a) == F.dayofmonth(b)) | (
        (F.dayofmonth(a) == F.dayofmonth(F.last_day(a))) & (F.dayofmonth(b) == F.dayofmonth(F.last_day(b)))
    )
    frac = (day_seconds(a) - day_seconds(b)) / F.lit(31 * 86400).cast("decimal(10,0)")
    exact = months.cast("decimal(20,0)") + frac
    return F.when(whole, months.cast("double")).otherwise(F.round(exact, 8).cast("double"))


def instr(s: ColumnOrName, sub: str) -> Column:
    """INSTR(s, sub): 1-based position of the first occurrence, 0 when absent."""
    return F.locate(sub, _c(s))


def substr(s: ColumnOrName, start: int, length: int | None = None) -> Column:
    col = _c(s)
    if length is None:
        return F.substring(col, start, 2147483647)
    return F.substring(col, start, length)


def length(s: ColumnOrName) -> Column:
    return F.length(_c(s))


def ltrim(s: ColumnOrName) -> Column:
    """LTRIM: leading blanks only; tabs stay."""
    return F.ltrim(_c(s))


def rtrim(s: ColumnOrName) -> Column:
    return F.rtrim(_c(s))


def trim(s: ColumnOrName) -> Column:
    return F.trim(_c(s))


def upper(s: ColumnOrName) -> Column:
    return F.upper(_c(s))


def lower(s: ColumnOrName) -> Column:
    return F.lower(_c(s))


def lpad(s: ColumnOrName, n: int, pad: str = " ") -> Column:
    """LPAD: longer values are cut to their first n characters."""
    return F.lpad(_c(s), n, pad)


def rpad(s: ColumnOrName, n: int, pad: str = " ") -> Column:
    return F.rpad(_c(s), n, pad)


def concat(*parts) -> Column:
    """CONCAT / ||: any null part gives null."""
    return F.concat(*[_v(p) for p in parts])


def mod(x: ColumnOrName, y) -> Column:
    """MOD: result has the sign of the dividend."""
    return _c(x) % _v(y)


def abs_(x: ColumnOrName) -> Column:
    return F.abs(_c(x))


def greatest(*xs) -> Column:
    """GREATEST: null arguments are skipped."""
    return F.greatest(*[_v(x) for x in xs])


def least(*xs) -> Column:
    return F.least(*[_v(x) for x in xs])


def round_(x: ColumnOrName, n: int = 0) -> Column:
    """ROUND: halves away from zero."""
    return F.round(_c(x), n)


def floor(x: ColumnOrName) -> Column:
    return F.floor(_c(x))


def ceil(x: ColumnOrName) -> Column:
    return F.ceil(_c(x))


def power(x: ColumnOrName, y) -> Column:
    return F.pow(_c(x).cast("double"), _v(y))


def sqrt(x: ColumnOrName) -> Column:
    """SQRT: NaN for negative input."""
    return F.sqrt(_c(x).cast("double"))


def sign(x: ColumnOrName) -> Column:
    return F.signum(_c(x).cast("double"))


def reg_extract(s: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """REG_EXTRACT: first match, '' when none."""
    return F.regexp_extract(_c(s), pattern, group)


def reg_replace(s: ColumnOrName, pattern: str, replacement: str) -> Column:
    """REG_REPLACE: replaces every match."""
    return F.regexp_replace(_c(s), pattern, replacement)


def in_(x: ColumnOrName, *values) -> Column:
    return _c(x).isin(*values)


def like(x: ColumnOrName, pattern: str) -> Column:
    return _c(x).like(pattern)


def wall_to_utc(ts: ColumnOrName, tz: str = "America/New_York") -> Column:
    """Read a wall-clock timestamp (no zone) as local time in ``tz``; return the instant.

    Built from the timestamp's fields with an explicit zone, so the result
    does not depend on the session time zone. Daylight saving applies.
    """
    col = _c(ts)
    return F.make_timestamp_ltz(
        F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.minute(col),
        F.extract(F.lit("SECOND"), col), F.lit(tz),
    )


def session_start(run_ts) -> Column:
    """SESSSTARTTIME: one value bound per run, passed in by the caller."""
    return F.lit(run_ts).cast("timestamp_ntz") if not isinstance(run_ts, Column) else run_ts
