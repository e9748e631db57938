"""Scalar column expressions.

Calendar helpers work on epoch seconds, so they give UTC dates and hours whatever the session
time zone is. Everything here is a built-in Spark expression; nothing runs in Python per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# English month abbreviations, January first: the month names accepted by parse_month.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def epoch_day(ts: Column | str) -> Column:
    """Days since 1970-01-01 of a timestamp, in UTC."""
    return F.floor(F.unix_seconds(_c(ts)) / SECONDS_PER_DAY)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(epoch_day(ts).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    return F.floor(F.pmod(F.unix_seconds(_c(ts)), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def day_key(ts: Column | str, hour: int = 22) -> Column:
    """The UTC calendar date of ``ts`` at ``hour``:00 UTC, as a timestamp.

    News late in the evening keeps its own date (it is not rolled to the next session).
    """
    return F.timestamp_seconds(epoch_day(ts) * SECONDS_PER_DAY + hour * 3600)


def weekday(ts: Column | str) -> Column:
    """Day of week of ``ts`` in UTC, 0 for Monday to 6 for Sunday."""
    # 1970-01-01 was a Thursday (3 with Monday as 0).
    return F.pmod(epoch_day(ts) + 3, F.lit(7)).cast("int")


def parse_month(x: Column | str) -> Column:
    """Parse 'Mon-YY' (e.g. 'Jan-76') to the month's first day; null when it does not parse.

    Case does not matter and surrounding white space is ignored. Two-digit years 69-99 are
    19xx and 00-68 are 20xx.
    """
    s = F.lower(trim_ws(_c(x)))
    pattern = r"^([a-z]{3})-([0-9]{2})$"
    name = F.regexp_extract(s, pattern, 1)
    yy = F.regexp_extract(s, pattern, 2)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), name)
    year_2 = F.when(yy != "", yy.cast("int"))
    year = F.when(year_2 >= 69, year_2 + 1900).otherwise(year_2 + 2000)
    return F.when(
        s.rlike(pattern) & (month > 0),
        F.make_date(year, month.cast("int"), F.lit(1)),
    )


def trim_ws(x: Column | str) -> Column:
    """Trim spaces, tabs and line breaks at both ends (inner white space is kept)."""
    return F.btrim(_c(x), F.lit(" \t\n\r"))


def safe_corr(y: Column | str, x: Column | str) -> Column:
    """Pearson correlation aggregate that is null (not an error) for a constant input."""
    y, x = _c(y), _c(x)
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def seeded_hash(seed: int | str, *cols: Column | str) -> Column:
    """A reproducible pseudo-random sort key: md5 of the seed and the columns, as hex text.

    It depends only on the seed and the row's values, never on partitioning or row order.
    """
    parts = [F.lit(str(seed))] + [_c(c).cast("string") for c in cols]
    return F.md5(F.concat_ws(":", *parts))


def chi2_upper_tail_even(x: Column | str, dof: int) -> Column:
    """Upper tail P(X > x) of a chi-square with an even number of degrees of freedom.

    For ``dof = 2m`` the tail is ``exp(-x/2) * sum_{i<m} (x/2)^i / i!`` (closed form).
    """
    if dof <= 0 or dof % 2:
        raise ValueError("chi2_upper_tail_even needs a positive even dof")
    x = _c(x)
    h = x / 2.0
    terms = [F.exp(-h + i * F.ln(h) - F.lit(math.lgamma(i + 1))) for i in range(1, dof // 2)]
    total = F.exp(-h)
    for t in terms:
        total = total + t
    return F.when(x.isNull(), None).when(x <= 0, F.lit(1.0)).otherwise(F.least(total, F.lit(1.0)))


def which_max(arr: Column | str) -> Column:
    """1-based position of the largest array element, first on ties."""
    arr = _c(arr)
    return F.array_position(arr, F.array_max(arr)).cast("int")


def make_names(x: Column | str) -> Column:
    """Syntactically valid names: invalid characters become '.', and 'X' prefixes names
    that do not start with a letter (or a dot not followed by a digit)."""
    s = F.regexp_replace(_c(x), r"[^A-Za-z0-9._]", ".")
    return F.when(s.rlike(r"^([A-Za-z]|\.(?![0-9]))"), s).otherwise(F.concat(F.lit("X"), s))
