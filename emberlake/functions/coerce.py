"""Parse the feeds' raw strings into typed values. Unparseable values become null.

Spark's built-in casts are too lenient: they accept ``1d`` and ``NaN`` as numbers and
``2025-6`` as a date. Each conversion therefore validates the format before casting. The
functions take column names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d"


def finite_or_null(expr: str) -> Column:
    """Return ``expr``, or null if it is NaN or infinite.

    Taking the value modulo infinity preserves finite values and yields NaN otherwise. Unlike a
    conditional, this evaluates an expensive expression only once.
    """
    return F.expr(f"nanvl(({expr}) % double('inf'), NULL)")


def to_number(text: str) -> Column:
    """Parse a finite decimal number. A sign, an exponent and surrounding spaces are allowed."""
    return finite_or_null(
        f"if({_rlike_sql(text, _DECIMAL)}, try_cast({text} AS double), NULL)"
    )


def to_whole_or_zero(text: str) -> Column:
    """Parse a number and truncate it toward zero. Return 0 if it is null, invalid or overflows a bigint."""
    return F.expr(whole_or_zero_sql(text))


def whole_or_zero_sql(text: str) -> str:
    """Return :func:`to_whole_or_zero` as a SQL expression string."""
    double_sql = f"try_cast({text} AS double)"
    truncated_sql = f"if(abs({double_sql}) < pow(2, 63), bigint({double_sql}), 0)"
    return f"if({_rlike_sql(text, _DECIMAL)}, coalesce(try_cast({text} AS bigint), {truncated_sql}), 0)"


def to_date(text: str) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format."""
    return F.expr(
        f"if(length({text}) = 10 AND {_rlike_sql(text, _ISO_DATE)}, try_cast({text} AS date), NULL)"
    )


def parse_date_prefix(text: str) -> Column:
    """Parse the first ten characters as a date, ignoring the rest."""
    return F.expr(_parse_date_prefix_sql(text))


def is_valid_hhmm(hhmm: str) -> Column:
    """Check whether an integer is a valid HHMM time, where 5 means 00:05."""
    return F.expr(_is_valid_hhmm_sql(hhmm))


def to_utc_instant(date_text: str, hhmm: str) -> Column:
    """Build a UTC timestamp from a :func:`parse_date_prefix` date and an HHMM time. A null time means midnight."""
    hhmm = f"coalesce({hhmm}, 0)"
    minutes_sql = (
        f"if({_is_valid_hhmm_sql(hhmm)}, {hhmm} DIV 100 * 60 + {hhmm} % 100, NULL)"
    )
    return F.expr(
        f"timestamp_seconds((unix_date({_parse_date_prefix_sql(date_text)}) * 1440L + {minutes_sql}) * 60)"
    )


def _rlike_sql(text: str, pattern: str) -> str:
    return f"string({text}) RLIKE r'{pattern}'"


def _parse_date_prefix_sql(text: str) -> str:
    return (
        f"if({_rlike_sql(text, _ISO_DATE)}, try_cast(left({text}, 10) AS date), NULL)"
    )


def _is_valid_hhmm_sql(hhmm: str) -> str:
    return f"{hhmm} >= 0 AND {hhmm} < 2400 AND {hhmm} % 100 < 60"
