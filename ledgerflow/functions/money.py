"""Money parsing, exact decimal arithmetic and savings rates.

Sums are kept as DECIMAL so that results never depend on partitioning, and
rule thresholds are compared on exact decimal quotients so that a value that
lies exactly on a boundary is classified the same way every time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schema import MONEY

# White space that a text field loses at both ends when trimmed: the
# characters Python's str.strip() removes (Unicode white space).
_WS = "[\\t\\n\\x0b\\f\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"

# A finite decimal number: optional sign, digits with an optional point, and
# an optional exponent.  Words such as nan or inf do not match.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A number above zero: no minus sign, and a digit other than 0 before any exponent.
_POSITIVE = r"^[+]?[0-9.]*[1-9]"


def trim_text(col: Column) -> Column:
    """Remove outer Unicode white space (Spark's ``trim`` only removes spaces)."""
    return F.regexp_replace(col, f"^{_WS}+|{_WS}+$", "")


def strip_currency(col: Column) -> Column:
    """Drop every ',' and '₹' and then the outer white space."""
    return trim_text(F.translate(col, ",₹", ""))


def parse_money(text: Column) -> Column:
    """The text as money if it is a finite decimal number that fits, else NULL.

    The cast rounds half-up once, from all digits of the text.
    """
    return F.when(text.rlike(_NUMBER), text.try_cast(MONEY))


def parse_number(text: Column) -> Column:
    """The text as a double if it is a finite decimal number, else NULL."""
    number = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def is_positive(text: Column) -> Column:
    """Whether a number's text is above zero, however small the number."""
    return text.rlike(_POSITIVE)


def money(col: Column) -> Column:
    """A decimal sum narrowed back to the ledger's money type."""
    return col.cast(MONEY)


def sum_money(col: Column) -> Column:
    return money(F.sum(col))


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def ratio_pct(num: Column, den: Column) -> Column:
    """Exact ``100 x num / den`` as a decimal, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num * F.lit(100), den)


def savings_rate(income: Column, expenses: Column) -> Column:
    """``100 x (income - expenses) / income`` as a double; 0 without income."""
    return F.coalesce(F.when(income != 0, ratio_pct(income - expenses, income)),
                      F.lit(0)).cast("double")


def mean_of(total: Column, count: Column) -> Column:
    """Exact decimal mean of a money sum over a count (NULL when count is 0)."""
    return F.try_divide(money(total), count.cast("decimal(20,0)"))
