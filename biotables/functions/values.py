"""Parsing and printing of cell values, dates and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain number: optional minus, digits, optional fraction and exponent.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"
# Text that starts with an ISO calendar date.
ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Day zero of spreadsheet serial dates (1900 date system as spreadsheets count it).
SERIAL_ORIGIN = "1899-12-30"


def is_plain_number(c: Column) -> Column:
    return c.rlike(PLAIN_NUMBER)


def parse_plain_number(c: Column) -> Column:
    """The text as a double when it is a plain number, else null."""
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def serial_to_date(c: Column) -> Column:
    """Spreadsheet serial (text or number) to a date; whole days, fraction dropped."""
    text = c.cast("string")
    days = text.try_cast("double").try_cast("int")
    return F.when(text.rlike(PLAIN_NUMBER), F.date_add(F.lit(SERIAL_ORIGIN).cast("date"), days))


def iso_prefix_date(c: Column) -> Column:
    """The date at the start of the text (yyyy-mm-dd...), or null."""
    return F.when(c.rlike(ISO_DATE_PREFIX), F.substring(c, 1, 10).try_cast("date"))


def sample_date(c: Column) -> Column:
    """Date of a sample-id cell: a serial number, or text starting with a date."""
    return F.coalesce(serial_to_date(c), iso_prefix_date(c))


def _strip_fraction_zeros(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def number_text(x: Column) -> Column:
    """Number as text: up to 15 significant digits, no exponent below 1e15, and
    no trailing zeros or point (100000, 15.2, 0, 3.33333333333333).

    Digits are rounded from the double's exact binary value (as C's printf
    does), not from its shortest decimal form: ``format_number`` (Java's
    DecimalFormat) is given as many decimals as leave 15 significant digits.
    """
    ax = F.abs(x)
    decimals = (F.lit(14) - F.floor(F.log10(ax))).cast("int")
    plain = _strip_fraction_zeros(
        F.regexp_replace(F.call_function("format_number", x, decimals), ",", "")
    )
    # From 1e15 up an exponent stays, with a trimmed mantissa: 1e+15.
    g = F.format_string("%.15g", x)
    big = F.regexp_replace(F.regexp_replace(g, r"(\.[0-9]*[1-9])0+e", "$1e"), r"\.0+e", "e")
    return (
        F.when(x.isNull() | F.isnan(x), F.lit(None).cast("string"))
        .when(x == 0, F.lit("0"))
        .when(ax >= F.lit(1e15), big)
        .otherwise(plain)
    )
