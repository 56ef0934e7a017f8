"""Text-to-value parsing for raw CSV uploads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer: optional sign and digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A plain decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A comma that is followed by an even number of double quotes lies outside quotes.
SEPARATOR_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_FIELD_MARK = "\u0001"


def split_csv_line(line: Column) -> Column:
    """Split one CSV line into its fields, honouring double-quoted fields.

    Quotes around a field are removed and doubled quotes inside it become one.
    """
    marked = F.regexp_replace(line, SEPARATOR_COMMA, _FIELD_MARK)
    raw = F.split(marked, _FIELD_MARK, -1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(r'^".*"$'), F.regexp_replace(F.regexp_replace(f, r'^"|"$', ""), '""', '"')
        ).otherwise(f),
    )


def _bad(text: Column, name: str, kind: str) -> Column:
    message = F.concat(F.lit(f"cannot read {name} as {kind}: '"), text, F.lit("'"))
    return F.raise_error(message)


def parse_int(text: Column, strict: bool = False, name: str = "value") -> Column:
    """Integer value of trimmed text, NULL for anything that is not an int.

    With ``strict`` a non-empty text that is not an int raises instead.
    """
    t = F.trim(text)
    good = t.rlike(INTEGER_TEXT)
    value = F.when(good, t.try_cast("int"))
    if strict:
        fails = (t != "") & (~good | t.try_cast("int").isNull())
        return F.when(fails, _bad(t, name, "int").cast("int")).otherwise(value)
    return value


def parse_double(text: Column, strict: bool = False, name: str = "value") -> Column:
    """Double value of trimmed plain decimal text, NULL otherwise.

    Thousands separators, words and special values such as 'NaN' give NULL.
    With ``strict`` a non-empty text that is not a number raises instead.
    """
    t = F.trim(text)
    good = t.rlike(DECIMAL_TEXT)
    value = F.when(good, t.try_cast("double"))
    if strict:
        return F.when((t != "") & ~good, _bad(t, name, "double").cast("double")).otherwise(value)
    return value


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)
