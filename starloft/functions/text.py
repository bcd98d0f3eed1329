"""Cleaning and normalization of manually entered text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    lit,
    lower,
    nullif,
    regexp_replace,
    translate,
    trim,
    when,
)

from starloft.functions import ColumnOrName, as_column

MIN_PHONE_DIGITS = 10


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def squeeze_spaces(text: ColumnOrName) -> Column:
    """Collapse runs of spaces, tabs, line breaks and non-breaking spaces to one space, then apply `blank_to_null`."""
    return blank_to_null(regexp_replace(text, r"[ \t\r\n\xA0]+", " "))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    """Return the text if it fully matches the regular expression, otherwise null."""
    text = as_column(text)
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def phone_digits(text: ColumnOrName) -> Column:
    """Strip non-digits from a phone number, returning null if fewer than `MIN_PHONE_DIGITS` remain."""
    return null_unless_matches(
        regexp_replace(text, "[^0-9]+", ""), f"[0-9]{{{MIN_PHONE_DIGITS},}}"
    )


def email_address(text: ColumnOrName) -> Column:
    """Lowercase an email address, returning null unless it has no spaces and exactly one @ with text on both sides."""
    return null_unless_matches(lower(text), "[^ @]+@[^ @]+")


def true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
