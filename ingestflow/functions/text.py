"""Text rules on profile fields: address building and the pieces analysts read back out of it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_PART = "None"  # how the producer prints a missing address part


def format_address(number: Column, street: Column, city: Column, state: Column, country: Column) -> Column:
    """``<number> <street>, <city>, <state>, <country>``; a NULL part prints as ``None``."""
    p = [F.coalesce(c.cast("string"), F.lit(NULL_PART)) for c in (number, street, city, state, country)]
    return F.concat(p[0], F.lit(" "), p[1], F.lit(", "), p[2], F.lit(", "), p[3], F.lit(", "), p[4])


def after_last(c: Column, sep: str) -> Column:
    """Text after the last ``sep``; NULL when ``c`` is NULL or has no ``sep``."""
    return F.when(F.instr(c, sep) > 0, F.substring_index(c, sep, -1))


def country_of_address(address: Column) -> Column:
    """The country: text after the last ``', '`` of the address."""
    return after_last(address, ", ")


def strip_space(c: Column) -> Column:
    """``c`` without leading and trailing white space (Unicode white space included)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normalize_handle(c: Column) -> Column:
    """Trimmed and lower-cased; NULL when nothing is left. Used for emails and usernames."""
    t = F.lower(strip_space(c))
    return F.when(t != "", t)


def email_domain(email: Column) -> Column:
    """Lower-cased text after the last ``@`` of the trimmed email; NULL when there is none or it is empty."""
    e = strip_space(email)
    d = F.lower(after_last(e, "@"))
    return F.when(d != "", d)


def postcode_shape(pc: Column) -> Column:
    """``missing``, ``leading_zero``, ``digits``, ``alnum`` (ASCII letters and digits in words separated
    by single spaces, with at least one letter) or ``other``."""
    return (
        F.when(pc.isNull(), F.lit("missing"))
        .when(pc.rlike(r"\A0[0-9]*\z"), F.lit("leading_zero"))
        .when(pc.rlike(r"\A[0-9]+\z"), F.lit("digits"))
        .when(pc.rlike(r"\A[A-Za-z0-9]+( [A-Za-z0-9]+)*\z") & pc.rlike("[A-Za-z]"), F.lit("alnum"))
        .otherwise(F.lit("other"))
    )


def iso_year(text: Column) -> Column:
    """Year of an ISO date text (``YYYY-MM-DD...``) as an integer, else NULL."""
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.substring(text, 1, 4).cast("int"))


def error_kind(error: Column) -> Column:
    """Text before the first colon of an error message, trimmed; the whole text when there is no colon."""
    return strip_space(F.substring_index(error, ":", 1))
