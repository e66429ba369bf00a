"""Text Column functions for the free-text shelter fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Status words that mean the animal was sterilised.
FIXED_STATUSES = ("Spayed", "Neutered")


def sex_status(col: Column | str) -> tuple[Column, Column]:
    """Split ``Spayed Female`` into (``Fixed``, ``Female``).

    Null or ``Unknown`` gives (``Unknown``, ``Unknown``).  Otherwise the status is
    the text before the first space and the sex the text after it (null when
    there is no space); ``Spayed`` and ``Neutered`` become ``Fixed``.
    """
    x = _c(col)
    unknown = x.isNull() | (x == F.lit("Unknown"))
    pos = F.instr(x, " ")
    head = F.substring_index(x, " ", 1)
    tail = F.when(pos > 0, x.substr(pos + 1, F.length(x)))
    status = F.when(unknown, F.lit("Unknown")).when(head.isin(*FIXED_STATUSES), F.lit("Fixed")).otherwise(head)
    sex = F.when(unknown, F.lit("Unknown")).otherwise(tail)
    return status, sex


# Divisor that turns an age unit into years; singular and plural forms.
AGE_UNIT_DIVISORS = {
    "year": 1.0, "years": 1.0,
    "month": 12.0, "months": 12.0,
    "week": 52.0, "weeks": 52.0,
    "day": 365.0, "days": 365.0,
}


def decimal_number(col: Column | str) -> Column:
    """Text in decimal notation as a double; anything else, ``NaN``, ``Infinity`` and ``1d`` included, gives null."""
    x = _c(col)
    return F.when(x.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), x.try_cast("double"))


def age_in_years(col: Column | str, missing: float = -1.0) -> Column:
    """``<number> <unit>`` as fractional years; null, an unknown unit or a bad number gives ``missing``."""
    x = _c(col)
    number = decimal_number(F.split_part(x, F.lit(" "), F.lit(1)))
    unit = F.split_part(x, F.lit(" "), F.lit(2))
    divisor = F.lit(None).cast("double")
    for name, value in AGE_UNIT_DIVISORS.items():
        divisor = F.when(unit == F.lit(name), F.lit(value)).otherwise(divisor)
    years = number / divisor
    return F.when(x.isNull() | years.isNull(), F.lit(missing)).otherwise(years).cast("double")


def normalize_breed(col: Column | str) -> Column:
    """Lower-case breed text; ``black/tan`` is one colour word, so it becomes ``black-tan``."""
    return F.replace(F.lower(_c(col)), F.lit("black/tan"), F.lit("black-tan"))


# Substrings flagged in the normalised breed text, with their output names.
BREED_KEYWORDS = {"mix": "mix", "shorthair": "shorthair", "medium hair": "medium_hair",
                  "longhair": "longhair"}


def keyword_flags(col: Column | str, keywords: dict[str, str] = BREED_KEYWORDS) -> dict[str, Column]:
    """0/1 substring flags per keyword; a null text gives 0."""
    x = _c(col)
    return {name: F.coalesce(x.contains(word).cast("int"), F.lit(0)) for word, name in keywords.items()}


def strip_keywords(col: Column | str, keywords=tuple(BREED_KEYWORDS)) -> Column:
    """Remove each keyword in turn, replace double spaces once and trim the ends."""
    x = _c(col)
    for word in keywords:
        x = F.replace(x, F.lit(word), F.lit(""))
    x = F.replace(x, F.lit("  "), F.lit(" "))
    return F.trim(x)


def breed_parts(col: Column | str) -> Column:
    """Normalised breed text without keywords, split on ``/`` (parts are not trimmed)."""
    return F.split(strip_keywords(normalize_breed(col)), "/")


def color_tokens(col: Column | str, max_tokens: int = 4) -> Column:
    """Lower-cased colour split on ``/`` or one white-space character; the first tokens."""
    return F.slice(F.split(F.lower(_c(col)), r"[/\s]"), 1, max_tokens)


def missing_flag(col: Column | str) -> Column:
    """1 when the value is missing, else 0."""
    return _c(col).isNull().cast("int")
