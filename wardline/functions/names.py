"""Person-name keys used to match people across systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.constants import SUMMARY_MARKERS


def normalize_person_name(raw: Column) -> Column:
    """Person key of the booking system's patient cell ``<seq> Surname First Patronymic, <year>``.

    The cell is split on single spaces (so doubled spaces give empty tokens); tokens 1-3
    are joined by single spaces, commas are removed from token 3 only, and the result is
    upper-cased with Unicode rules. Null when the cell is null or has fewer than 4 tokens.
    """
    tokens = F.split(raw, " ", -1)
    key = F.concat_ws(
        " ",
        F.get(tokens, 1),
        F.get(tokens, 2),
        F.regexp_replace(F.get(tokens, 3), ",", ""),
    )
    return F.when(F.size(tokens) >= 4, F.upper(key))


def person_key(name: Column) -> Column:
    """Prescription person key: the name upper-cased, not trimmed."""
    return F.upper(name)


def plain_name(name: Column) -> Column:
    """A name for comparing spellings: upper case, Ё as Е, single spaces and none outside."""
    return F.trim(F.regexp_replace(F.translate(F.upper(name), "Ё", "Е"), " +", " "))


def surname(name: Column) -> Column:
    """Text before the first space (the whole text when there is none; null stays null)."""
    return F.substring_index(name, " ", 1)


def strip_outer_space(text: Column) -> Column:
    """Text without leading and trailing white space."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def is_summary_row(division: Column, markers=SUMMARY_MARKERS) -> Column:
    """True when a booking row is an embedded summary (max, total, mean or count) row.

    The markers match anywhere, ignoring case with Unicode rules so Cyrillic capitals
    match too. A null division is not a summary row.
    """
    pattern = "(?iu)" + "|".join(markers)
    return F.coalesce(division.rlike(pattern), F.lit(False))
