"""Small helpers for column arguments and column names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    """Accept a column or a column name (names may hold dots or spaces)."""
    return col if isinstance(col, Column) else F.col(f"`{col}`")


def normalize_name(name: str) -> str:
    """Lower-case a column name and turn each space into ``_``; other characters stay."""
    return name.lower().replace(" ", "_")


def is_snake_case(name: str) -> bool:
    """At least one cased letter, no upper-case letter and no space."""
    return name.islower() and " " not in name


def name_collisions(names: Iterable[str]) -> dict[str, list[str]]:
    """Normalised names that more than one original name maps to."""
    groups: dict[str, list[str]] = {}
    for name in names:
        groups.setdefault(normalize_name(name), []).append(name)
    return {norm: originals for norm, originals in groups.items() if len(originals) > 1}


def normalize_name_col(col: Column | str) -> Column:
    """:func:`normalize_name` over a column of names."""
    return F.replace(F.lower(as_column(col)), F.lit(" "), F.lit("_"))


def is_snake_case_col(col: Column | str) -> Column:
    """:func:`is_snake_case` over a column of names."""
    c = as_column(col)
    has_cased = F.upper(c) != F.lower(c)
    no_upper = c == F.lower(c)
    return has_cased & no_upper & ~c.contains(" ")


def split_name(col: Column | str, part: int) -> Column:
    """The ``part``-th piece (from 1) of a name split at every single space;
    ``''`` when there is no such piece, NULL for NULL."""
    return F.split_part(as_column(col), F.lit(" "), F.lit(part))


def source_dir(path_col: Column | str) -> Column:
    """A file path up to and including its last ``/``."""
    return F.regexp_extract(as_column(path_col), r"^(.*/)", 1)
