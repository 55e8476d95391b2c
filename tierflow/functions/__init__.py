"""Column expressions: strict date parsing, name handling and path handling."""

from tierflow.functions.columns import (
    as_column,
    is_snake_case,
    is_snake_case_col,
    name_collisions,
    normalize_name,
    normalize_name_col,
    source_dir,
    split_name,
)
from tierflow.functions.dates import (
    DAY_FIRST,
    ISO_DATE,
    day_first_is_calendar_error,
    day_first_to_iso,
    in_trailing_window,
    iso_text,
    month_end,
    parse_day_first,
    parse_iso,
    utc_date,
)

__all__ = [
    "DAY_FIRST",
    "ISO_DATE",
    "as_column",
    "day_first_is_calendar_error",
    "day_first_to_iso",
    "in_trailing_window",
    "is_snake_case",
    "is_snake_case_col",
    "iso_text",
    "month_end",
    "name_collisions",
    "normalize_name",
    "normalize_name_col",
    "parse_day_first",
    "parse_iso",
    "source_dir",
    "split_name",
    "utc_date",
]
