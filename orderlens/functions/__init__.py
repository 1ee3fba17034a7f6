"""Column expressions: text normalisation, ID formatting and repeatable random draws."""

from orderlens.functions.text import (
    collapse_whitespace,
    normalize_name,
    nullify_placeholders,
    nullify_tokens,
    recode,
    strip_tabs,
    upper_trim,
    unwrap_list_text,
)
from orderlens.functions.values import (
    format_id,
    format_price,
    format_timestamp,
    parse_timestamp,
    shift_days,
    site_name,
)
from orderlens.functions.draws import draw_index, draw_uniform, row_hash

__all__ = [
    "collapse_whitespace",
    "normalize_name",
    "nullify_placeholders",
    "nullify_tokens",
    "recode",
    "strip_tabs",
    "upper_trim",
    "unwrap_list_text",
    "format_id",
    "format_price",
    "format_timestamp",
    "parse_timestamp",
    "shift_days",
    "site_name",
    "draw_index",
    "draw_uniform",
    "row_hash",
]
