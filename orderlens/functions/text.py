"""Text normalisation expressions used by the cleaning steps.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
Spark's ``trim`` removes only the space character U+0020; tabs and other whitespace survive it,
which the cleaning rules rely on.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s without Unicode classes: space, tab, LF, vertical tab, form feed, CR.
ASCII_WHITESPACE = r"[ \t\n\x0B\f\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_trim(c: Column | str) -> Column:
    """Strip spaces from both ends and upper-case (country and city)."""
    return F.upper(F.trim(_col(c)))


# Whitespace other than the plain space.
_OTHER_WHITESPACE = "\t\n\x0b\x0c\r"


def _has_whitespace_work(c: Column) -> Column:
    """True when a whitespace rule could change ``c``: it holds whitespace other than the space,
    or two spaces in a row.  Checked with ``translate`` and ``contains`` (no regular
    expression), so the regular expression runs only on the rare strings that need it."""
    return (F.length(F.translate(c, _OTHER_WHITESPACE, "")) != F.length(c)) | c.contains("  ")


def collapse_whitespace(c: Column | str) -> Column:
    """Turn every ASCII whitespace run into one space, then strip spaces (city)."""
    c = _col(c)
    collapsed = F.when(_has_whitespace_work(c), F.regexp_replace(c, ASCII_WHITESPACE + "+", " ")).otherwise(c)
    return F.trim(collapsed)


def strip_tabs(c: Column | str) -> Column:
    """Delete tab characters and the two-character text backslash-t, then strip spaces (website)."""
    c = _col(c)
    needed = c.contains("\t") | c.contains("\\t")
    return F.trim(F.when(needed, F.regexp_replace(c, r"\\t|\t", "")).otherwise(c))


def normalize_name(c: Column | str) -> Column:
    """Product name: tab/CR/LF runs become a space, runs of two or more whitespace characters
    become one space, spaces are stripped; empty text and the word 'null' in any case become
    null.  A lone vertical tab or form feed is kept."""
    # One pass: a whitespace run of two or more characters, or a lone tab, CR or LF, becomes a
    # space.  This equals replacing tab/CR/LF runs first and then runs of two or more.
    c = _col(c)
    replaced = F.regexp_replace(c, ASCII_WHITESPACE + r"{2,}|[\t\n\r]", " ")
    step = F.trim(F.when(_has_whitespace_work(c), replaced).otherwise(c))
    return nullify_placeholders(step, ["", "null"])


def nullify_placeholders(c: Column | str, tokens: Iterable[str]) -> Column:
    """Null when the lower-cased text is one of ``tokens`` (given in lower case)."""
    c = _col(c)
    return F.when(~F.lower(c).isin(list(tokens)), c)


def nullify_tokens(c: Column | str, tokens: Iterable[str]) -> Column:
    """Null when the text equals one of ``tokens`` exactly (case-sensitive, no trimming)."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def recode(c: Column | str, mapping: dict[str, str]) -> Column:
    """Replace whole values by ``mapping``; other values, and null, pass unchanged."""
    c = _col(c)
    out = None
    for old, new in mapping.items():
        out = (F.when(c == old, F.lit(new)) if out is None else out.when(c == old, F.lit(new)))
    return c if out is None else out.otherwise(c)


def unwrap_list_text(c: Column | str) -> Column:
    """Text written as a one-element list, ``['value']``, becomes ``value``; other text is kept."""
    c = _col(c)
    wrapped = c.startswith("['") & c.endswith("']") & (F.length(c) >= 4)
    return F.when(wrapped, c.substr(F.lit(3), F.length(c) - 4)).otherwise(c)
