"""Value formatting and arithmetic expressions: IDs, prices, timestamps and host names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_id(c: Column | str, prefix: str = "") -> Column:
    """A number as text ID with an optional prefix, e.g. ``oid_17``; null stays null."""
    return F.concat(F.lit(prefix), _col(c).cast("string"))


def format_timestamp(c: Column | str) -> Column:
    """A timestamp without zone as ``yyyy-MM-dd HH:mm:ss`` text, whole seconds.

    Built from the date and time fields, so the session time zone never takes part (a local
    time that a daylight-saving change skips in that zone is still written as recorded)."""
    c = _col(c)
    return F.when(c.isNotNull(), F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d", F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
        F.second(c)))


def parse_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a timestamp without zone; null when it does not parse
    (a malformed text or an impossible date).  No time zone takes part."""
    c = _col(c)
    well_formed = c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    return F.when(well_formed, c.try_cast("timestamp_ntz"))


def shift_days(c: Column | str, days: int = 10950) -> Column:
    """Move a timestamp by whole days (10,950 days is 365 x 30, a little under 30 years)."""
    return F.timestamp_add("DAY", F.lit(days), _col(c))


def format_price(c: Column | str) -> Column:
    """A price as text with exactly two decimals and no grouping, e.g. ``1898.81``."""
    c = _col(c)
    return F.when(c.isNotNull(), F.format_string("%.2f", c))


def site_name(company: Column | str, suffix: Column | str, ending: Column | str) -> Column:
    """A shop's host name: ``www.``, the company name's first word in lower case with letters a-z and
    digits only, a suffix and an ending.  A null or blank company adds nothing."""
    first = F.split(F.regexp_replace(F.coalesce(_col(company), F.lit("")), r"^\s+", ""), r"\s").getItem(0)
    return F.concat(F.lit("www."), F.regexp_replace(F.lower(first), "[^a-z0-9]", ""), _col(suffix), _col(ending))
