"""Row rules: predicates that judge each row alone, and the filters built from them.

Every predicate is a ``Column``; null input fails a rule (``coalesce(rule, false)``), so a rule
never keeps a row because a comparison with null is unknown.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.schema import (
    ALLOWED_COUNTRIES,
    ORDER_ID_PATTERN,
    PRODUCT_ID_PATTERN,
    RAW_FLAGS,
    VALID_FLAGS,
)

PLACE_COLUMNS = ["country", "city", "ecommerce_website_name"]


def holds(rule: Column) -> Column:
    """True only when the rule is true; null counts as broken."""
    return F.coalesce(rule, F.lit(False))


def all_present(cols: Iterable[str]) -> Column:
    return F.expr("true") if not cols else _and([F.col(c).isNotNull() for c in cols])


def _and(preds: Sequence[Column]) -> Column:
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def complete_line() -> Column:
    """An order time, a product ID and a positive quantity."""
    return F.col("datetime").isNotNull() & F.col("product_id").isNotNull() & (F.col("qty") > 0)


def allowed(col: str = "country", values: Sequence[str] = ALLOWED_COUNTRIES) -> Column:
    return F.col(col).isin(list(values))


def not_blank(col: str = "product_name") -> Column:
    return F.length(F.trim(F.col(col))) > 0


def gate_rules(flags: Sequence[str] = VALID_FLAGS) -> list[tuple[str, Column]]:
    """The final validity gate as named rules, in the order a row is judged."""
    return [
        ("order_id", F.col("order_id").rlike(ORDER_ID_PATTERN)),
        ("product_id", F.col("product_id").rlike(PRODUCT_ID_PATTERN)),
        ("category", F.col("product_category").isNotNull()),
        ("qty", F.col("qty") > 0),
        ("price", F.col("price") > 0),
        ("datetime", F.col("datetime").isNotNull()),
        ("flag", F.col("payment_txn_success").isin(list(flags))),
    ]


def passes(rules: Sequence[tuple[str, Column]]) -> Column:
    return _and([holds(rule) for _, rule in rules])


def first_failed_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule a row breaks, or null when it passes them all."""
    out = None
    for name, rule in rules:
        broken = ~holds(rule)
        out = F.when(broken, F.lit(name)) if out is None else out.when(broken, F.lit(name))
    return out


def quarantine_rules() -> list[tuple[str, Column]]:
    """Per-row validity of raw lines; the raw flag may still be 'F', which means 'N'."""
    return gate_rules(flags=RAW_FLAGS)
