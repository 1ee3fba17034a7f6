"""The cleaning and reports as Structured Streaming queries over arriving order files."""

from orderlens.streaming.orders import (
    category_revenue,
    clean_rows,
    dedup_lines,
    hourly_orders,
    order_stream,
    run_append,
    run_complete,
)

__all__ = [
    "category_revenue",
    "clean_rows",
    "dedup_lines",
    "hourly_orders",
    "order_stream",
    "run_append",
    "run_complete",
]
