"""Keeping a written clean table up to date as further deliveries of order lines arrive.

A new line can take earlier ones back: a second transaction ID removes its whole order, and a second
name removes every line of its product.  An order that goes this way takes its names along, so a
product can come back, too.  Each load therefore keeps what later ones need: the prepared lines
(places and completeness checked, repeats removed), the conflicting orders, and how many lines carry
each product name.  It reads earlier lines only for orders in the delivery and for products that come
back.  The clean table is copied without the lines taken back, which needs no shuffle of it.

Every load writes a new run folder with the tables below; ``clean`` is the last of them.  A load that
was interrupted leaves an unfinished folder, which is ignored, and can simply be repeated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.cleaning import apply_steps, completeness_steps, dedup_step, integrity_steps, place_steps
from orderlens.runtime import cut_lineage, finished, latest_finished, output_dir
from orderlens.schema import ORDER_COLUMNS, ORDER_SCHEMA

_NAMES = "product_id string, product_name string, lines long"


def clean_table(spark: SparkSession, out: str) -> DataFrame:
    """The clean lines of all deliveries loaded into ``out`` so far."""
    return spark.read.schema(ORDER_SCHEMA).parquet(f"{latest_finished(spark, out, table='clean')}/clean")


def _steps(lines: DataFrame, *names: str) -> DataFrame:
    return apply_steps(lines, [step for step in integrity_steps() if step.name in names])


def _named(lines: DataFrame) -> DataFrame:
    return _steps(lines, "normalise_name", "blank_product_name")


def _of_orders(lines: DataFrame, orders: DataFrame, how: str) -> DataFrame:
    """The lines of the given orders (``left_semi``) or of all others (``left_anti``).  Lines without an
    order ID belong together."""
    orders = orders.select(F.col("order_id").alias("_order"))
    return lines.join(orders, lines["order_id"].eqNullSafe(orders["_order"]), how)


def _of_products(lines: DataFrame, products: DataFrame, how: str) -> DataFrame:
    return lines.join(products.select("product_id"), "product_id", how).select(*lines.columns)


def _unseen(lines: DataFrame, earlier: DataFrame) -> DataFrame:
    """The lines that differ from all earlier ones; nulls are equal."""
    seen = earlier.withColumnsRenamed({c: f"_{c}" for c in ORDER_COLUMNS})
    return lines.join(seen, [lines[c].eqNullSafe(seen[f"_{c}"]) for c in ORDER_COLUMNS], "left_anti")


def load_delivery(delivery: DataFrame, out: str) -> DataFrame:
    """Bring the clean table in ``out`` up to date with a further delivery of raw order lines.

    Returns the difference: every clean row ``added`` or ``removed`` (column ``change``), as often as it
    occurs.  The table then holds exactly what the full clean gives for all deliveries together.  The
    first load starts the table.  Lines that were delivered before change nothing."""
    spark = delivery.sparkSession
    runs = list(finished(spark, out, table="clean"))
    stored = lambda table, schema, of: (spark.read.schema(schema).parquet(*[f"{run}/{table}" for run in of]) if of
                                        else spark.createDataFrame([], schema))
    lines, conflicting = stored("lines", ORDER_SCHEMA, runs), stored("conflicting_orders", "order_id string", runs)
    names, clean = stored("names", _NAMES, runs[:1]), stored("clean", ORDER_SCHEMA, runs[:1])
    run = output_dir(spark, "load_delivery", out=out)

    def keep(df: DataFrame, table: str) -> DataFrame:
        df.write.parquet(f"{run}/{table}")
        return spark.read.schema(df.schema).parquet(f"{run}/{table}")

    # Lines not seen before.  Equal lines share their order, so only its lines are compared; the first
    # delivery has nothing to be compared with.
    prepared, earlier = apply_steps(delivery, [*place_steps(), *completeness_steps(), dedup_step()]), lines
    if runs:
        prepared = cut_lineage(prepared)
        earlier = cut_lineage(_of_orders(lines, prepared.select("order_id").distinct(), "left_semi"))
        prepared = _unseen(prepared, earlier)
    new = keep(prepared, "lines")

    # Orders that have several transaction IDs now, and those that had only one before.
    ids = lambda df, before: df.dropna(subset=["order_id", "payment_txn_id"]).select(
        "order_id", "payment_txn_id", F.lit(before).alias("before"))
    several = cut_lineage(
        ids(earlier, 1).unionByName(ids(new, 0)).groupBy("order_id", "payment_txn_id").agg(F.max("before").alias("before"))
        .groupBy("order_id").agg(F.count("*").alias("now"), F.sum("before").alias("before")).where("now > 1"))
    turned = keep(several.where("before < 2").select("order_id"), "conflicting_orders")

    # How many lines carry each product name, before and now.
    come = _named(_of_orders(new, several, "left_anti"))
    gone = _named(_of_orders(earlier, turned, "left_semi"))
    changes = [names.select("product_id", "product_name", F.col("lines").alias("before"), F.col("lines").alias("now"))]
    changes += [df.select("product_id", "product_name", F.lit(0).alias("before"), F.lit(n).alias("now"))
                for df, n in ((come, 1), (gone, -1))]
    counts = cut_lineage(reduce(DataFrame.unionByName, changes).groupBy("product_id", "product_name").agg(
        F.sum("before").alias("before"), F.sum("now").alias("now")))
    keep(counts.where("now > 0").select("product_id", "product_name", F.col("now").alias("lines")), "names")
    products = cut_lineage(counts.groupBy("product_id").agg(
        (F.count_if(F.col("before") > 0) > 1).alias("before"), (F.count_if(F.col("now") > 0) > 1).alias("now"))
        .where("before OR now"))

    # Lines of products that stay, and all lines of products that come back.
    back = products.where("before AND NOT now")
    returned = _named(_of_orders(_of_orders(_of_products(lines.unionByName(new), back, "left_semi"), conflicting, "left_anti"),
                                 turned, "left_anti"))
    added = _steps(_of_products(come, products, "left_anti").unionByName(returned), "recode_flag", "invalid")
    lost = products.where("now AND NOT before")
    without = _of_products(clean, lost, "left_anti")
    removed = _of_products(clean, lost, "left_semi").unionByName(_of_orders(without, turned, "left_semi"))
    marked = lambda df, change: df.select(F.lit(change).alias("change"), *ORDER_COLUMNS)
    difference = keep(marked(added, "added").unionByName(marked(removed, "removed")), "difference")
    keep(_of_orders(without, turned, "left_anti").select(*ORDER_COLUMNS).unionByName(
        difference.where("change = 'added'").select(*ORDER_COLUMNS)), "clean")
    return difference
