"""Building a table from a declarative column specification.

A specification is a list of column entries (``name``, ``type``, ``pos`` and kind-specific
parameters), as a YAML file would hold them.  Each of the eleven kinds becomes one built-in
expression over ``spark.range(n)``, so the table is generated in parallel and repeatably:

``customseq`` 1..n; ``firstname``; ``prodname`` and ``prodcat`` (product vocabulary);
``customlist`` (``values``); ``customint`` (``start``..``end``); ``customfloat`` (``start``..``end``,
``precision`` decimals); ``customdate`` (``start``..``end``, whole seconds); ``country``
(``countries``); ``website`` (``domain``); ``customuuid`` (a numeric token of at most
``characterlimit`` characters).  An entry without a kind gives nulls.  Columns are ordered by
``pos``; equal positions keep list order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.draws import draw_index, draw_uniform, row_hash
from orderlens.operators.synth import FIRST_NAMES, pick

# Product vocabulary for the prodname and prodcat kinds.
PRODUCT_ADJECTIVES = ["Classic", "Compact", "Deluxe", "Eco", "Foldable", "Handmade", "Premium", "Smart",
                      "Vintage", "Waterproof"]
PRODUCT_MATERIALS = ["Bamboo", "Ceramic", "Cotton", "Glass", "Leather", "Linen", "Marble", "Steel",
                     "Walnut", "Wool"]
PRODUCT_ITEMS = ["Backpack", "Blender", "Bookshelf", "Headphones", "Jacket", "Kettle", "Lamp", "Notebook",
                 "Scarf", "Water Bottle"]
PRODUCT_CATEGORIES = ["Automotive", "Beauty", "Books", "Clothing", "Electronics", "Garden", "Grocery",
                      "Health", "Home", "Jewelry", "Office", "Pet Supplies", "Shoes", "Sports", "Toys"]
WEBSITE_WORDS = ["acme", "bright", "cosmo", "delta", "ember", "fable", "globe", "harbor", "iris", "jade",
                 "kite", "lumen", "maple", "nova", "orbit", "pixel", "quartz", "river", "summit", "terra"]

# A wholesale order book: one entry per column, in table order.
ORDER_SPEC: list[dict] = [
    {"name": "line", "type": "customseq", "start": 100_001},
    {"name": "placed_at", "type": "customdate", "start": "2019-07-01 06:00:00", "end": "2022-06-30 21:59:59"},
    {"name": "buyer", "type": "firstname"},
    {"name": "article", "type": "prodname"},
    {"name": "department", "type": "prodcat"},
    {"name": "pallets", "type": "customint", "start": 2, "end": 48},
    {"name": "pallet_price", "type": "customfloat", "start": 80.0, "end": 960.0, "precision": 1},
    {"name": "ship_to", "type": "country", "countries": ["AT", "BE", "CH", "DK", "NL", "PL", "SE"]},
    {"name": "ordered_through", "type": "website", "domain": [".shop", ".trade"]},
    {"name": "terms", "type": "customlist", "values": ["prepaid", "net 14", "net 60"]},
    {"name": "reference", "type": "customuuid", "characterlimit": 18},
    {"name": "remark", "type": None},
]


def _column(entry: Mapping, seed: int) -> Column:
    kind = entry.get("type")
    tag = f"spec_{entry['name']}"
    row = "_row"
    if not kind:
        return F.lit(None).cast("string")
    if kind == "customseq":
        return (F.col(row) + F.lit(int(entry.get("start", 1)))).cast("long")
    if kind == "firstname":
        return pick(FIRST_NAMES, draw_index(seed, tag, len(FIRST_NAMES), row))
    if kind == "prodname":
        return F.concat_ws(" ", *[pick(words, draw_index(seed, f"{tag}_{i}", len(words), row))
                                  for i, words in enumerate([PRODUCT_ADJECTIVES, PRODUCT_MATERIALS, PRODUCT_ITEMS])])
    if kind == "prodcat":
        return pick(PRODUCT_CATEGORIES, draw_index(seed, tag, len(PRODUCT_CATEGORIES), row))
    if kind == "customlist":
        values = list(entry["values"])
        return pick(values, draw_index(seed, tag, len(values), row))
    if kind == "customint":
        lo, hi = int(entry["start"]), int(entry["end"])
        return (F.lit(lo) + draw_index(seed, tag, hi - lo + 1, row)).cast("int")
    if kind == "customfloat":
        lo, hi = float(entry["start"]), float(entry["end"])
        return F.round(F.lit(lo) + draw_uniform(seed, tag, row) * F.lit(hi - lo), int(entry.get("precision", 2)))
    if kind == "customdate":
        start = F.lit(entry["start"]).cast("timestamp_ntz")
        end = F.lit(entry["end"]).cast("timestamp_ntz")
        seconds = F.timestamp_diff("SECOND", start, end) + 1
        return F.timestamp_add("SECOND", draw_index(seed, tag, seconds, row), start)
    if kind == "country":
        codes = list(entry["countries"])
        return pick(codes, draw_index(seed, tag, len(codes), row))
    if kind == "website":
        domains = list(entry["domain"])
        return F.concat(F.lit("www."), pick(WEBSITE_WORDS, draw_index(seed, f"{tag}_w", len(WEBSITE_WORDS), row)),
                        pick(domains, draw_index(seed, f"{tag}_d", len(domains), row)))
    if kind == "customuuid":
        limit = int(entry.get("characterlimit", 35))
        digits = F.concat(*[F.abs(row_hash(seed, f"{tag}_{i}", row)).cast("string") for i in range(3)])
        return F.substring(digits, 1, limit)
    raise ValueError(f"unknown column kind {kind!r}")


def load_spec(text: str) -> list[dict]:
    """Column entries from YAML text holding a top-level ``columns`` list."""
    try:
        import yaml
    except ImportError as err:
        raise ImportError("reading a YAML specification needs the PyYAML package") from err
    return list(yaml.safe_load(text)["columns"])


def synth_from_spec(spark: SparkSession, spec: Sequence[Mapping], n: int, seed: int = 0) -> DataFrame:
    """A table of ``n`` rows built from ``spec`` (see the module notes)."""
    ordered = [e for _, e in sorted(enumerate(spec), key=lambda p: (p[1].get("pos", 0), p[0]))]
    rows = spark.range(n).withColumnRenamed("id", "_row")
    return rows.select(*[_column(e, seed).alias(e["name"]) for e in ordered])
