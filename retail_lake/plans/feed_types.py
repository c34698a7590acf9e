"""Type rules on the raw products of each feed run, before they are landed.

Values are checked as the JSON kind they have in the response, so text that
merely looks like an object or a list is told from a real one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.operators.rules import Rule, run_suite
from retail_lake.sources.tables import read_table

NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def feed_type_rules() -> list[Rule]:
    """Every value must fit its column in the product table; a missing or null
    field passes."""
    def kind(path: str) -> Column:
        return F.schema_of_variant(F.try_variant_get("product", path, "variant"))

    def number(field: str) -> Column:
        """The text of a number, or of text that holds only one; else ''."""
        text = F.try_variant_get("product", f"$.{field}", "string")
        scalar = ~kind(f"$.{field}").rlike("^(ARRAY|OBJECT|BOOLEAN)")
        return F.when(scalar & text.rlike(NUMBER), text).otherwise("")

    def present(field: str) -> Column:
        return F.coalesce(kind(f"$.{field}") != "VOID", F.lit(False))

    whole = number("sku").try_cast("decimal(38,18)")
    fits = F.coalesce((whole == F.floor(whole)) & whole.between(-(2**63), 2**63 - 1), F.lit(False))
    return [
        Rule("product_type", F.coalesce(kind("$").startswith("OBJECT"), F.lit(False))),
        Rule("sku_type", ~present("sku") | fits),
        Rule("regular_price_type", ~present("regularPrice") | (number("regularPrice") != "")),
        Rule("sale_price_type", ~present("salePrice") | (number("salePrice") != "")),
        Rule("name_type", ~present("name") | ~kind("$.name").rlike("^(ARRAY|OBJECT)")),
        Rule("category_path_type", ~present("categoryPath") | kind("$.categoryPath").startswith("ARRAY")),
    ]


def validate_feed_types(pages: DataFrame) -> DataFrame:
    """Rule results with one batch per feed run, ``feed_id/run_date/attempt``.

    Checked are the elements of ``products`` in every page that was answered with
    status 200 and a JSON object. A run without such elements passes with 0 rows.
    """
    body = F.when(F.col("http_status") == 200, F.try_parse_json("body"))
    elements = pages.select(
        F.concat_ws("/", "feed_id", "run_date", "attempt").alias("batch_id"),
        F.posexplode_outer(F.try_variant_get(body, "$.products", "array<variant>")).alias("pos", "product"))
    return run_suite(elements, "bronze_products", feed_type_rules(), batch_column="batch_id", counted=F.col("pos").isNotNull())


def validate_feed_types_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_feed_types(read_table(spark, data_dir, "feed_pages"))
