"""Product rankings, discount analysis and market basket analysis."""

from pyspark.sql import DataFrame

from tillhouse.functions.dates import month_start
from tillhouse.functions.expressions import named_exprs
from tillhouse.functions.money import safe_ratio, total
from tillhouse.operators.itemsets import find_frequent_pairs, frequent_sets
from tillhouse.operators.joins import match
from tillhouse.operators.ranking import top_per_group
from tillhouse.session import materialize


def get_top_products(silver: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top products by revenue per month and category, with their revenue share."""
    group_keys = ["sale_month", "category"]
    product_totals = (
        silver.filter("transaction_date IS NOT NULL")
        .groupBy(
            *named_exprs(sale_month=month_start("transaction_date")),
            "category",
            "product_id",
        )
        .agg(*named_exprs(revenue=total("total_amount"), items=total("quantity")))
        .transform(materialize, "monthly-products")
    )
    group_totals = product_totals.groupBy(group_keys).agg(
        *named_exprs(group_revenue="sum(revenue)")
    )
    top_products = top_per_group(
        product_totals, group_keys, "revenue DESC, product_id", limit
    )
    return match(top_products, group_totals, group_keys).select(
        *group_keys,
        "position",
        "product_id",
        "revenue",
        "items",
        *named_exprs(revenue_share=safe_ratio("revenue", "group_revenue")),
    )


def aggregate_sales_by_discount(silver: DataFrame) -> DataFrame:
    """Aggregate sales by category and discount rate, in bands of ten percentage points."""
    scaled_discount = "10 * coalesce(discount, 0)"
    list_amount = "(price * quantity)"
    # Integer division is exact but truncates toward zero; subtract 1 on a negative remainder to floor.
    band_expr = f"10 * ({scaled_discount} div {list_amount} - int({scaled_discount} % {list_amount} < 0))"
    return silver.groupBy(
        "category",
        *named_exprs(band=f"if(price > 0 AND quantity > 0, {band_expr}, NULL)"),
    ).agg(
        *named_exprs(
            row_count="count(*)",
            items=total("quantity"),
            revenue=total("total_amount"),
            discounts=total("discount"),
            average_price=safe_ratio("sum(price)", "count(price)"),
        )
    )


def find_product_pairs(silver: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Find product pairs in at least `min_baskets` transactions, with their confidence and lift."""
    basket_items = get_basket_items(silver)
    item_counts = basket_items.groupBy("item").count()
    return (
        find_frequent_pairs(basket_items, min_baskets)
        .transform(match, item_counts.toDF("a", "with_a"), ["a"])
        .transform(match, item_counts.toDF("b", "with_b"), ["b"])
        .transform(_with_basket_count, basket_items)
        .select(
            named_exprs(
                product_a="a",
                product_b="b",
                baskets="baskets",
                confidence_a="baskets / with_a",
                confidence_b="baskets / with_b",
                lift="(baskets / with_a) / (with_b / all_baskets)",
            )
        )
    )


def find_frequent_itemsets(silver: DataFrame, min_baskets: int = 10) -> DataFrame:
    """Find itemsets of two or more products that occur in at least `min_baskets` transactions."""
    basket_items = get_basket_items(silver)
    return (
        frequent_sets(basket_items, min_baskets)
        .transform(_with_basket_count, basket_items)
        .select(
            named_exprs(
                products="array_join(items, ',')",
                set_size="size(items)",
                baskets="baskets",
                support="baskets / all_baskets",
            )
        )
    )


def get_basket_items(silver: DataFrame) -> DataFrame:
    """Return distinct transaction and product ID pairs as `basket` and `item` columns."""
    basket_items = silver.select(
        named_exprs(basket="transaction_id", item="product_id")
    ).distinct()
    return materialize(basket_items, "baskets")


def _with_basket_count(rows: DataFrame, basket_items: DataFrame) -> DataFrame:
    return rows.withColumn(
        "all_baskets", basket_items.selectExpr("count(DISTINCT basket)").scalar()
    )
