"""Item-based recommendations of products that a customer has not yet purchased.

A candidate's score is its highest basket co-occurrence affinity with any product the customer has
purchased, plus a small popularity bonus (after Deshpande and Karypis, "Item-based top-N
recommendation algorithms", 2004).

Each purchased product has a candidate list ranked by that score, and all customers share a global
list ranked by popularity alone. Anything ranked above a candidate in its highest-scoring list also
outranks it in the final result. A customer with n purchased products therefore needs only the top
n + limit entries of each list, and this pruning does not change the result.
"""

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.analytics.customers import filter_attributed_sales
from tillhouse.analytics.products import get_basket_items
from tillhouse.functions.expressions import named_exprs
from tillhouse.operators.itemsets import find_frequent_pairs
from tillhouse.operators.joins import salted_join
from tillhouse.operators.ranking import top_per_group, weight_before
from tillhouse.session import run_concurrently, materialize

# Pseudocount added to each product's basket count to shrink the affinities of rare products.
SHRINKAGE = 10
POPULARITY_WEIGHT = 0.3

# Candidate lists are paginated so that each customer joins only the pages they need.
RANKS_PER_PAGE = 16

# To limit skew, a customer's candidates get one bucket (`lane`) per this many purchased products.
OWNED_PER_LANE = 1_000
OWNED_PER_TASK = 50_000


def recommend(
    silver: DataFrame, cutoff: date, limit: int = 10, min_shared_baskets: int = 2
) -> DataFrame:
    """Return the top `limit` unpurchased products per customer, based on sales before `cutoff`.

    A product pair must co-occur in at least `min_shared_baskets` baskets. A single co-occurrence is
    mostly noise, and would link every pair of products in a bulk order.
    """
    history = filter_attributed_sales(silver).filter(f"sale_date < DATE '{cutoff}'")
    key_cols = ("customer_name", "product_id")
    purchases, affinities = run_concurrently(
        silver.sparkSession,
        lambda: materialize(history.select(*key_cols).distinct(), "owned"),
        lambda: _compute_affinities(history, min_shared_baskets),
    )
    candidates = _rank_candidates(purchases, affinities)
    candidate_pages = candidates.groupBy(
        "bought", *named_exprs(page=f"rank div {RANKS_PER_PAGE}")
    ).agg(*named_exprs(entries="collect_list(struct(product_id, score))"))
    customer_pages = salted_join(
        _select_candidate_pages(purchases, candidates, limit),
        {("bought", "page"): candidate_pages},
    )
    parallelism = silver.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, purchases.count() // OWNED_PER_TASK)
    order_by = "score DESC, product_id"
    return (
        _bucket_candidates(customer_pages)
        .repartition(num_partitions, "customer_name", "lane")
        .selectExpr("customer_name", "lane", "inline(entries)")
        .groupBy("lane", *key_cols)
        .agg(*named_exprs(score="max(score)", is_owned="any(score IS NULL)"))
        .filter("NOT is_owned")
        .transform(top_per_group, ["customer_name", "lane"], order_by, limit)
        .select(*key_cols, "score")
        .transform(top_per_group, ["customer_name"], order_by, limit)
        .select("customer_name", "position", "product_id", "score")
    )


def _compute_affinities(history: DataFrame, min_shared_baskets: int) -> DataFrame:
    """Compute the smoothed share of baskets containing `bought` that also contain `product_id`."""
    basket_items = get_basket_items(history)
    basket_counts = materialize(
        basket_items.groupBy(named_exprs(bought="item")).count(), "holders"
    )
    pairs = materialize(find_frequent_pairs(basket_items, min_shared_baskets), "pairs")
    directed_pairs = pairs.selectExpr(
        "stack(2, a, b, b, a) AS (bought, product_id)", "baskets"
    )
    return salted_join(directed_pairs, {("bought",): basket_counts}).selectExpr(
        "bought", "product_id", f"baskets / (count + {SHRINKAGE}) AS affinity"
    )


def _rank_candidates(purchases: DataFrame, affinities: DataFrame) -> DataFrame:
    """Build candidate lists with `score`, `rank` and `length`; the global one has null `bought`."""
    customer_count = purchases.selectExpr("count(DISTINCT customer_name)").scalar()
    popularity = materialize(
        purchases.groupBy("product_id")
        .count()
        .withColumn("customers", customer_count)
        .selectExpr(
            "product_id", f"{POPULARITY_WEIGHT}D * (count / customers) AS bonus"
        ),
        "popularity",
    )
    candidates = (
        salted_join(affinities, {("product_id",): popularity})
        .selectExpr("bought", "product_id", "-(affinity + bonus) AS negated")
        .union(popularity.selectExpr("NULL", "product_id", "-bonus"))
    )
    ranked = weight_before(candidates, ["negated", "product_id"], keys=["bought"])
    columns = named_exprs(score="-negated", rank="weight_before", length="group_weight")
    return materialize(ranked.select("bought", "product_id", *columns), "lists")


def _select_candidate_pages(
    purchases: DataFrame, candidates: DataFrame, limit: int
) -> DataFrame:
    """Select enough pages of each of a customer's lists to yield `limit` unpurchased products."""
    depths = purchases.groupBy("customer_name").agg(
        *named_exprs(depth=f"count(*) + {limit}")
    )
    depths = materialize(depths, "depths")
    global_list_keys = depths.selectExpr("customer_name", "NULL")
    list_keys = purchases.toDF("customer_name", "bought").union(global_list_keys)
    lengths = candidates.filter(f"rank = {RANKS_PER_PAGE}").select("bought", "length")
    last_page = f"(least(depth, coalesce(length, 1)) - 1) div {RANKS_PER_PAGE}"
    return salted_join(
        list_keys, {("customer_name",): depths, ("bought",): lengths}
    ).selectExpr(
        "customer_name",
        f"int(ceil(depth / {OWNED_PER_LANE})) AS lanes",
        "bought",
        f"explode(sequence(0, {last_page})) AS page",
    )


def _bucket_candidates(pages: DataFrame) -> DataFrame:
    """Assign page `entries` to a hash bucket (`lane`) that is stable per customer and product.

    The purchased product is appended to its first page with a null score, which flags it for
    exclusion. Pages are split into single entries only for customers with several buckets.
    """
    purchased_marker = "array(struct(bought AS product_id, double(NULL) AS score))"
    marked_entries = f"coalesce(entries, array()) || if(page = 0 AND bought IS NOT NULL, {purchased_marker}, array())"
    chunks = "if(lanes = 1, array(entries), transform(entries, entry -> array(entry)))"
    return (
        pages.selectExpr("customer_name", "lanes", f"{marked_entries} AS entries")
        .selectExpr("customer_name", "lanes", f"explode({chunks}) AS entries")
        .select(
            "customer_name",
            "entries",
            *named_exprs(lane="pmod(hash(entries.product_id), lanes)"),
        )
    )
