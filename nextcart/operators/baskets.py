"""Basket analytics: orders, order sizes, segments, best sellers and co-purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextcart.operators.item_cf import co_occurrence
from nextcart.operators.profile import summary_aggs
from nextcart.session import run_folder, written

SEGMENTS = ["ocasional", "regular", "super_user"]  # segment labels, spelling as used in reports
HISTOGRAM_BINS = 50


def segment_of(n_orders: Column) -> Column:
    """'ocasional' up to 3 orders, 'regular' 4 to 10, 'super_user' above 10 (bins closed on the right)."""
    return (
        F.when(n_orders <= 3, F.lit("ocasional"))
        .when(n_orders <= 10, F.lit("regular"))
        .otherwise(F.lit("super_user"))
    )


def orders_per_user(orders: DataFrame) -> DataFrame:
    """(user_id, n_orders): distinct orders per user over every eval_set."""
    return orders.select("order_id", "user_id").dropDuplicates(["order_id"]).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_orders")
    )


def items_per_order(lines: DataFrame) -> DataFrame:
    """(order_id, n_items): prior lines per order, repeats counted."""
    return lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_items"))


def orders_by(orders: DataFrame, column: str) -> DataFrame:
    """(column, n): distinct orders per value of an order attribute; a null value gets its own row."""
    return orders.select("order_id", column).dropDuplicates(["order_id"]).groupBy(column).agg(
        F.count(F.lit(1)).alias("n")
    )


def segment_users(per_user: DataFrame) -> DataFrame:
    """(user_id, n_orders, segment)."""
    return per_user.select("user_id", "n_orders", segment_of(F.col("n_orders")).alias("segment"))


def segment_distribution(segments: DataFrame) -> DataFrame:
    """(segment, n_users, share): all three segments, share rounded half-even to 4 places."""
    counts = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("n_users"))
    labels = segments.sparkSession.range(1).select(F.explode(F.array(*[F.lit(s) for s in SEGMENTS])).alias("segment"))
    joined = labels.join(F.broadcast(counts), "segment", "left").fillna({"n_users": 0})
    total = F.sum("n_users").over(Window.partitionBy(F.lit(1)))
    return joined.select(
        "segment",
        F.col("n_users").cast("bigint"),
        F.coalesce(F.bround(F.try_divide(F.col("n_users").cast("double"), total), 4), F.lit(0.0)).alias("share"),
    )


def distribution_row(measure: str, values: DataFrame, column: str) -> DataFrame:
    return values.agg(*summary_aggs(F.col(column).cast("double"))).select(
        F.lit(measure).alias("measure"),
        F.col("count").cast("bigint"),
        *[F.col(c).cast("double") for c in ["mean", "std", "min", "q1", "median", "q3", "max"]],
    )


def reorder_rate(lines: DataFrame) -> DataFrame:
    """(rate, n_lines): mean of the stored reordered flag over lines where it is set."""
    return lines.filter(F.col("reordered").isNotNull()).agg(
        F.avg(F.col("reordered").cast("double")).alias("rate"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def count_histogram(measure: str, values: DataFrame, column: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of an integer measure: (measure, bin, bin_lo, bin_hi, n).

    Bin b covers [lo + (b-1)w, lo + bw) with w = (hi - lo) / bins and the last bin also
    holds hi. Bins are assigned in integer arithmetic, floor((v - lo) * bins / (hi - lo)),
    so no value lands on the wrong side of an edge by rounding. Empty bins are listed.
    """
    v = F.col(column).cast("bigint")
    lo, hi = values.agg(F.min(v), F.max(v)).first()
    spark = values.sparkSession
    if lo is None:
        return spark.range(0).select(
            F.lit(measure).alias("measure"), F.lit(0).alias("bin"), F.lit(0.0).alias("bin_lo"),
            F.lit(0.0).alias("bin_hi"), F.lit(0).cast("bigint").alias("n"),
        )
    if hi == lo:
        bin_expr = F.lit(1)
    else:
        bin_expr = F.least(F.floor((v - F.lit(lo)) * F.lit(bins) / F.lit(hi - lo)) + 1, F.lit(bins))
    counts = values.groupBy(bin_expr.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    width = (hi - lo) / float(bins)
    return grid.join(F.broadcast(counts), "bin", "left").select(
        F.lit(measure).alias("measure"),
        "bin",
        (F.lit(float(lo)) + (F.col("bin") - 1) * F.lit(width)).alias("bin_lo"),
        (F.lit(float(lo)) + F.col("bin") * F.lit(width)).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def top_products(counts: DataFrame, n: int) -> DataFrame:
    """(rank, product_id, n_purchases) of the n best sellers, ties to the smaller id."""
    order = [F.desc("n_purchases"), F.asc("product_id")]
    return counts.orderBy(*order).limit(n).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "product_id", "n_purchases"
    )


def department_purchases(lines: DataFrame, products: DataFrame, departments: DataFrame) -> DataFrame:
    """(department, n_lines): lines per department name; unknown departments dropped."""
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_product.join(products.select("product_id", "department_id"), "product_id")
        .join(F.broadcast(departments.select("department_id", "department")), "department_id")
        .groupBy("department")
        .agg(F.sum("n").cast("bigint").alias("n_lines"))
    )


def basket_incidence(lines: DataFrame, top: DataFrame) -> DataFrame:
    """(order_id, product_id): distinct pairs of orders and top products (a row means 1)."""
    return lines.join(F.broadcast(top.select("product_id")), "product_id").select("order_id", "product_id").distinct()


def co_purchase(incidence: DataFrame, top: DataFrame, products: DataFrame) -> DataFrame:
    """(product_a, product_b, name_a, name_b, n_orders) over the full grid of top products.

    Pairs per order are bounded by the square of the top-list size. The grid is built by
    exploding the (bounded) top list twice, and pairs no order holds get 0.
    """
    a = incidence.select("order_id", F.col("product_id").alias("product_a"))
    b = incidence.select("order_id", F.col("product_id").alias("product_b"))
    counts = a.join(b, "order_id").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders"))
    named = top.select("product_id").join(products.select("product_id", "product_name"), "product_id", "left")
    listed = named.agg(F.collect_list(F.struct("product_id", "product_name")).alias("tops"))
    grid = listed.select(F.explode("tops").alias("a"), "tops").select("a", F.explode("tops").alias("b"))
    return grid.select(
        F.col("a.product_id").alias("product_a"),
        F.col("b.product_id").alias("product_b"),
        F.col("a.product_name").alias("name_a"),
        F.col("b.product_name").alias("name_b"),
    ).join(counts, ["product_a", "product_b"], "left").select(
        "product_a", "product_b", "name_a", "name_b", F.coalesce(F.col("n_orders"), F.lit(0)).cast("bigint").alias("n_orders")
    )


def order_size_by_segment(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """(order_id, user_id, n_items, segment) for every order with at least one prior line."""
    sizes = lines.groupBy("order_id", "user_id").agg(F.count(F.lit(1)).alias("n_items"))
    seg = segment_users(orders_per_user(orders)).select("user_id", "segment")
    return sizes.join(seg, "user_id", "left").select("order_id", "user_id", "n_items", "segment")


def segment_box_stats(sized: DataFrame) -> DataFrame:
    """(segment, lo, q1, median, q3, hi, n_outliers) of order size per segment.

    Whiskers are the furthest sizes within 1.5 IQR of the quartiles. Quartiles are exact
    (a map of distinct sizes per segment), then joined back to find whiskers and outliers.
    """
    q = F.percentile(F.col("n_items").cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    quart = sized.groupBy("segment").agg(q.alias("_q")).select(
        "segment", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    fence_lo = F.col("q1") - 1.5 * iqr
    fence_hi = F.col("q3") + 1.5 * iqr
    size = F.col("n_items").cast("double")
    whiskers = sized.join(F.broadcast(quart), "segment").groupBy("segment", "q1", "median", "q3").agg(
        F.min(F.when(size >= fence_lo, size)).alias("lo"),
        F.max(F.when(size <= fence_hi, size)).alias("hi"),
    )
    return (
        sized.join(F.broadcast(whiskers), "segment")
        .groupBy("segment", "lo", "q1", "median", "q3", "hi")
        .agg(F.sum(((size < F.col("lo")) | (size > F.col("hi"))).cast("bigint")).alias("n_outliers"))
        .select("segment", "lo", "q1", "median", "q3", "hi", "n_outliers")
    )


def user_purchase_features(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per-user frequency, recency and basket features, one row per user of ``orders``.

    ``orders`` holds order_id, user_id, eval_set, order_number and days_since_prior_order
    (stored copies of an order are identical and collapse); ``lines`` are prior lines with
    user_id, product_id and reordered. Columns:

    * n_orders, n_prior_orders: distinct orders over every eval set, and prior ones;
    * mean_days_between: mean gap in days over the user's orders (null and NaN skipped);
    * recency_days: the gap before the user's latest order (highest order_number, then
      order_id), the order a recommendation is for; null when not recorded;
    * n_prior_lines, n_distinct_products: prior lines (repeats counted) and products;
    * mean_basket_size: prior lines per prior order; reorder_ratio: share of prior lines
      flagged as reorders.

    Both sides aggregate per user with map-side partial steps before the shuffle; the
    two per-user tables then meet in one join on user_id.
    """
    days = F.col("days_since_prior_order").cast("double")
    gap = F.when(F.isnan(days), F.lit(None).cast("double")).otherwise(days)
    distinct = orders.select(
        "order_id", "user_id", "eval_set", "order_number", gap.alias("gap")
    ).distinct()
    per_user_orders = distinct.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count(F.when(F.col("eval_set") == "prior", 1)).alias("n_prior_orders"),
        F.avg("gap").alias("mean_days_between"),
        F.max(F.struct("order_number", "order_id", "gap")).alias("_latest"),
    )
    per_user_lines = lines.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_prior_lines"),
        F.count_distinct("product_id").alias("n_distinct_products"),
        F.avg(F.col("reordered").cast("double")).alias("reorder_ratio"),
    )
    joined = per_user_orders.join(per_user_lines, "user_id", "left")
    n_lines = F.coalesce(F.col("n_prior_lines"), F.lit(0)).cast("bigint")
    return joined.select(
        "user_id",
        F.col("n_orders").cast("bigint"),
        F.col("n_prior_orders").cast("bigint"),
        F.col("mean_days_between").cast("double"),
        F.col("_latest.gap").alias("recency_days"),
        n_lines.alias("n_prior_lines"),
        F.coalesce(F.col("n_distinct_products"), F.lit(0)).cast("bigint").alias("n_distinct_products"),
        F.try_divide(n_lines.cast("double"), F.col("n_prior_orders")).alias("mean_basket_size"),
        F.col("reorder_ratio").cast("double"),
    )


def association_rules(lines: DataFrame, min_support: int = 1000) -> DataFrame:
    """(product_a, product_b, n_orders, support, confidence, lift) of products bought together.

    Keeps ordered pairs that at least one in ``min_support`` orders holds. A pair is never in
    more orders than either product, so rare products go before any pairs are formed; what is
    left per order is small, and so is the number of different pairs.
    """
    folder = run_folder(lines.sparkSession, "association-rules")
    held = written(lines.select("order_id", "product_id").distinct(), folder, "held")
    total = held.agg(F.countDistinct("order_id").alias("n")).first()["n"]
    orders = written(
        held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") * min_support >= total), folder, "orders")
    common = held.join(orders.select("product_id"), "product_id", "left_semi")
    items = orders.select(F.col("product_id").alias("item_idx"))
    pairs = co_occurrence(common.select(F.col("order_id").alias("user_idx"), F.col("product_id").alias("item_idx")), items=items).filter(
        (F.col("item_idx") != F.col("neighbor_idx")) & (F.col("n_both") * min_support >= total))
    of_a, of_b = (orders.select(F.col("product_id").alias(f"product_{k}"), F.col("n").alias(f"n_{k}")) for k in "ab")
    confidence = F.col("n_both") / F.col("n_a")
    return pairs.select(F.col("item_idx").alias("product_a"), F.col("neighbor_idx").alias("product_b"), "n_both").join(
        of_a, "product_a").join(of_b, "product_b").select(
        "product_a", "product_b", F.col("n_both").alias("n_orders"), (F.col("n_both") / F.lit(total)).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("n_b") / F.lit(total))).alias("lift"))
