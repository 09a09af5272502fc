"""Data profiling and basket analytics jobs over a folder of raw basket tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcart.operators import baskets, prepare, profile
from nextcart.sources.tables import BASKET_TABLES, BasketTables

TOP_PRODUCTS_N = 20
INCIDENCE_TOP_N = 15
NUMERIC_ORDER_COLUMNS = ["order_number", "order_dow", "order_hour_of_day", "days_since_prior_order"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _lines(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    t = BasketTables(spark, data_dir)
    prior = t.table("order_products_prior", columns or ["order_id", "product_id"])
    return prepare.prior_lines(t.table("basket_orders", ["order_id", "user_id", "eval_set"]), prior,
                               t.table("products", ["product_id"]))


def _orders(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return BasketTables(spark, data_dir).table("basket_orders", columns)


# Shared SQL for prior lines and per-user order counts.
PRIOR_LINES_SQL = """
WITH orders_d AS (SELECT DISTINCT order_id, user_id, eval_set FROM basket_orders),
prior_lines AS (
  SELECT l.*, o.user_id FROM order_products_prior l JOIN orders_d o ON l.order_id = o.order_id
  WHERE o.eval_set = 'prior' AND l.product_id IN (SELECT product_id FROM products)),
per_user AS (SELECT user_id, count(DISTINCT order_id) AS n_orders FROM basket_orders GROUP BY user_id),
segments AS (
  SELECT user_id, n_orders,
         CASE WHEN n_orders <= 3 THEN 'ocasional' WHEN n_orders <= 10 THEN 'regular' ELSE 'super_user' END AS segment
  FROM per_user),
order_sizes AS (SELECT order_id, user_id, count(*) AS n_items FROM prior_lines GROUP BY order_id, user_id)
"""


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and column types of each raw table."""
    t = BasketTables(spark, data_dir)
    return _union([profile.table_shape(name, t.table(name)) for name in BASKET_TABLES])


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells (null, or NaN in float columns) per column of each raw table."""
    t = BasketTables(spark, data_dir)
    return _union([profile.null_counts(name, t.table(name)) for name in BASKET_TABLES])


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row repeats in each raw table."""
    t = BasketTables(spark, data_dir)
    return _union([
        profile.duplicate_count(t.table(name)).select(F.lit(name).alias("table_name"), "n_duplicates")
        for name in BASKET_TABLES
    ])


DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS n_duplicates"
    for name in BASKET_TABLES
)


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, missing cells and whole-row repeats of every raw table."""
    t = BasketTables(spark, data_dir)
    return _union([profile.profile_table(name, t.table(name)) for name in BASKET_TABLES])


def describe_order_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of the numeric order columns."""
    return profile.describe_numeric(_orders(spark, data_dir, NUMERIC_ORDER_COLUMNS), NUMERIC_ORDER_COLUMNS)


DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM (SELECT CAST({c} AS DOUBLE) AS v FROM basket_orders WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE)))"""
    for c in NUMERIC_ORDER_COLUMNS
)


def describe_eval_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null count, distinct values, most frequent value and its frequency of eval_set."""
    return profile.describe_categorical(_orders(spark, data_dir, ["eval_set"]), "eval_set")


DESCRIBE_CATEGORICAL_SQL = """
WITH c AS (SELECT eval_set AS v, count(*) AS n FROM basket_orders WHERE eval_set IS NOT NULL GROUP BY 1)
SELECT 'eval_set' AS column_name, sum(n)::BIGINT AS count, count(*)::BIGINT AS n_unique,
       arg_min(v, (-n, v)) AS top, max(n)::BIGINT AS freq FROM c
"""


def orders_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's number of distinct orders across all eval sets."""
    return baskets.orders_per_user(_orders(spark, data_dir, ["order_id", "user_id"]))


ORDERS_PER_USER_SQL = "SELECT user_id, count(DISTINCT order_id) AS n_orders FROM basket_orders GROUP BY user_id"


def items_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior lines of each prior order."""
    return baskets.items_per_order(_lines(spark, data_dir))


ITEMS_PER_ORDER_SQL = PRIOR_LINES_SQL + "SELECT order_id, count(*) AS n_items FROM prior_lines GROUP BY order_id"


def purchase_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of orders per user and of items per prior order."""
    per_user = baskets.orders_per_user(_orders(spark, data_dir, ["order_id", "user_id"]))
    per_order = baskets.items_per_order(_lines(spark, data_dir))
    return baskets.distribution_row("orders_per_user", per_user, "n_orders").unionByName(
        baskets.distribution_row("items_per_order", per_order, "n_items")
    )


PURCHASE_DISTRIBUTION_SQL = PRIOR_LINES_SQL + """,
m AS (SELECT 'orders_per_user' AS measure, CAST(n_orders AS DOUBLE) AS v FROM per_user
      UNION ALL SELECT 'items_per_order', CAST(count(*) AS DOUBLE) FROM prior_lines GROUP BY order_id)
SELECT measure, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM m GROUP BY measure
"""


def reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of prior lines flagged as reorders."""
    return baskets.reorder_rate(_lines(spark, data_dir, ["order_id", "product_id", "reordered"]))


REORDER_RATE_SQL = PRIOR_LINES_SQL + """
SELECT avg(CAST(reordered AS DOUBLE)) AS rate, count(*) AS n_lines FROM prior_lines WHERE reordered IS NOT NULL
"""


def count_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bin equal-width histograms of orders per user and items per order."""
    per_user = baskets.orders_per_user(_orders(spark, data_dir, ["order_id", "user_id"]))
    per_order = baskets.items_per_order(_lines(spark, data_dir))
    return baskets.count_histogram("orders_per_user", per_user, "n_orders").unionByName(
        baskets.count_histogram("items_per_order", per_order, "n_items")
    )


COUNT_HISTOGRAM_SQL = PRIOR_LINES_SQL + """,
m AS (SELECT 'orders_per_user' AS measure, n_orders AS v FROM per_user
      UNION ALL SELECT 'items_per_order', count(*) FROM prior_lines GROUP BY order_id),
r AS (SELECT measure, min(v) AS lo, max(v) AS hi FROM m GROUP BY measure),
b AS (SELECT m.measure, CASE WHEN r.hi = r.lo THEN 1
        ELSE least(CAST(floor((m.v - r.lo) * 50 / (r.hi - r.lo)) AS BIGINT) + 1, 50) END AS bin
      FROM m JOIN r ON m.measure = r.measure),
c AS (SELECT measure, bin, count(*) AS n FROM b GROUP BY 1, 2)
SELECT r.measure, CAST(g.bin AS INTEGER) AS bin,
       r.lo + (g.bin - 1) * ((r.hi - r.lo) / 50.0) AS bin_lo, r.lo + g.bin * ((r.hi - r.lo) / 50.0) AS bin_hi,
       coalesce(c.n, 0) AS n
FROM r CROSS JOIN range(1, 51) g(bin) LEFT JOIN c ON c.measure = r.measure AND c.bin = g.bin
"""


def orders_by_dow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per weekday (0 = Sunday)."""
    return baskets.orders_by(_orders(spark, data_dir, ["order_id", "order_dow"]), "order_dow")


ORDERS_BY_DOW_SQL = "SELECT order_dow, count(DISTINCT order_id) AS n FROM basket_orders GROUP BY order_dow"


def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per hour of day, with a null-hour row when some order lacks it."""
    return baskets.orders_by(_orders(spark, data_dir, ["order_id", "order_hour_of_day"]), "order_hour_of_day")


ORDERS_BY_HOUR_SQL = (
    "SELECT order_hour_of_day, count(DISTINCT order_id) AS n FROM basket_orders GROUP BY order_hour_of_day"
)


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's segment by number of orders."""
    return baskets.segment_users(baskets.orders_per_user(_orders(spark, data_dir, ["order_id", "user_id"])))


SEGMENT_USERS_SQL = PRIOR_LINES_SQL + "SELECT user_id, n_orders, segment FROM segments"


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and share per segment, all three shown."""
    return baskets.segment_distribution(segment_users(spark, data_dir))


SEGMENT_DISTRIBUTION_SQL = PRIOR_LINES_SQL + """,
labels AS (SELECT * FROM (VALUES ('ocasional'), ('regular'), ('super_user')) t(segment)),
c AS (SELECT segment, count(*) AS n FROM segments GROUP BY segment),
tot AS (SELECT count(*) AS total FROM segments)
SELECT l.segment, coalesce(c.n, 0) AS n_users,
       CASE WHEN tot.total = 0 THEN 0.0 ELSE round_even(coalesce(c.n, 0) / tot.total, 4) END AS share
FROM labels l LEFT JOIN c ON l.segment = c.segment CROSS JOIN tot
"""


def user_purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user frequency, recency, basket size and reorder features for every user."""
    orders = _orders(spark, data_dir, ["order_id", "user_id", "eval_set", "order_number", "days_since_prior_order"])
    lines = _lines(spark, data_dir, ["order_id", "product_id", "reordered"])
    return baskets.user_purchase_features(orders, lines)


USER_PURCHASE_FEATURES_SQL = PRIOR_LINES_SQL + """,
o AS (
  SELECT DISTINCT order_id, user_id, eval_set, order_number,
         CASE WHEN isnan(days_since_prior_order) THEN NULL ELSE CAST(days_since_prior_order AS DOUBLE) END AS gap
  FROM basket_orders),
latest AS (
  SELECT user_id, gap FROM (
    SELECT user_id, gap, row_number() OVER (PARTITION BY user_id ORDER BY order_number DESC, order_id DESC) AS rn
    FROM o) WHERE rn = 1),
ou AS (
  SELECT user_id, count(*) AS n_orders, count(*) FILTER (WHERE eval_set = 'prior') AS n_prior_orders,
         avg(gap) AS mean_days_between
  FROM o GROUP BY user_id),
lu AS (
  SELECT user_id, count(*) AS n_lines, count(DISTINCT product_id) AS n_products,
         avg(CAST(reordered AS DOUBLE)) AS reorder_ratio
  FROM prior_lines GROUP BY user_id)
SELECT ou.user_id, ou.n_orders, ou.n_prior_orders, ou.mean_days_between, latest.gap AS recency_days,
       coalesce(lu.n_lines, 0)::BIGINT AS n_prior_lines, coalesce(lu.n_products, 0)::BIGINT AS n_distinct_products,
       CASE WHEN ou.n_prior_orders = 0 THEN NULL
            ELSE coalesce(lu.n_lines, 0) / ou.n_prior_orders END AS mean_basket_size,
       lu.reorder_ratio
FROM ou JOIN latest ON ou.user_id = latest.user_id LEFT JOIN lu ON ou.user_id = lu.user_id
"""


def product_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior lines per product."""
    return prepare.product_purchase_counts(_lines(spark, data_dir))


PRODUCT_PURCHASE_COUNTS_SQL = PRIOR_LINES_SQL + (
    "SELECT product_id, count(*) AS n_purchases FROM prior_lines GROUP BY product_id"
)


def top_products(spark: SparkSession, data_dir: str, n: int = TOP_PRODUCTS_N) -> DataFrame:
    """The n best-selling products by prior lines, with names as stored."""
    top = baskets.top_products(prepare.product_purchase_counts(_lines(spark, data_dir)), n)
    names = BasketTables(spark, data_dir).table("products", ["product_id", "product_name"])
    return top.join(names, "product_id", "left").select("rank", "product_id", "n_purchases", "product_name")


TOP_PRODUCTS_SQL = PRIOR_LINES_SQL + f""",
c AS (SELECT product_id, count(*) AS n FROM prior_lines GROUP BY product_id),
t AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, product_id) AS INTEGER) AS rank, product_id, n FROM c)
SELECT t.rank, t.product_id, t.n AS n_purchases, p.product_name
FROM t LEFT JOIN products p ON t.product_id = p.product_id WHERE t.rank <= {TOP_PRODUCTS_N}
"""


def department_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior lines per department name, largest first."""
    t = BasketTables(spark, data_dir)
    out = baskets.department_purchases(_lines(spark, data_dir), t.table("products", ["product_id", "department_id"]),
                                       t.departments)
    return out.orderBy(F.desc("n_lines"), "department")


DEPARTMENT_PURCHASES_SQL = PRIOR_LINES_SQL + """
SELECT d.department, count(*) AS n_lines
FROM prior_lines l JOIN products p ON l.product_id = p.product_id JOIN departments d ON p.department_id = d.department_id
GROUP BY d.department
"""


def _top_for_incidence(spark: SparkSession, data_dir: str, lines: DataFrame) -> DataFrame:
    return baskets.top_products(prepare.product_purchase_counts(lines), INCIDENCE_TOP_N)


def basket_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 incidence of the top 15 products in prior orders, as (order_id, product_id) rows."""
    lines = _lines(spark, data_dir)
    return baskets.basket_incidence(lines, _top_for_incidence(spark, data_dir, lines))


TOP15_SQL = PRIOR_LINES_SQL + f""",
c AS (SELECT product_id, count(*) AS n FROM prior_lines GROUP BY product_id),
top15 AS (SELECT * FROM (SELECT product_id, row_number() OVER (ORDER BY n DESC, product_id) AS r FROM c)
          WHERE r <= {INCIDENCE_TOP_N}),
incidence AS (SELECT DISTINCT order_id, product_id FROM prior_lines WHERE product_id IN (SELECT product_id FROM top15))
"""

BASKET_INCIDENCE_SQL = TOP15_SQL + "SELECT order_id, product_id FROM incidence"


def co_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders holding both products for every ordered pair of the top 15 products."""
    lines = _lines(spark, data_dir)
    top = _top_for_incidence(spark, data_dir, lines)
    products = BasketTables(spark, data_dir).table("products", ["product_id", "product_name"])
    return baskets.co_purchase(baskets.basket_incidence(lines, top), top, products)


CO_PURCHASE_SQL = TOP15_SQL + """,
pairs AS (SELECT a.product_id AS pa, b.product_id AS pb, count(*) AS n
          FROM incidence a JOIN incidence b ON a.order_id = b.order_id GROUP BY 1, 2)
SELECT ta.product_id AS product_a, tb.product_id AS product_b, na.product_name AS name_a, nb.product_name AS name_b,
       coalesce(pairs.n, 0) AS n_orders
FROM top15 ta CROSS JOIN top15 tb
LEFT JOIN products na ON ta.product_id = na.product_id LEFT JOIN products nb ON tb.product_id = nb.product_id
LEFT JOIN pairs ON pairs.pa = ta.product_id AND pairs.pb = tb.product_id
"""


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought together in at least one of a thousand orders, with support, confidence and lift."""
    return baskets.association_rules(_lines(spark, data_dir))


ASSOCIATION_RULES_SQL = PRIOR_LINES_SQL + """,
held AS (SELECT DISTINCT order_id, product_id FROM prior_lines),
total AS (SELECT count(DISTINCT order_id) AS n FROM held),
sizes AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
together AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders
             FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, n_orders, n_orders / t.n AS support, n_orders / a.n AS confidence, n_orders / a.n / (b.n / t.n) AS lift
FROM together CROSS JOIN total t JOIN sizes a ON product_a = a.product_id JOIN sizes b ON product_b = b.product_id
WHERE n_orders * 1000 >= t.n
"""


def order_size_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prior order with its size and its user's segment."""
    return baskets.order_size_by_segment(_lines(spark, data_dir),
                                         _orders(spark, data_dir, ["order_id", "user_id"]))


ORDER_SIZE_BY_SEGMENT_SQL = PRIOR_LINES_SQL + """
SELECT o.order_id, o.user_id, o.n_items, s.segment FROM order_sizes o LEFT JOIN segments s ON o.user_id = s.user_id
"""


def segment_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of order size per segment."""
    return baskets.segment_box_stats(order_size_by_segment(spark, data_dir))


SEGMENT_BOX_STATS_SQL = PRIOR_LINES_SQL + """,
sized AS (SELECT o.n_items, s.segment FROM order_sizes o JOIN segments s ON o.user_id = s.user_id),
q AS (SELECT segment, quantile_cont(n_items, 0.25) AS q1, quantile_cont(n_items, 0.5) AS median,
             quantile_cont(n_items, 0.75) AS q3 FROM sized GROUP BY segment),
w AS (SELECT q.segment, q.q1, q.median, q.q3,
             CAST(min(CASE WHEN s.n_items >= q.q1 - 1.5 * (q.q3 - q.q1) THEN s.n_items END) AS DOUBLE) AS lo,
             CAST(max(CASE WHEN s.n_items <= q.q3 + 1.5 * (q.q3 - q.q1) THEN s.n_items END) AS DOUBLE) AS hi
      FROM q JOIN sized s ON q.segment = s.segment GROUP BY 1, 2, 3, 4)
SELECT w.segment, w.lo, w.q1, w.median, w.q3, w.hi,
       CAST(sum(CASE WHEN s.n_items < w.lo OR s.n_items > w.hi THEN 1 ELSE 0 END) AS BIGINT) AS n_outliers
FROM w JOIN sized s ON w.segment = s.segment GROUP BY 1, 2, 3, 4, 5, 6
"""


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and an order-independent digest of every raw table."""
    t = BasketTables(spark, data_dir)
    return _union([profile.fingerprint(name, t.table(name)) for name in BASKET_TABLES])


def _null_sql(name: str) -> str:
    from nextcart.sources.tables import RAW_SCHEMAS

    parts = []
    for f in RAW_SCHEMAS[name].fields:
        cond = f"{f.name} IS NULL"
        if f.dataType.simpleString() in ("float", "double"):
            cond += f" OR isnan({f.name})"
        parts.append(f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, "
                     f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS n_null FROM {name}")
    return "\nUNION ALL\n".join(parts)


NULL_COUNTS_SQL = "\nUNION ALL\n".join(_null_sql(n) for n in BASKET_TABLES)


def _profile_sql(name: str) -> str:
    from nextcart.sources.tables import RAW_SCHEMAS

    fields = RAW_SCHEMAS[name].fields
    miss = " + ".join(
        f"CAST(({f.name} IS NULL{' OR isnan(' + f.name + ')' if f.dataType.simpleString() in ('float', 'double') else ''}) AS BIGINT)"
        for f in fields
    )
    return (
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS n_rows, {len(fields)} AS n_cols, "
        f"(SELECT coalesce(sum({miss}), 0) FROM {name})::BIGINT AS n_null_cells, "
        f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS n_duplicate_rows"
    )


PROFILE_TABLES_SQL = "\nUNION ALL\n".join(_profile_sql(n) for n in BASKET_TABLES)


def profile_report(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Profile every raw table and write one nested JSON report with the other profile figures.

    Returns the per-table profile (rows, columns, missing cells, repeats).
    """
    from nextcart.session import run_folder
    from nextcart.sources import reports

    tables_profile = profile_tables(spark, data_dir)
    document = {
        "tables": reports.rows_of(tables_profile),
        "order_columns": reports.rows_of(describe_order_columns(spark, data_dir)),
        "eval_set": reports.rows_of(describe_eval_set(spark, data_dir)),
        "purchase_distribution": reports.rows_of(purchase_distribution(spark, data_dir)),
        "reorder_rate": reports.rows_of(reorder_rate(spark, data_dir)),
        "segments": reports.rows_of(segment_distribution(spark, data_dir)),
        "top_products": reports.rows_of(top_products(spark, data_dir)),
        "department_purchases": reports.rows_of(department_purchases(spark, data_dir)),
    }
    reports.write_json_report(spark, document, path or run_folder(spark, "profile"))
    return spark.createDataFrame([tuple(r.values()) for r in document["tables"]], tables_profile.schema)
