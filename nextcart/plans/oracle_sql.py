"""Shared SQL building blocks for the DuckDB reference queries.

The reference queries state, in plain SQL over the raw tables, what a job returns;
tests run them in DuckDB and compare with the Spark result. This module holds the
common prefix that defines the prepared dataset (catalog, eval users, X, truth) and
item cosine similarity, so each job's reference query only adds its own final steps.
"""

from __future__ import annotations

PREPARED_CTES = """
orders_d AS (SELECT DISTINCT order_id, user_id, eval_set FROM basket_orders),
prior_lines AS (
  SELECT l.order_id, l.product_id, o.user_id, l.reordered, l.add_to_cart_order
  FROM order_products_prior l JOIN orders_d o ON l.order_id = o.order_id
  WHERE o.eval_set = 'prior' AND l.product_id IN (SELECT product_id FROM products)),
product_counts AS (SELECT product_id, count(*) AS n_purchases FROM prior_lines GROUP BY product_id),
catalog AS (
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY n_purchases DESC, product_id) - 1 AS INTEGER) AS item_idx,
           product_id, n_purchases
    FROM product_counts) WHERE item_idx < {top_n}),
label_pairs AS (
  SELECT DISTINCT o.user_id, l.product_id, c.item_idx
  FROM order_products_train l JOIN orders_d o ON l.order_id = o.order_id
  JOIN catalog c ON l.product_id = c.product_id
  WHERE o.eval_set = 'train'),
users AS (
  SELECT CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS user_idx, user_id
  FROM (SELECT DISTINCT user_id FROM label_pairs)),
history AS (
  SELECT DISTINCT u.user_idx, c.item_idx
  FROM prior_lines p JOIN catalog c ON p.product_id = c.product_id JOIN users u ON p.user_id = u.user_id),
truth AS (SELECT u.user_idx, p.item_idx FROM label_pairs p JOIN users u ON p.user_id = u.user_id),
n_items_t AS (SELECT count(*) AS n_items FROM catalog)
"""

SIMILARITY_CTES = """
buyers AS (SELECT item_idx, count(*) AS n FROM history GROUP BY item_idx),
co AS (
  SELECT a.item_idx, b.item_idx AS neighbor_idx, count(*) AS n_both
  FROM history a JOIN history b ON a.user_idx = b.user_idx GROUP BY 1, 2),
sim AS (
  SELECT co.item_idx, co.neighbor_idx,
         co.n_both / sqrt(bi.n * bj.n) AS sim,
         CAST(floor(co.n_both / sqrt(bi.n * bj.n) * 1e9 + 0.5) AS BIGINT) AS sim_fp
  FROM co JOIN buyers bi ON co.item_idx = bi.item_idx JOIN buyers bj ON co.neighbor_idx = bj.item_idx)
"""

ITEM_CF_RECS_CTES = """
item_scores AS (
  SELECT h.user_idx, s.neighbor_idx AS item_idx, sum(s.sim_fp) AS score_fp
  FROM history h JOIN sim s ON h.item_idx = s.item_idx GROUP BY 1, 2),
item_padded AS (
  SELECT user_idx, item_idx, sum(score_fp) AS score_fp FROM (
    SELECT * FROM item_scores
    UNION ALL
    SELECT u.user_idx, c.item_idx, 0 FROM users u, catalog c WHERE c.item_idx < {k}) GROUP BY 1, 2),
item_recs AS (
  SELECT * FROM (
    SELECT user_idx, item_idx, score_fp, score_fp / 1e9 AS score,
           CAST(row_number() OVER (PARTITION BY user_idx ORDER BY score_fp DESC, item_idx) AS INTEGER) AS rank
    FROM item_padded) WHERE rank <= {k})
"""

METRIC_CTES = """
hits AS (
  SELECT r.user_idx, r.rank,
         CAST(row_number() OVER (PARTITION BY r.user_idx ORDER BY r.rank) AS DOUBLE) AS n_hit
  FROM {recs} r JOIN truth t ON r.user_idx = t.user_idx AND r.item_idx = t.item_idx
  WHERE r.rank <= {k}),
truth_n AS (SELECT user_idx, count(*) AS n_rel FROM truth GROUP BY user_idx),
ideal AS (
  SELECT user_idx, (SELECT sum(1.0 / log2(r + 1)) FROM range(1, least(n_rel, {k}) + 1) t(r)) AS idcg, n_rel
  FROM truth_n),
per_user AS (
  SELECT i.user_idx,
         coalesce(count(h.rank), 0) AS n_hits,
         coalesce(count(h.rank), 0) / {k}.0 AS precision_at_k,
         coalesce(count(h.rank), 0) / i.n_rel AS recall_at_k,
         coalesce(sum(1.0 / log2(h.rank + 1)), 0) / i.idcg AS ndcg_at_k,
         coalesce(sum(h.n_hit / h.rank), 0) / least(i.n_rel, {k}) AS ap_at_k
  FROM ideal i LEFT JOIN hits h ON i.user_idx = h.user_idx
  GROUP BY i.user_idx, i.n_rel, i.idcg)
"""


def with_ctes(*blocks: str, top_n: int = 3000, k: int = 10, recs: str = "item_recs") -> str:
    """Join CTE blocks into one WITH clause, filling the parameters."""
    body = ",\n".join(b.strip().format(top_n=top_n, k=k, recs=recs) for b in blocks)
    return "WITH " + body + "\n"
