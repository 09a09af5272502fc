"""Bringing a saved item-based model up to date with new baskets, without fitting it again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcart.operators import item_cf, item_cf_update
from nextcart.plans.common import prepared
from nextcart.plans.oracle_sql import PREPARED_CTES, SIMILARITY_CTES, with_ctes
from nextcart.session import join_path, run_folder, written
from nextcart.sources.stores import load_model, save_model

KIND = "item_pair_counts"


def save_pair_counts(spark: SparkSession, folder: str, history: DataFrame) -> None:
    """Count all pairs of items in a history and save them with all that later updates need."""
    save_model(spark, folder, KIND, {"history": history.select("user_idx", "item_idx"), "counts": item_cf.co_occurrence(history)}, {})


def update_saved_counts(spark: SparkSession, folder: str, baskets: DataFrame, target: str) -> None:
    """Apply baskets (user_idx, item_idx) to the model in ``folder`` and save the result in ``target``.

    The earlier model stays as it is, and the new one counts as saved once its metadata is
    there. After a stop the update can be run again, with the same target or another.
    """
    kind, tables, params = load_model(spark, folder)
    if kind != KIND:
        raise ValueError(f"{folder} holds a model of kind {kind}, not {KIND}")
    if join_path(folder, "") == join_path(target, ""):
        raise ValueError("the updated model needs a folder of its own")
    history = tables["history"]
    added = written(item_cf_update.new_purchases(history, baskets), run_folder(spark, "refresh"), "added")
    counts = item_cf_update.add_counts(tables["counts"], item_cf_update.added_co_occurrence(history, added))
    save_model(spark, target, KIND, {"history": history.unionByName(added), "counts": counts}, params)


def refresh_item_cf_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Item similarity after the newly revealed baskets were applied to the saved model, beside that before."""
    prep, folder = prepared(spark, data_dir), model_dir or run_folder(spark, "item-cf-refresh")
    fitted, updated = join_path(folder, "fitted"), join_path(folder, "updated")
    save_pair_counts(spark, fitted, prep.history)
    update_saved_counts(spark, fitted, prep.truth, updated)
    before, after = (item_cf_update.similarity_of_counts(load_model(spark, f)[1]["counts"]) for f in (fitted, updated))
    return after.join(before.withColumnRenamed("sim", "sim_before"), ["item_idx", "neighbor_idx"], "left").select(
        "item_idx", "neighbor_idx", "sim", F.coalesce("sim_before", F.lit(0.0)).alias("sim_before"))


REFRESH_ITEM_CF_MODEL_SQL = with_ctes(PREPARED_CTES, SIMILARITY_CTES, """
history2 AS (SELECT * FROM history UNION SELECT * FROM truth),
buyers2 AS (SELECT item_idx, count(*) AS n FROM history2 GROUP BY item_idx),
co2 AS (
  SELECT a.item_idx, b.item_idx AS neighbor_idx, count(*) AS n_both
  FROM history2 a JOIN history2 b ON a.user_idx = b.user_idx GROUP BY 1, 2)""") + """
SELECT c.item_idx, c.neighbor_idx, c.n_both / sqrt(i.n * j.n) AS sim, coalesce(s.sim, 0.0) AS sim_before
FROM co2 c JOIN buyers2 i ON c.item_idx = i.item_idx JOIN buyers2 j ON c.neighbor_idx = j.item_idx
LEFT JOIN sim s ON s.item_idx = c.item_idx AND s.neighbor_idx = c.neighbor_idx
"""
