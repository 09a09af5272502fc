"""A saved item-based model that takes new baskets equals one fitted on everything."""

from __future__ import annotations

import random

import pytest

from nextcart.operators import item_cf
from nextcart.operators.item_cf_update import similarity_of_counts
from nextcart.plans.model_refresh import save_pair_counts, update_saved_counts
from nextcart.sources.stores import load_model, save_model

PAIRS = "user_idx int, item_idx int"


def _similarity(df) -> dict:
    return {(r.item_idx, r.neighbor_idx): pytest.approx(r.sim) for r in df.collect()}


def test_deliveries_in_any_order_and_twice_equal_a_new_fit(spark, tmp_path):
    draw = random.Random(3)
    everything = [(u, i) for u in range(12) for i in range(9) if draw.random() < 0.5]
    draw.shuffle(everything)
    old, first, second = everything[:25], everything[20:40], everything[35:]
    frames = {k: spark.createDataFrame(v, PAIRS) for k, v in {"old": old, "first": first, "second": second}.items()}
    save_pair_counts(spark, f"{tmp_path}/0", frames["old"])
    # The second delivery comes before the first one, which comes twice.
    for turn, name in enumerate(["second", "first", "first"]):
        update_saved_counts(spark, f"{tmp_path}/{turn}", frames[name], f"{tmp_path}/{turn + 1}")
    found = similarity_of_counts(load_model(spark, f"{tmp_path}/3")[1]["counts"])
    assert _similarity(found) == _similarity(item_cf.item_cosine(spark.createDataFrame(everything, PAIRS)))


def test_an_update_never_overwrites_its_own_source(spark, tmp_path):
    save_pair_counts(spark, f"{tmp_path}/m", spark.createDataFrame([(0, 1)], PAIRS))
    with pytest.raises(ValueError, match="folder of its own"):
        update_saved_counts(spark, f"{tmp_path}/m", spark.createDataFrame([(0, 2)], PAIRS), f"{tmp_path}/m/")
    save_model(spark, f"{tmp_path}/other", "popularity", {"history": spark.createDataFrame([(0, 1)], PAIRS)}, {})
    with pytest.raises(ValueError, match="popularity"):
        update_saved_counts(spark, f"{tmp_path}/other", spark.createDataFrame([(0, 2)], PAIRS), f"{tmp_path}/n")
