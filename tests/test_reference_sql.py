"""Each job with a fixed answer against its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from nextcart.operators import item_cf
from nextcart.plans.common import prepared

TABLES = ["aisles", "departments", "products", "basket_orders", "order_products_prior",
          "order_products_train", "rec_requests"]


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else round(float(v), 6) + 0.0
    if isinstance(v, np.integer):
        return int(v)
    return v


def _rows(df: pd.DataFrame) -> list:
    rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(data_dir, t)}.parquet'")
    return con.sql(sql).df()


def _dirs():
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.001")]
    if os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    return out


def test_one_and_many_column_blocks_agree(spark):
    data_dir = _dirs()[0]
    prep = prepared(spark, data_dir)
    sim = item_cf.item_cosine(prep.history)
    a = item_cf.item_cf_recommend(spark, prep.users, prep.history, sim, prep.n_items, 10)
    b = item_cf.item_cf_recommend(spark, prep.users, prep.history, sim, prep.n_items, 10, max_bytes=prep.n_items * 8 * 40)
    cols = ["user_idx", "item_idx", "score_fp", "rank"]
    assert a.select(*cols).exceptAll(b.select(*cols)).isEmpty()
    assert b.select(*cols).exceptAll(a.select(*cols)).isEmpty()
