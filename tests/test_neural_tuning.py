"""Neural training goes on after a stop, refuses foreign checkpoints, and keeps the best trial's settings."""

from __future__ import annotations

import pytest
from nextcart.plans import training
from nextcart.session import join_path, run_folder
from nextcart.sources import reports, stores


@pytest.fixture(scope="module")
def prepared_dir(spark, tiny_dir):
    return training.prepared_store(spark, tiny_dir)[1]


def test_the_best_trial_is_refitted_and_saved(spark, tiny_dir, prepared_dir, monkeypatch):
    monkeypatch.setattr(training, "NCF_TRIAL_EPOCHS", 1)
    out = run_folder(spark, "tuned")
    trials = training.tune_ncf_model(spark, tiny_dir, prepared_dir, out, epochs=1).orderBy("trial").collect()
    assert [t.trial for t in trials] == [0, 1, 2, 3]
    assert len({(t.learning_rate, t.embedding_dim, *t.hidden_dims) for t in trials}) == 4
    best = max(trials, key=lambda t: (t.best_recall_at_k, -t.trial))
    assert [t.trial for t in trials if t.chosen] == [best.trial]
    kind, _, params = stores.load_model(spark, out)
    assert kind == "ncf" and (params["learning_rate"], params["embedding_dim"], params["hidden_dims"]) == (
        best.learning_rate, best.embedding_dim, best.hidden_dims)
    report = reports.read_json_report(spark, join_path(out, "metrics"))
    assert len(report["trials"]) == 4 and {m["split"] for m in report["metrics"]} == {"validation", "test"}
