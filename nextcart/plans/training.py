"""Stage jobs: prepare the dataset, fit and tune the five recommenders, compare and promote.

Each stage reads what the previous one wrote (the prepared store, the saved models),
so a stage can be rerun on its own and lineage is cut at every stage boundary. Folders
default to new run folders below the session's checkpoint root.
"""

from __future__ import annotations

import json
import random
from functools import reduce
from itertools import product
from json import JSONDecodeError

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from nextcart.operators import factors, item_cf, metrics, neural, popularity, split, user_cf
from nextcart.plans import evaluation, preparation, profiling
from nextcart.plans.common import K, SEED, prepared
from nextcart.session import join_path, run_folder, written
from nextcart.sources import reports, stores
from nextcart.sources.stores import Model, PreparedStore

MODELS = ["popularity", "item_based_cf", "user_based_cf", "matrix_factorization", "ncf"]
TOP_M_CHOICES = [50, 100, 300, 3000]
NEIGHBOR_CHOICES = [10, 20, 30, 50]
RANK_CHOICES = [20, 50, 100, 150]
POOL_SIZE = 20_000
EVAL_SAMPLE = 3_000
NCF_VAL_SAMPLE = 1_500
NCF_EPOCHS = 15
NCF_PATIENCE = 4
NCF_LEARNING_RATES = [0.001, 0.003, 0.005, 0.01]
NCF_EMBEDDINGS = [16, 32, 64]
NCF_LAYERS = [(64, 32), (128, 64, 32), (256, 128, 64)]
NCF_TRIALS, NCF_TRIAL_EPOCHS, NCF_TRIAL_PATIENCE = 4, 5, 2
EVAL_SPLITS = ["validation", "test"]


# ---------------------------------------------------------------- preparation

def prepare_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED) -> DataFrame:
    """Write the prepared dataset and split metadata; return (user_id, product_id, split) per label pair."""
    out = out_dir or run_folder(spark, "prepared")
    prep = prepared(spark, data_dir)
    splits = preparation.user_splits(spark, data_dir, prep, seed)
    pairs = preparation.split_pairs_of(spark, data_dir, prep, splits)
    stores.save_prepared(PreparedStore(prep.users, prep.items, prep.history, pairs), out)
    store = stores.load_prepared(spark, out)
    preparation.write_split_metadata(spark, data_dir, preparation.split_summary_of(prep, store.pairs, seed), out, seed)
    return (
        store.pairs.join(store.users, "user_idx")
        .join(F.broadcast(store.catalog), "item_idx")
        .select("user_id", "product_id", "split")
    )


def prepared_store(spark: SparkSession, data_dir: str, prepared_dir: str | None = None) -> tuple[PreparedStore, str]:
    """Load a prepared store, writing one first when no folder is given."""
    if prepared_dir is None:
        prepared_dir = run_folder(spark, "prepared")
        prepare_dataset(spark, data_dir, prepared_dir)
    return stores.load_prepared(spark, prepared_dir), prepared_dir


def _n_items(store: PreparedStore) -> int:
    return store.items.count()


def _scored_once(recs: DataFrame) -> DataFrame:
    """Top-k lists written and read back, so that all metrics share one scoring of the users."""
    return written(recs, run_folder(recs.sparkSession, "lists"), "recs")


def _split_metrics(recs: DataFrame, store: PreparedStore, group: str, values: list) -> DataFrame:
    recs, frames = _scored_once(recs), []
    for name in EVAL_SPLITS:
        m = metrics.evaluate_recommendations(recs, store.truth(name), K, group, values)
        frames.append(m.withColumn("split", F.lit(name)))
    return reduce(lambda a, b: a.unionByName(b), frames)


def _choose(trials: DataFrame, group: str) -> DataFrame:
    """Flag the group value with the best validation recall, ties to the smaller value."""
    best = trials.filter(F.col("split") == "validation").orderBy(F.desc("recall_at_k"), F.asc(group)).limit(1) \
        .select(group, F.lit(True).alias("chosen"))
    return trials.join(F.broadcast(best), group, "left").fillna({"chosen": False})


def _trial_report(spark: SparkSession, model: str, trials: DataFrame, path: str, extra: dict | None = None) -> None:
    reports.write_json_report(spark, {"model": model, "k": K, "trials": reports.rows_of(trials), **(extra or {})}, path)


def _save_tuned(spark: SparkSession, model: Model, trials: DataFrame, out: str) -> DataFrame:
    """Save a tuned model with the report of its trials; returns the trials."""
    stores.save(spark, out, model)
    _trial_report(spark, model.kind, trials, join_path(out, "metrics"), model.params)
    return trials


# ---------------------------------------------------------------- popularity

def fitted_popularity(store: PreparedStore) -> Model:
    ranking = popularity.popularity_ranking(store.history, store.catalog)
    named = ranking.join(F.broadcast(store.catalog), "item_idx").select("rank", "item_idx", "product_id", "n_buyers")
    return Model("popularity", {"ranking": named}, {})


def fit_popularity_model(spark: SparkSession, data_dir: str, prepared_dir: str | None = None,
                         model_dir: str | None = None) -> DataFrame:
    """Rank the catalog by distinct eval-user buyers, save it, report validation and test metrics."""
    store, _ = prepared_store(spark, data_dir, prepared_dir)
    out = model_dir or run_folder(spark, "popularity")
    stores.save(spark, out, fitted_popularity(store))
    saved = stores.load_model(spark, out)[1]["ranking"]
    users = store.pairs.select("user_idx").distinct()
    recs = popularity.popularity_recommend(users, saved, K)
    trials = _split_metrics(recs.withColumn("model", F.lit("popularity")), store, "model", ["popularity"])
    _trial_report(spark, "popularity", trials, join_path(out, "metrics"))
    return saved.select("rank", "product_id", "n_buyers")


# ---------------------------------------------------------------- item CF

def fit_item_cf_model(spark: SparkSession, data_dir: str, prepared_dir: str | None = None,
                      model_dir: str | None = None) -> DataFrame:
    """Tune the similarity truncation on validation recall, evaluate, save the chosen model."""
    store, _ = prepared_store(spark, data_dir, prepared_dir)
    return _save_tuned(spark, *tuned_item_cf(spark, store), model_dir or run_folder(spark, "item_cf"))


def tuned_item_cf(spark: SparkSession, store: PreparedStore) -> tuple[Model, DataFrame]:
    n_items = _n_items(store)
    users = store.pairs.filter(F.col("split").isin(EVAL_SPLITS)).select("user_idx").distinct()
    recs = evaluation.item_cf_grid_recs(spark, users, store.history, n_items, TOP_M_CHOICES)
    trials = _choose(_split_metrics(recs, store, "top_m", TOP_M_CHOICES), "top_m").select(
        "top_m", "split", "precision_at_k", "recall_at_k", "ndcg_at_k", "map_at_k", "chosen"
    )
    trials = _materialise(spark, trials)
    chosen = trials.filter("chosen").first()["top_m"]
    sim = item_cf.truncate_similarity(item_cf.item_cosine(store.history), chosen)
    return Model("item_based_cf", {"similarity": sim, "history": store.history},
                 {"top_m": int(chosen), "n_items": n_items}), trials


def _materialise(spark: SparkSession, df: DataFrame) -> DataFrame:
    """A small result table (trials, one row per setting) held as local rows."""
    return spark.createDataFrame(df.collect(), df.schema)


# ---------------------------------------------------------------- user CF

def user_cf_samples(store: PreparedStore, seed: int = SEED) -> tuple[DataFrame, dict[str, DataFrame]]:
    train = store.split_users("train")
    pool = split.sample_users(train, "user_idx", POOL_SIZE, seed, "user_cf_pool")
    samples = {s: split.sample_users(store.split_users(s), "user_idx", EVAL_SAMPLE, seed, f"user_cf_eval_{s}")
               for s in EVAL_SPLITS}
    return pool, samples


def fit_user_cf_model(spark: SparkSession, data_dir: str, prepared_dir: str | None = None,
                      model_dir: str | None = None) -> DataFrame:
    """Tune the neighbour count on a validation sample against a sampled pool; save the pool."""
    store, _ = prepared_store(spark, data_dir, prepared_dir)
    return _save_tuned(spark, *tuned_user_cf(spark, store), model_dir or run_folder(spark, "user_cf"))


def tuned_user_cf(spark: SparkSession, store: PreparedStore) -> tuple[Model, DataFrame]:
    n_items = _n_items(store)
    pool, samples = user_cf_samples(store)
    queries = samples["validation"].unionByName(samples["test"]).distinct()
    nb = user_cf.user_knn(spark, queries, store.history, pool, max(NEIGHBOR_CHOICES))
    recs = _scored_once(user_cf.user_cf_grid(queries, nb, store.history, n_items, K, NEIGHBOR_CHOICES))
    frames = []
    for name in EVAL_SPLITS:
        truth = store.truth(name).join(samples[name], "user_idx", "left_semi")
        m = metrics.evaluate_recommendations(recs, truth, K, "n_neighbors", NEIGHBOR_CHOICES)
        frames.append(m.withColumn("split", F.lit(name)))
    trials = _choose(reduce(lambda a, b: a.unionByName(b), frames), "n_neighbors").select(
        F.col("n_neighbors").cast("int"), "split", "precision_at_k", "recall_at_k", "ndcg_at_k", "map_at_k", "chosen"
    )
    trials = _materialise(spark, trials)
    chosen = trials.filter("chosen").first()["n_neighbors"]
    pool_hist = store.history.join(pool, "user_idx", "left_semi")
    return Model("user_based_cf", {"pool_history": pool_hist}, {"n_neighbors": int(chosen), "n_items": n_items}), trials


# ---------------------------------------------------------------- SVD

def fit_svd_model(spark: SparkSession, data_dir: str, prepared_dir: str | None = None,
                  model_dir: str | None = None) -> DataFrame:
    """Tune the SVD rank on validation recall; save item and user factors and the explained variance."""
    store, _ = prepared_store(spark, data_dir, prepared_dir)
    return _save_tuned(spark, *tuned_svd(spark, store), model_dir or run_folder(spark, "svd"))


def tuned_svd(spark: SparkSession, store: PreparedStore) -> tuple[Model, DataFrame]:
    n_items = _n_items(store)
    n_users = store.users.count()
    ranks = sorted({min(r, max(n_items - 1, 0)) for r in RANK_CHOICES})
    full = factors.fit_svd(store.history, n_users, n_items, max(ranks))
    users = store.pairs.filter(F.col("split").isin(EVAL_SPLITS)).select("user_idx").distinct()
    frames = []
    for r in ranks:
        fit = full.truncated(r)
        recs = factors.factor_recommend_svd(spark, users, store.history, fit, K).withColumn("n_components", F.lit(r))
        m = _split_metrics(recs, store, "n_components", [r])
        frames.append(m.withColumn("explained_variance_ratio", F.lit(fit.explained_variance_ratio())))
    trials = _choose(reduce(lambda a, b: a.unionByName(b), frames), "n_components").select(
        F.col("n_components").cast("int"), "split", "precision_at_k", "recall_at_k", "ndcg_at_k", "map_at_k",
        "explained_variance_ratio", "chosen",
    )
    trials = _materialise(spark, trials)
    chosen = trials.filter("chosen").first()["n_components"]
    fit = full.truncated(chosen)
    return Model(
        "matrix_factorization",
        {"item_factors": factors.item_factors_frame(spark, fit),
         "user_factors": factors.user_factors(spark, store.users, store.history, fit)},
        {"n_components": int(chosen), "explained_variance_ratio": fit.explained_variance_ratio()},
    ), trials


# ---------------------------------------------------------------- neural CF

def _checkpointed_state(spark: SparkSession, folder: str, epochs: int) -> dict | None:
    """The progress document of the last completed epoch, or None.

    Each epoch has a document of its own, so a stop while one is written leaves the others.
    """
    for epoch in range(epochs, 0, -1):
        try:
            return stores.read_params(spark, join_path(folder, f"progress={epoch}"))
        except (AnalysisException, JSONDecodeError):
            continue
    return None


def _weights(spark: SparkSession, folder: str, epoch: int) -> dict[str, DataFrame]:
    """What an epoch left: the shared weights, and those of the users as the training tasks wrote them."""
    at = join_path(folder, f"epoch={epoch}")
    shards = spark.read.schema(neural.SHARD_OUT_SCHEMA).parquet(join_path(at, "shards"))
    return {"shared": spark.read.parquet(join_path(at, "shared")),
            "users": shards.filter(F.col("kind") == "user").select(neural.USER_STATE_SCHEMA.names)}


def _pairs_digest(store: PreparedStore) -> str:
    """Tells label pairs and their splits from others, in any row order."""
    row = store.pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("user_idx", "item_idx", "split"))).first()
    return f"{row[0]}:{row[1]}"


def train_ncf(spark: SparkSession, store: PreparedStore, folder: str, config: neural.NcfConfig | None = None,
              epochs: int = NCF_EPOCHS, patience: int = NCF_PATIENCE, seed: int = SEED) -> tuple[DataFrame, dict]:
    """Early-stopped training with a checkpoint per epoch; resumes from the last one.

    Returns (history table, final progress document pointing at the best epoch). A folder
    that holds checkpoints of other data or settings is refused.
    """
    config = config or neural.NcfConfig(seed=seed)
    n_items = _n_items(store)
    positives = store.truth("train")
    config = neural.sharded(config, positives.count())
    val_sample = split.sample_users(store.split_users("validation"), "user_idx", NCF_VAL_SAMPLE, seed, "ncf_validation")
    # Read after every epoch.
    val_truth = written(store.truth("validation").join(val_sample, "user_idx", "left_semi"), run_folder(spark, "ncf"), "validation")
    val_users = val_truth.select("user_idx").distinct()

    progress, trained_on = _checkpointed_state(spark, folder, epochs), _pairs_digest(store)
    if progress and (progress["params"], progress.get("trained_on")) != (config.as_params(), trained_on):
        raise ValueError(f"{folder} holds a model of other data or settings")
    if progress is None:
        epoch_dir = join_path(folder, "epoch=0")
        neural.shared_to_frame(spark, neural.init_shared(config, n_items)).write.mode("overwrite").parquet(
            join_path(epoch_dir, "shared"))
        neural.init_user_state(store.users, config).withColumn("kind", F.lit("user")).write.mode("overwrite").partitionBy(
            "kind").parquet(join_path(epoch_dir, "shards"))
        progress = {"epoch": 0, "history": [], "best_epoch": 0, "best_recall": -1.0, "since_best": 0,
                    "params": config.as_params(), "trained_on": trained_on}
    state = neural.shared_from_frame(_weights(spark, folder, progress["epoch"])["shared"])
    while progress["epoch"] < epochs and progress["since_best"] < patience:
        user_state = _weights(spark, folder, progress["epoch"])["users"]
        epoch = progress["epoch"] + 1
        examples = neural.negative_sampling(positives, n_items, config.negative_ratio, seed, epoch)
        out_dir = join_path(folder, f"epoch={epoch}")
        shard_out = neural.train_epoch(spark, examples, user_state, state, config, epoch)
        shard_out.write.mode("overwrite").partitionBy("kind").parquet(join_path(out_dir, "shards"))
        shards = spark.read.schema(neural.SHARD_OUT_SCHEMA).parquet(join_path(out_dir, "shards"))
        state, n_examples, loss = neural.average_shared(shards.filter(F.col("kind") == "shared"), state)
        neural.shared_to_frame(spark, state).write.mode("overwrite").parquet(join_path(out_dir, "shared"))
        asked = _weights(spark, folder, epoch)["users"].join(F.broadcast(val_users), "user_idx", "left_semi")
        recs = neural.score_users(spark, asked, state, config, K, spark.sparkContext.defaultParallelism)
        m = metrics.evaluate_recommendations(recs, val_truth, K).first()
        recall = float(m["recall_at_k"] or 0.0)
        row = {"epoch": epoch, "loss": loss, "n_examples": n_examples, "recall_at_k": recall,
               "ndcg_at_k": float(m["ndcg_at_k"] or 0.0)}
        improved = recall > progress["best_recall"]
        progress = {
            **progress, "epoch": epoch, "history": progress["history"] + [row],
            "best_epoch": epoch if improved else progress["best_epoch"],
            "best_recall": recall if improved else progress["best_recall"],
            "since_best": 0 if improved else progress["since_best"] + 1,
        }
        stores.write_params(spark, progress, join_path(folder, f"progress={epoch}"))
    history = spark.createDataFrame(
        [(r["epoch"], r["loss"], r["recall_at_k"], r["ndcg_at_k"]) for r in progress["history"]],
        "epoch int, loss double, recall_at_k double, ndcg_at_k double",
    )
    return history, progress


def trained_ncf(spark: SparkSession, store: PreparedStore, folder: str, config: neural.NcfConfig | None = None,
                epochs: int = NCF_EPOCHS) -> tuple[Model, DataFrame, dict]:
    """The best epoch as a model, the history of all epochs, and the last progress document."""
    config = config or neural.NcfConfig()
    history, progress = train_ncf(spark, store, folder, config, epochs)
    tables = _weights(spark, folder, progress["best_epoch"])
    return Model("ncf", tables, {**progress["params"], "best_epoch": progress["best_epoch"]}), history, progress


def train_ncf_model(spark: SparkSession, data_dir: str, prepared_dir: str | None = None,
                    model_dir: str | None = None) -> DataFrame:
    """Train the neural recommender with early stopping; save the best epoch's weights with parameters."""
    store, _ = prepared_store(spark, data_dir, prepared_dir)
    out = model_dir or run_folder(spark, "ncf")
    model, history, progress = trained_ncf(spark, store, join_path(out, "checkpoints"))
    stores.save(spark, out, model)
    reports.write_json_report(spark, {"model": "ncf", "history": progress["history"],
                                      "best_epoch": progress["best_epoch"]}, join_path(out, "metrics"))
    return history


def ncf_trial_configs(n_trials: int = NCF_TRIALS, seed: int = SEED) -> list[neural.NcfConfig]:
    """Different settings drawn from the search space, the same ones for a seed."""
    space = list(product(NCF_LEARNING_RATES, NCF_EMBEDDINGS, NCF_LAYERS))
    return [neural.NcfConfig(learning_rate=rate, embedding_dim=size, hidden_dims=layers, seed=seed)
            for rate, size, layers in random.Random(seed).sample(space, n_trials)]


def tune_ncf_model(spark: SparkSession, data_dir: str, prepared_dir: str | None = None,
                   model_dir: str | None = None, epochs: int = NCF_EPOCHS) -> DataFrame:
    """Try several settings of the neural recommender for a few epochs each, and train the best one in full.

    The best has the highest recall on a sample of validation users. Its model is saved with
    a report of the trials and of its metrics on all validation and test users. Returns one
    row per trial.
    """
    store, _ = prepared_store(spark, data_dir, prepared_dir)
    out = model_dir or run_folder(spark, "ncf-tuned")
    configs, runs = ncf_trial_configs(), []
    for i, config in enumerate(configs):
        folder = join_path(out, "trials", str(i))
        runs.append(train_ncf(spark, store, folder, config, NCF_TRIAL_EPOCHS, NCF_TRIAL_PATIENCE)[1])
    best = max(range(len(runs)), key=lambda i: (runs[i]["best_recall"], -i))
    trials = spark.createDataFrame(
        [(i, c.learning_rate, c.embedding_dim, list(c.hidden_dims), run["epoch"], run["best_recall"], i == best)
         for i, (c, run) in enumerate(zip(configs, runs))],
        "trial int, learning_rate double, embedding_dim int, hidden_dims array<int>, epochs_run int, "
        "best_recall_at_k double, chosen boolean")

    model, _, progress = trained_ncf(spark, store, join_path(out, "checkpoints"), configs[best], epochs)
    stores.save(spark, out, model)
    users = store.pairs.filter(F.col("split").isin(EVAL_SPLITS)).select("user_idx").distinct()
    recs = recommend_with_saved(spark, *stores.load_model(spark, out), users, store)
    scores = _split_metrics(recs.withColumn("model", F.lit("ncf")), store, "model", ["ncf"])
    _trial_report(spark, "ncf", trials, join_path(out, "metrics"),
                  {"history": progress["history"], "metrics": reports.rows_of(scores), **model.params})
    return trials


def ncf_config_of(params: dict) -> neural.NcfConfig:
    return neural.NcfConfig(
        embedding_dim=params["embedding_dim"], hidden_dims=tuple(params["hidden_dims"]),
        learning_rate=params["learning_rate"], dropout=params["dropout"], batch_size=params["batch_size"],
        negative_ratio=params["negative_ratio"], seed=params["seed"], n_shards=params["n_shards"],
    )


# ---------------------------------------------------------------- saved models

def recommend_with_saved(spark: SparkSession, kind: str, tables: dict[str, DataFrame], params: dict,
                         users: DataFrame, store: PreparedStore, k: int = K) -> DataFrame:
    """(user_idx, item_idx, score, rank) of a saved model for a table of users."""
    n_items = _n_items(store)
    if kind == "popularity":
        return popularity.popularity_recommend(users, tables["ranking"], k)
    if kind == "item_based_cf":
        return item_cf.item_cf_recommend(spark, users, tables["history"], tables["similarity"], n_items, k).select(
            "user_idx", "item_idx", "score", "rank")
    if kind == "user_based_cf":
        pool = tables["pool_history"].select("user_idx").distinct()
        nb = user_cf.user_knn(spark, users, store.history, pool, params["n_neighbors"])
        return user_cf.user_cf_recommend(users, nb, tables["pool_history"], n_items, k).select(
            "user_idx", "item_idx", "score", "rank")
    if kind == "matrix_factorization":
        uf = tables["user_factors"].join(users, "user_idx", "left_semi")
        return factors.recommend_from_factors(spark, uf, tables["item_factors"], k)
    if kind == "ncf":
        state = neural.shared_from_frame(tables["shared"])
        us = tables["users"].join(users, "user_idx", "left_semi")
        return neural.score_users(spark, us, state, ncf_config_of(params), k)
    raise ValueError(f"unknown model kind {kind}")


def fit_all_models(spark: SparkSession, data_dir: str, root: str) -> tuple[PreparedStore, dict[str, str]]:
    prepared_dir = join_path(root, "prepared")
    prepare_dataset(spark, data_dir, prepared_dir)
    store = stores.load_prepared(spark, prepared_dir)
    dirs = {m: join_path(root, "models", m) for m in MODELS}
    fit_popularity_model(spark, data_dir, prepared_dir, dirs["popularity"])
    fit_item_cf_model(spark, data_dir, prepared_dir, dirs["item_based_cf"])
    fit_user_cf_model(spark, data_dir, prepared_dir, dirs["user_based_cf"])
    fit_svd_model(spark, data_dir, prepared_dir, dirs["matrix_factorization"])
    train_ncf_model(spark, data_dir, prepared_dir, dirs["ncf"])
    return store, dirs


def compare_saved_models(spark: SparkSession, store: PreparedStore, dirs: dict[str, str], out_csv: str) -> DataFrame:
    """Score each saved model on its test population, compare six metrics, flag the champion."""
    n_items = _n_items(store)
    _, samples = user_cf_samples(store)
    test_users = store.split_users("test")
    frames = []
    for model in MODELS:
        kind, tables, params = stores.load_model(spark, dirs[model])
        users = samples["test"] if model == "user_based_cf" else test_users
        recs = _scored_once(recommend_with_saved(spark, kind, tables, params, users, store).withColumn("model", F.lit(model)))
        truth = store.truth("test").join(users, "user_idx", "left_semi")
        means = metrics.evaluate_recommendations(recs, truth, K, "model", [model])
        cov = metrics.coverage_at_k(recs, n_items, K, "model").select("model", F.col("coverage").alias("coverage_at_k"))
        frames.append(_materialise(spark, means.join(cov, "model", "left").fillna({"coverage_at_k": 0.0})))
    table = reduce(lambda a, b: a.unionByName(b), frames)
    order = F.create_map(*[x for i, m in enumerate(MODELS) for x in (F.lit(m), F.lit(i))])
    w = Window.orderBy(F.desc("recall_at_k"), order[F.col("model")])
    result = table.withColumn("stage", F.when(F.row_number().over(w) == 1, "Production").otherwise("Staging")).select(
        "model", "precision_at_k", "recall_at_k", "ndcg_at_k", "map_at_k", "hit_rate_at_k", "coverage_at_k", "stage"
    )
    result = _materialise(spark, result)
    reports.write_csv_report(result, out_csv)
    return result


def compare_and_promote_models(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Fit all five models, score them on the test split, flag the champion and write the CSV report."""
    root = root or run_folder(spark, "compare")
    store, dirs = fit_all_models(spark, data_dir, root)
    return compare_saved_models(spark, store, dirs, join_path(root, "comparison_csv"))


# ---------------------------------------------------------------- round trips and reports

def prepared_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the prepared dataset, load it back and check each artifact is unchanged."""
    prep = prepared(spark, data_dir)
    pairs = preparation.split_pairs_of(spark, data_dir, prep)
    original = PreparedStore(prep.users, prep.items, prep.history, pairs)
    folder = run_folder(spark, "roundtrip")
    stores.save_prepared(original, folder)
    rows = []
    for name, df in original.tables().items():
        back = spark.read.parquet(join_path(folder, name))
        rows.append((name, back.count(), same_table(df, back)))
    return spark.createDataFrame(rows, "artifact string, n_rows bigint, identical boolean")


def same_table(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same rows, repeats counted, in columns of the same names and types."""
    if dict(a.dtypes) != dict(b.dtypes):
        return False
    b = b.select(a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def survives_reload(spark: SparkSession, model: Model, folder: str, store: PreparedStore) -> bool:
    """Whether the model saved in a folder gives every user the lists and scores of the fitted one."""
    users = store.users.select("user_idx")
    lists = [recommend_with_saved(spark, m.kind, m.tables, m.params, users, store)
             for m in (model, Model(*stores.load_model(spark, folder)))]
    return same_table(*lists)


def model_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save every model, then check that the saved one recommends just as the fitted one."""
    root = run_folder(spark, "models")
    store, _ = prepared_store(spark, data_dir)
    fitted = [
        (fitted_popularity(store), []),
        (tuned_item_cf(spark, store)[0], ["top_m"]),
        (tuned_user_cf(spark, store)[0], ["n_neighbors"]),
        (tuned_svd(spark, store)[0], ["n_components"]),
        (trained_ncf(spark, store, join_path(root, "checkpoints"))[0], ["embedding_dim", "hidden_dims", "learning_rate"]),
    ]
    rows = []
    for model, tuned in fitted:
        folder = join_path(root, model.kind)
        stores.save(spark, folder, model)
        saved = stores.load_model(spark, folder)[2]
        rows.append((model.kind, sum(p in saved for p in tuned), survives_reload(spark, model, folder, store)))
    return spark.createDataFrame(rows, "model string, n_params_saved int, identical boolean")


def score_saved_models(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every eval user's ten products by each saved model: (model, user_id, products in rank order).

    The models are fitted and saved below ``root`` first, then loaded from there and not refitted.
    """
    store, dirs = fit_all_models(spark, data_dir, root or run_folder(spark, "score"))
    return reduce(DataFrame.unionByName, [
        saved_model_lists(spark, folder, store.users, store).select(F.lit(model).alias("model"), "user_id", "products")
        for model, folder in dirs.items()])


def saved_model_lists(spark: SparkSession, folder: str, users: DataFrame, store: PreparedStore, k: int = K) -> DataFrame:
    """(user_id, products) for a table of users (user_idx, user_id) by the model saved in a folder, of any kind."""
    kind, tables, params = stores.load_model(spark, folder)
    recs = recommend_with_saved(spark, kind, tables, params, users.select("user_idx"), store, k)
    ranked = recs.join(F.broadcast(store.catalog), "item_idx").groupBy("user_idx").agg(
        F.sort_array(F.collect_list(F.struct("rank", "product_id"))).alias("ranked"))
    return users.join(ranked, "user_idx").select("user_id", F.col("ranked.product_id").alias("products"))


def compare_models_pairwise(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Whether one saved model's lead in recall over another is more than chance, on the same test users."""
    store, dirs = fit_all_models(spark, data_dir, root or run_folder(spark, "pairwise"))
    users = store.split_users("test")
    lists = reduce(DataFrame.unionByName, [
        recommend_with_saved(spark, *stores.load_model(spark, folder), users, store).select(
            "user_idx", "item_idx", "rank", F.lit(model).alias("model")) for model, folder in dirs.items()])
    recalls = metrics.per_user_metrics(lists, store.truth("test"), K, "model", MODELS)
    return metrics.paired_differences(recalls, "recall_at_k", "model", MODELS)


def json_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data profile, split metadata and per-model metrics as JSON and read them back.

    Returns one row per report with its top-level keys, read from what was written.
    """
    root = run_folder(spark, "reports")
    profile_path = join_path(root, "profile")
    profiling.profile_report(spark, data_dir, profile_path)
    _, dirs = fit_all_models(spark, data_dir, root)
    paths = {"profile": profile_path, "split_metadata": join_path(root, "prepared", "split_metadata")}
    paths |= {f"{model}_metrics": join_path(folder, "metrics") for model, folder in dirs.items()}
    rows = []
    for name, path in paths.items():
        doc = reports.read_json_report(spark, path)
        rows.append((name, sorted(doc), len(json.dumps(doc))))
    return spark.createDataFrame(rows, "report string, keys array<string>, n_chars int")


# ---------------------------------------------------------------- neural CF, single steps

def _in_memory_store(spark: SparkSession, data_dir: str) -> PreparedStore:
    prep = prepared(spark, data_dir)
    return PreparedStore(prep.users, prep.items, prep.history, preparation.split_pairs_of(spark, data_dir, prep))


def ncf_negative_sampling(spark: SparkSession, data_dir: str, epoch: int = 1, seed: int = SEED) -> DataFrame:
    """One epoch of examples: train-split label pairs plus four uniform negatives each."""
    store = _in_memory_store(spark, data_dir)
    config = neural.NcfConfig(seed=seed)
    return neural.negative_sampling(store.truth("train"), _n_items(store), config.negative_ratio, seed, epoch)


def _one_epoch(spark: SparkSession, store: PreparedStore, folder: str, seed: int = SEED):
    config = neural.sharded(neural.NcfConfig(seed=seed), store.truth("train").count())
    n_items = _n_items(store)
    state = neural.init_shared(config, n_items)
    user_state = neural.init_user_state(store.users, config)
    examples = neural.negative_sampling(store.truth("train"), n_items, config.negative_ratio, seed, 1)
    neural.train_epoch(spark, examples, user_state, state, config, 1).write.mode("overwrite").parquet(
        join_path(folder, "shards"))
    shards = spark.read.parquet(join_path(folder, "shards"))
    new_state, n_examples, loss = neural.average_shared(shards.filter(F.col("kind") == "shared"), state)
    users = shards.filter(F.col("kind") == "user").select("user_idx", "emb", "m", "v")
    return config, new_state, users, n_examples, loss


def ncf_train_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One minibatch Adam pass over an epoch's examples: (epoch, n_examples, mean loss).

    The updated weights are written below a new run folder.
    """
    store = _in_memory_store(spark, data_dir)
    folder = run_folder(spark, "ncf-epoch")
    _, new_state, _, n_examples, loss = _one_epoch(spark, store, folder)
    neural.shared_to_frame(spark, new_state).write.mode("overwrite").parquet(join_path(folder, "shared"))
    return spark.createDataFrame([(1, n_examples, float(loss))], "epoch int, n_examples bigint, loss double")


def ncf_score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model probabilities of the validation and test label pairs after one training epoch."""
    store = _in_memory_store(spark, data_dir)
    config, state, users, _, _ = _one_epoch(spark, store, run_folder(spark, "ncf-pairs"))
    pairs = store.pairs.filter(F.col("split").isin(EVAL_SPLITS))
    return neural.score_pairs(spark, pairs, users, state, config)


def ncf_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-10 items per eval user from the early-stopped neural model (best epoch)."""
    root = run_folder(spark, "ncf-recs")
    prepared_dir = join_path(root, "prepared")
    prepare_dataset(spark, data_dir, prepared_dir)
    store = stores.load_prepared(spark, prepared_dir)
    train_ncf_model(spark, data_dir, prepared_dir, join_path(root, "model"))
    kind, tables, params = stores.load_model(spark, join_path(root, "model"))
    return recommend_with_saved(spark, kind, tables, params, store.users.select("user_idx"), store)
