"""Named jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the input tables
(``basket_lines``, ``model_basket_factors``, ``model_product_factors`` and
``recommend_requests`` as Parquet) and returns the job's result as a
DataFrame. Jobs that persist tables write them below the session's shared
checkpoint folder (see :mod:`kosar.config`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosar.config import work_path
from kosar.operators import dedup as dedup_ops
from kosar.operators import (
    encoding,
    evaluation,
    holdout,
    interactions,
    ratings,
    repurchase,
    scoring,
    shuffling,
    sketches,
    spellings,
    validation,
)
from kosar.operators.bpr import BPRModel, BPRParams
from kosar.operators.scoring import FactorModel
from kosar.plans import evaluation as evaluation_plan
from kosar.plans import serving, splitting, training
from kosar.plans.preparation import PreparedPaths
from kosar.plans.preparation import prepare_lines as run_preparation
from kosar.sources import prediction_log as log_store
from kosar.sources import store, tables


# ----------------------------------------------------------------- validation

def validate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines with their reason; accepted and rejected are written out."""
    accepted, rejected = validation.quarantine(tables.basket_lines(spark, folder))
    out = work_path(spark, "validate_lines")
    accepted.write.mode("overwrite").parquet(f"{out}/accepted")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/rejected")


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Per line: created/updated times parsed strictly as UTC, with flags for text that does not parse."""
    return validation.parse_timestamps(tables.basket_lines(spark, folder))


def line_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of each data-quality issue in the basket lines, every issue listed."""
    return validation.line_issues(tables.basket_lines(spark, folder))


# ------------------------------------------------------------------- encoding

def ordinal_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The product, basket and owner dictionaries: keys of valid lines numbered in byte order."""
    return encoding.ordinal_fit(tables.basket_lines(spark, folder))


def ordinal_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines with their basket, owner and product codes."""
    lines = tables.basket_lines(spark, folder)
    encoded = encoding.ordinal_encode(lines, encoding.ordinal_fit(lines))
    return encoded.select("line_id", "basket", "user_key", "product", "basket_id", "user_id", "product_id")


def ordinal_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Product codes back to product names."""
    return encoding.ordinal_decode(encoding.ordinal_fit(tables.basket_lines(spark, folder)))


# -------------------------------------------------------------- dedup & split

def priority_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One valid line per basket and product, ticked-off and most recent first."""
    return dedup_ops.priority_dedup(tables.basket_lines(spark, folder))


def dedup_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """How many basket-product keys repeat, and how many disagree on being ticked off."""
    return dedup_ops.dedup_conflicts(tables.basket_lines(spark, folder))


def leave_one_out(spark: SparkSession, folder: str) -> DataFrame:
    """The held-out line of every basket, chosen by seeded hash."""
    return holdout.leave_one_out(tables.basket_lines(spark, folder))


def remove_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """The training lines: deduplicated lines minus each basket's held-out line."""
    lines = tables.basket_lines(spark, folder)
    return holdout.remove_holdout(dedup_ops.priority_dedup(lines), holdout.leave_one_out(lines))


def split_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The split job: writes train and test lines and returns both, flagged."""
    split = holdout.split_lines(tables.basket_lines(spark, folder))
    out = work_path(spark, "split_lines")
    split.where(~F.col("is_test")).write.mode("overwrite").parquet(f"{out}/train_lines")
    split.where(F.col("is_test")).write.mode("overwrite").parquet(f"{out}/test_lines")
    columns = ["basket", "product", "line_id", "user_key", "selected", "is_test"]
    return spark.read.parquet(f"{out}/train_lines").select(*columns).unionByName(
        spark.read.parquet(f"{out}/test_lines").select(*columns)
    )


def merge_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the valid lines with one spelling for each product; returns every spelling with the one it became."""
    out = work_path(spark, "merge_spellings")
    return spellings.merge_spellings(tables.basket_lines(spark, folder), f"{out}/spellings", f"{out}/lines")


def due_products(spark: SparkSession, folder: str) -> DataFrame:
    """The day on which each person will need each product again, to start a new list for them."""
    return repurchase.due_products(tables.basket_lines(spark, folder))


def basket_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct baskets among valid lines (the test-set size)."""
    return holdout.basket_count(tables.basket_lines(spark, folder))


def split_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of the train and test splits."""
    return holdout.split_sizes(holdout.split_lines(tables.basket_lines(spark, folder)))


def cold_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets and products found in test but on no training line."""
    return holdout.cold_keys(holdout.split_lines(tables.basket_lines(spark, folder)))


# -------------------------------------------------------------------- ratings

def _train(spark: SparkSession, folder: str) -> DataFrame:
    """The training lines of the split."""
    return holdout.train_lines(holdout.split_lines(tables.basket_lines(spark, folder)))


def _kept_split(spark: SparkSession, folder: str) -> DataFrame:
    """What ratings need of the split, cached: they read the lines several times."""
    split = holdout.split_lines(tables.basket_lines(spark, folder))
    return split.select("basket", "product", "user_key", "is_test").cache()


def user_product_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each owner's baskets holding each product, before the holdout."""
    return ratings.user_product_share(dedup_ops.priority_dedup(tables.basket_lines(spark, folder)))


def user_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Training lines per owner and product."""
    return ratings.user_product_counts(_train(spark, folder))


def user_basket_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct training baskets per owner."""
    return ratings.user_basket_counts(_train(spark, folder))


def user_basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (owner, basket) pairs of the training lines."""
    return ratings.user_basket_pairs(_train(spark, folder))


def rate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every training line with its owner's counts and its purchase-share rating."""
    return ratings.rate_lines(holdout.train_lines(_kept_split(spark, folder))).select(
        "basket", "product", "user_key", "n_baskets", "n_product", "rating"
    )


def rating_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """One training rating per owner and product."""
    return ratings.rating_lookup(_train(spark, folder))


def test_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out lines rated from training data, with the fallbacks for unseen pairs and owners."""
    split = _kept_split(spark, folder)
    return ratings.test_ratings(holdout.test_lines(split), holdout.train_lines(split))


def _split_data(spark: SparkSession, folder: str) -> splitting.SplitData:
    """Split, ratings and coded triplets of the folder's basket lines."""
    return splitting.build_split(tables.basket_lines(spark, folder))


def _stored_split(spark: SparkSession, folder: str) -> splitting.SplitData:
    """The same, written once for jobs that read it many times."""
    return splitting.build_stored_split(tables.basket_lines(spark, folder))


def build_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """The rating job: writes train and test triplets and returns both."""
    data = _split_data(spark, folder)
    out = work_path(spark, "build_triplets")
    return splitting.read_triplets(spark, splitting.write_triplets(data, out))


def rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, minimum and maximum rating per split."""
    return ratings.rating_summary(_split_data(spark, folder).triplets)


def interaction_set(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of the unique training interactions the model learns from."""
    return interactions.interaction_set(_split_data(spark, folder).train_triplets())


def relevance_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Test triplets whose rating reaches the relevance threshold (zero)."""
    return interactions.relevance_filter(_split_data(spark, folder).test_triplets(), 0.0)


def evaluation_split(spark: SparkSession, folder: str) -> DataFrame:
    """Test triplets flagged cold when their basket or product has no training pair."""
    return interactions.evaluation_split(_split_data(spark, folder).triplets, 0.0)


def product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Products ranked by number of training baskets."""
    return interactions.product_popularity(_train(spark, folder))


def shuffle_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test triplets in seeded random order, with positions."""
    return shuffling.shuffle_rows(_split_data(spark, folder).triplets)


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first two shuffled triplets of each split."""
    return shuffling.preview(_split_data(spark, folder).triplets)


# -------------------------------------------------------------------- serving

def pinned_model(spark: SparkSession, folder: str):
    """The pinned model from the folder's two factor tables."""
    products = tables.model_product_factors(spark, folder)
    k = products.select(F.max(F.size("factors"))).first()[0] or 0
    return FactorModel(tables.model_basket_factors(spark, folder), products, int(k))


def key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's basket key mapped to the pinned model's basket code, or its rejection reason."""
    return encoding.key_lookup(tables.recommend_requests(spark, folder), tables.model_basket_factors(spark, folder))


def score_rank(spark: SparkSession, folder: str) -> DataFrame:
    """The pinned model's full catalogue ranking for every known requested basket."""
    return scoring.score_rank(tables.recommend_requests(spark, folder), pinned_model(spark, folder))


def _answers(spark: SparkSession, folder: str, exclude_seen: bool = False):
    """The request table answered against the pinned model."""
    seen = None
    if exclude_seen:
        seen = validation.valid_lines(tables.basket_lines(spark, folder)).select("basket", "product")
    return scoring.answer(tables.recommend_requests(spark, folder), pinned_model(spark, folder), seen)


def top_n(spark: SparkSession, folder: str) -> DataFrame:
    """Each answerable request's kept ranks with product ids and scores."""
    return scoring.top_n_rows(_answers(spark, folder)).select("request_id", "rank", "product_id", "score")


def recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Named top-N products for each answerable request."""
    return scoring.top_n_rows(_answers(spark, folder))


def recommend_exclude_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Named top-N products leaving out those already on the basket."""
    return scoring.top_n_rows(_answers(spark, folder, exclude_seen=True))


def response_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Each answerable request's response: product-name and score maps keyed by product id."""
    return scoring.response_maps(_answers(spark, folder)).select("request_id", "product_name", "score")


def request_record(spark: SparkSession, folder: str) -> DataFrame:
    """Log records: request, raw basket, effective top_n and response maps."""
    return scoring.request_records(_answers(spark, folder))


def request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per outcome: answered, empty, null basket, unknown basket."""
    return scoring.request_outcomes(_answers(spark, folder))


def _serving_paths(spark: SparkSession, name: str):
    """Fresh prediction-log and rejects folders for one run."""
    out = work_path(spark, name)
    return serving.ServingPaths(log=f"{out}/prediction_log", rejects=f"{out}/rejects")


def answer_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Serve the request table: log records, write rejects, return the records."""
    paths = _serving_paths(spark, "answer_requests")
    return serving.answer_requests(spark, tables.recommend_requests(spark, folder), pinned_model(spark, folder), paths)


def fold_in_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Factors for baskets newer than the pinned model; requests for them are answered and logged."""
    factors = work_path(spark, "folded_basket_factors")
    paths = _serving_paths(spark, "fold_in_baskets")
    return serving.answer_unseen_baskets(
        spark,
        tables.recommend_requests(spark, folder),
        tables.basket_lines(spark, folder),
        pinned_model(spark, folder),
        factors,
        paths,
    )


def prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver the request table twice; the log keeps one record per request."""
    paths = _serving_paths(spark, "prediction_log")
    model = pinned_model(spark, folder)
    requests = tables.recommend_requests(spark, folder)
    serving.answer_requests(spark, requests, model, paths)
    serving.answer_requests(spark, requests, model, paths)
    return log_store.read_log(spark, paths.log)


def recommend_all_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Write the default top 5 of every model basket and read the table back."""
    out = work_path(spark, "recommend_all_baskets")
    serving.write_recommendations(pinned_model(spark, folder), out)
    return spark.read.parquet(out)


# ----------------------------------------------------------------- evaluation

def _pinned_basket_table(spark: SparkSession, folder: str):
    """The split and the pinned model's per-basket evaluation table."""
    data = _stored_split(spark, folder)
    return data, evaluation_plan.basket_table(data, pinned_model(spark, folder))


def holdout_ranks(spark: SparkSession, folder: str) -> DataFrame:

    """Score and catalogue rank of every basket's held-out product under the pinned model."""
    _, table = _pinned_basket_table(spark, folder)
    return evaluation.holdout_ranks(table)


def rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Rating error of the pinned model per test basket, averaged over baskets."""
    data, table = _pinned_basket_table(spark, folder)
    lo, hi = evaluation.rating_range(data.train_triplets())
    return evaluation.rmse_per_basket(table, lo, hi)


def rmse_pooled(spark: SparkSession, folder: str) -> DataFrame:
    """Rating error of the pinned model pooled over all test lines."""
    data, table = _pinned_basket_table(spark, folder)
    lo, hi = evaluation.rating_range(data.train_triplets())
    return evaluation.rmse_pooled(table, lo, hi)


def precision_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Precision of the pinned model's top 1, 3, 5 and 10."""
    return evaluation.precision_at_k(_pinned_basket_table(spark, folder)[1])


def recall_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Recall of the pinned model's top 10."""
    return evaluation.recall_at_k(_pinned_basket_table(spark, folder)[1])


def ndcg_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """NDCG of the pinned model's top 10."""
    return evaluation.ndcg_at_k(_pinned_basket_table(spark, folder)[1])


def auc(spark: SparkSession, folder: str) -> DataFrame:
    """Mean per-basket AUC of the pinned model over every negative product."""
    return evaluation.auc(_pinned_basket_table(spark, folder)[1])


def auc_sampled(spark: SparkSession, folder: str) -> DataFrame:
    """Mean per-basket AUC of the pinned model from sampled negatives."""
    return evaluation_plan.sampled_auc(_stored_split(spark, folder), pinned_model(spark, folder))


def evaluate_pinned_model(spark: SparkSession, folder: str) -> DataFrame:
    """All eight metrics of the pinned model, one row per metric."""
    return evaluation_plan.evaluate(_stored_split(spark, folder), pinned_model(spark, folder))


def popularity_auc(spark: SparkSession, folder: str) -> DataFrame:
    """AUC of ranking every basket by training popularity, the baseline to beat."""
    return evaluation_plan.popularity_auc(_stored_split(spark, folder))


# ------------------------------------------------------------------- sketches

def approx_basket_count(spark: SparkSession, folder: str) -> DataFrame:
    """Single-pass sketch estimate of the number of distinct baskets."""
    return sketches.approx_basket_count(tables.basket_lines(spark, folder))


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Single-pass sketch estimates of the three dictionary sizes."""
    return sketches.approx_distinct_keys(tables.basket_lines(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 20 products on the most baskets, from a frequent-items sketch."""
    return sketches.approx_top_products(dedup_ops.priority_dedup(tables.basket_lines(spark, folder)))


# --------------------------------------------------------- preparation & store

def prepare_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The preprocessing job over the basket_lines table."""
    paths = PreparedPaths.under(work_path(spark, "prepare_lines"))
    return run_preparation(spark, tables.basket_lines(spark, folder), paths)


def encoder_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three dictionaries (twice: a rerun replaces) and read them back."""
    fitted = encoding.ordinal_fit(tables.basket_lines(spark, folder))
    out = work_path(spark, "encoder_write")
    store.write_dictionaries(fitted, out)
    store.write_dictionaries(fitted, out)
    return store.read_dictionaries(spark, out)


def model_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pinned model under a run (twice: a rerun replaces) and read it back."""
    root = work_path(spark, "model_store")
    model = pinned_model(spark, folder)
    run_id = "pinned"
    store.write_model(model, root, run_id)
    store.write_model(model, root, run_id)
    return store.read_model_rows(spark, root, run_id).select(
        F.lit(run_id).alias("run_id"), "side", "key", "factors", "bias"
    )


# ------------------------------------------------------------------- training

# Parameters the training checks use: 10 factors, 1000 epochs, rate 0.05,
# regulariser 0.01, seed 123.
CHECK_PARAMS = dict(k=10, max_iter=1000, learning_rate=0.05, lambda_reg=0.01, seed=123)
EXPERIMENT = "basket-recommender"


def _factor_rows(model) -> DataFrame:
    """Basket and product factors of a fitted model as (side, id, factors, bias) rows."""
    baskets = model.baskets.select(
        F.lit("basket").alias("side"), F.col("basket_id").alias("id"), "factors", F.lit(None).cast("double").alias("bias")
    )
    products = model.products.select(F.lit("product").alias("side"), F.col("product_id").alias("id"), "factors", "bias")
    return baskets.unionByName(products)


def _fit_and_write(spark: SparkSession, folder: str, name: str, **changes) -> DataFrame:
    """Fit BPR on the split, write both factor tables and read them back."""
    data = _stored_split(spark, folder)
    model = training.fit(data, BPRParams(**{**CHECK_PARAMS, **changes}))
    out = work_path(spark, name)
    model.baskets.write.mode("overwrite").parquet(f"{out}/basket_factors")
    model.products.write.mode("overwrite").parquet(f"{out}/product_factors")
    return _factor_rows(
        BPRModel(
            spark.read.parquet(f"{out}/basket_factors"),
            spark.read.parquet(f"{out}/product_factors"),
            model.k,
            model.finite,
        )
    )


def bpr_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit BPR on the train triplets; basket and product factors as rows."""
    return _fit_and_write(spark, folder, "bpr_fit")


def bpr_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """One training epoch from the seeded start."""
    return _fit_and_write(spark, folder, "bpr_epoch", max_iter=1)


def experiment(spark: SparkSession, folder: str) -> DataFrame:
    """Fit BPR once with the check parameters and report the eight metrics."""
    return training.experiment(_stored_split(spark, folder), BPRParams(**CHECK_PARAMS))


def _training_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    """Fresh model-store and trial-log folders for one run."""
    out = work_path(spark, name)
    return f"{out}/models", f"{out}/trials"


def run_trial(spark: SparkSession, folder: str) -> DataFrame:
    """Trial 0 of the search: logged, with its model saved under the run."""
    models, trials = _training_paths(spark, "run_trial")
    result = training.run_trial(spark, _stored_split(spark, folder), EXPERIMENT, "trial-0", 0, models, trials)
    return spark.createDataFrame([result.row], store.TRIAL_LOG_SCHEMA).select(
        "experiment", "run_id", "trial", "k", "max_iter", "learning_rate", "lambda_reg", "seed", "rmse", "metrics"
    )


def parameter_search(spark: SparkSession, folder: str) -> DataFrame:
    """One-trial random search: parameters, RMSE and the best flag."""
    models, trials = _training_paths(spark, "parameter_search")
    rows = training.parameter_search(spark, _stored_split(spark, folder), EXPERIMENT, models, trials, n_trials=1)
    return rows.select("trial", "k", "max_iter", "learning_rate", "lambda_reg", "seed", "rmse", "best")


def search_by_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Three-trial search chosen by AUC; every trial's value of each metric, the best ones flagged."""
    models, trials = _training_paths(spark, "search_by_metric")
    training.parameter_search(
        spark, _stored_split(spark, folder), EXPERIMENT, models, trials, n_trials=3, metric="AUC"
    )
    return training.metrics_by_trial(spark, store.read_trials(spark, trials, EXPERIMENT))


def trained_vs_pinned(spark: SparkSession, folder: str) -> DataFrame:
    """The eight metrics of a freshly trained model beside the pinned model's, on one split."""
    data = _stored_split(spark, folder)
    trained = training.experiment(data, BPRParams(**CHECK_PARAMS))
    pinned = evaluation_plan.evaluate(data, pinned_model(spark, folder))
    return trained.select(F.lit("trained").alias("model"), "metric", "value").union(
        pinned.select(F.lit("pinned"), "metric", "value")
    )


def trial_log(spark: SparkSession, folder: str) -> DataFrame:
    """Log the search's trials under two run ids and read the log back."""
    models, trials = _training_paths(spark, "trial_log")
    training.parameter_search(
        spark, _stored_split(spark, folder), EXPERIMENT, models, trials, n_trials=1, run_prefix="first"
    )
    logged = store.read_trials(spark, trials, EXPERIMENT).cache()
    logged.count()
    again = logged.withColumn("run_id", F.regexp_replace("run_id", "^first", "second"))
    store.append_trials(again, trials)
    return store.read_trials(spark, trials, EXPERIMENT).select(
        "experiment", "run_id", "trial", "k", "learning_rate", "lambda_reg", "rmse", "metrics"
    )


def retrain_and_answer(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain on the lines, pin the best run, answer the requests with it."""
    models, trials = _training_paths(spark, "retrain_and_answer")
    search = training.parameter_search(spark, _stored_split(spark, folder), EXPERIMENT, models, trials, n_trials=1)
    best = search.where(F.col("best")).select("run_id").first()
    if best is None:
        raise RuntimeError("no trial finished with finite factors; nothing to pin")
    model = store.load_model(spark, models, best["run_id"])
    paths = _serving_paths(spark, "retrain_and_answer")
    return serving.answer_requests(spark, tables.recommend_requests(spark, folder), model, paths)


# -------------------------------------------------------------- profiling etc.

def basket_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated baskets and lines per basket size."""
    return interactions.basket_sizes(dedup_ops.priority_dedup(tables.basket_lines(spark, folder)))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """How much more often than by chance two products share a basket."""
    return interactions.bought_together(dedup_ops.priority_dedup(tables.basket_lines(spark, folder)))


def popular_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Popularity top-N for requests naming a basket the pinned model lacks."""
    answers = scoring.answer(tables.recommend_requests(spark, folder), pinned_model(spark, folder))
    unknown = answers.requests.where(F.col("status") == "unknown_basket")
    popularity = interactions.product_popularity(_train(spark, folder))
    return interactions.popular_fallback(unknown, popularity)
