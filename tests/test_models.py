"""Tests for models against closed-form solutions, single-node reference implementations and held-out data."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from reelwise.models import network
from reelwise.models.base import sigmoid
from reelwise.models.baselines import CalibratedFactors
from reelwise.models.boosting import fit_boosted_trees
from reelwise.models.linear import fit_least_squares, fit_logistic
from reelwise.models.registry import fit_models, select_model_names
from reelwise.models.training import TrainingSet, Trial
from reelwise.operators import blocks
from reelwise.operators.features import FeatureSet
from reelwise.sources.workspace import store
from tests.support import feature_matrix, pairwise_auc, rmse, standardize_matrices

# "twin" is collinear with "nmf_score", "flat" is constant, "gappy" has nulls, and no row has the last genre.
FEATURES = FeatureSet(
    ("nmf_score", "steps", "twin", "flat", "gappy"), tuple("ABCDEFGH")
)
FAST_HYPERPARAMS = {
    "boosted_trees": {"trees": 25, "rate": 0.3},
    "mlp": {"rate": 0.01, "max_epochs": 25},
}


def make_synthetic_rows(n_rows: int, seed: int) -> pd.DataFrame:
    """Generate feature rows whose rating combines linear terms, an interaction term and noise."""
    rng = np.random.default_rng(seed)
    score = rng.normal(size=n_rows)
    steps = rng.integers(0, 8, n_rows)
    flags = rng.random((n_rows, 7)) < 0.3
    interaction = np.where(steps > 3, 1, -1) * np.tanh(2 * score)
    rating = 3 + 0.3 * score + interaction + flags[:, 6] + rng.normal(0, 0.2, n_rows)
    return pd.DataFrame(
        {
            **dict.fromkeys(["user_id", "movie_id", "ts", "copy"], np.arange(n_rows)),
            "nmf_score": score,
            "steps": steps,
            "twin": 2 * score + 1,
            "flat": 0.1,
            "gappy": np.where(
                rng.random(n_rows) < 0.2, np.nan, rng.normal(2000, 10, n_rows)
            ),
            "genre_names": [
                [genre for genre, flag in zip("ABCDEFG", row, strict=True) if flag]
                for row in flags
            ],
            "rating": rating,
            "liked": (rating >= 4).astype(int),
            "fold": np.arange(n_rows) % 3,
        }
    )


TRAIN = make_synthetic_rows(3_000, seed=1)
HELD_OUT = make_synthetic_rows(600, seed=2)
HELD_OUT_INPUTS = feature_matrix(HELD_OUT, FEATURES)


def standardize_with_missing(
    train: pd.DataFrame, *others: pd.DataFrame
) -> list[np.ndarray]:
    """Return standardized feature matrices. Missing values are excluded from the statistics and imputed as 0."""
    matrices = standardize_matrices(
        *(feature_matrix(pdf.assign(gappy=0), FEATURES) for pdf in (train, *others))
    )
    for matrix, pdf in zip(matrices, (train, *others), strict=True):
        matrix[:, 4] = (
            (pdf.gappy - train.gappy.mean()) / train.gappy.std(ddof=0)
        ).fillna(0)
    return matrices


def ridge_weights(pdf: pd.DataFrame, alpha: float) -> np.ndarray:
    inputs = standardize_with_missing(pdf)[0]
    n_features = len(FEATURES.names)
    targets = np.r_[pdf.rating - pdf.rating.mean(), np.zeros(n_features)]
    return np.linalg.lstsq(
        np.vstack([inputs, np.sqrt(alpha) * np.eye(n_features)]), targets, rcond=1e-9
    )[0]


@pytest.fixture(scope="module")
def train(spark):
    return store(spark.createDataFrame(TRAIN), "train")


@pytest.fixture(scope="module")
def fitted(train):
    names_by_task = {
        "regression": ["nmf_ranker", "linear", *FAST_HYPERPARAMS],
        "classification": ["logistic", *FAST_HYPERPARAMS],
    }
    return {
        task: fit_models(train, FEATURES, task, names, FAST_HYPERPARAMS)
        for task, names in names_by_task.items()
    }


def test_least_squares_and_ridge_match_closed_form(train):
    with TrainingSet(train, FEATURES, "regression", "fold") as data:
        ols, ridge = fit_least_squares(
            data, [Trial(), Trial({"alpha": 500.0}, left_out=1)]
        )
    assert ols.weights == pytest.approx(ridge_weights(TRAIN, 0.0), abs=1e-9)
    assert ols.intercept == pytest.approx(TRAIN.rating.mean())
    assert ridge.weights == pytest.approx(
        ridge_weights(TRAIN[TRAIN.fold != 1], 500.0), abs=1e-9
    )


@pytest.mark.parametrize(
    "label", ["liked", "nmf_score > 0"], ids=["overlapping", "separable"]
)
def test_logistic_regression_converges_to_optimum(train, label):
    with TrainingSet(
        train.withColumn("liked", F.expr(label).cast("int")), FEATURES, "classification"
    ) as data:
        models = fit_logistic(data, [Trial({"C": 0.01}), Trial({"C": 100.0})])
    (inputs,) = standardize_with_missing(TRAIN)
    for inverse_reg, model in zip((0.01, 100.0), models, strict=True):
        residual = sigmoid(inputs @ model.weights + model.intercept) - TRAIN.eval(label)
        assert np.r_[
            residual.sum(), residual @ inputs + model.weights / inverse_reg
        ] == pytest.approx(0, abs=1e-6)


def test_single_class_training_data_predicts_probability_one(train):
    models = fit_models(
        train.withColumn("liked", F.lit(1)),
        FEATURES,
        "classification",
        ["logistic", *FAST_HYPERPARAMS],
        FAST_HYPERPARAMS,
    )
    for model in models.values():
        assert model.predict(HELD_OUT_INPUTS) == pytest.approx(1.0)
    assert not models["logistic"].weights.any()


def test_rejects_empty_training_data_and_invalid_task_or_model(train):
    with pytest.raises(ValueError, match="no train rows"):
        fit_models(train.limit(0), FEATURES, "regression", ["linear"])
    with pytest.raises(ValueError, match="task"):
        select_model_names("ranking")
    with pytest.raises(ValueError, match="linear"):
        select_model_names("classification", ["linear"])


@pytest.mark.parametrize("name", FAST_HYPERPARAMS)
def test_trees_and_networks_learn_nonlinear_interactions(fitted, name):
    errors = {
        key: rmse(model.predict(HELD_OUT_INPUTS), HELD_OUT.rating)
        for key, model in fitted["regression"].items()
    }
    assert errors[name] < 0.5 * errors["linear"]
    assert (
        pairwise_auc(
            HELD_OUT.liked, fitted["classification"][name].predict(HELD_OUT_INPUTS)
        )
        > 0.95
    )


def fit_reference_tree(
    inputs: np.ndarray,
    residual: np.ndarray,
    indices: np.ndarray,
    depth: int,
    gains: np.ndarray,
) -> list:
    """Return each leaf's row indices using exhaustive split search. Accumulates per-feature ``gains`` in place."""

    def score_nodes(*nodes):
        return sum(residual[node].sum() ** 2 / len(node) for node in nodes)

    splits = [
        (feature, indices[column <= threshold], indices[column > threshold])
        for feature, column in enumerate(inputs[indices].T)
        for threshold in np.unique(column)[:-1]
    ]
    if not depth or not splits:
        return [indices]
    feature, *children = max(splits, key=lambda split: score_nodes(*split[1:]))
    gains[feature] += score_nodes(*children) - score_nodes(indices)
    return [
        leaf
        for child in children
        for leaf in fit_reference_tree(inputs, residual, child, depth - 1, gains)
    ]


@pytest.mark.parametrize("depth", [1, 3])
def test_boosted_trees_match_reference_implementation(train, depth):
    features = FeatureSet(("steps",), FEATURES.genres)
    with TrainingSet(train, features, "classification", block_rows=1_000) as data:
        params = {"depth": depth, "rate": 0.5, "subsample": 1.0}
        small_model, large_model = fit_boosted_trees(
            data, [Trial({"trees": n_trees, **params}) for n_trees in (3, 14)]
        )
    inputs = feature_matrix(TRAIN, features)
    labels = TRAIN.liked.to_numpy()
    margins = [np.full(len(labels), np.log(labels.mean() / (1 - labels.mean())))]
    gains = np.zeros(inputs.shape[1])
    for _ in range(14):
        probability = sigmoid(margins[-1])
        margin = margins[-1].copy()
        for leaf in fit_reference_tree(
            inputs, labels - probability, np.arange(len(labels)), depth, gains
        ):
            margin[leaf] += (
                0.5
                * (labels - probability)[leaf].sum()
                / (probability * (1 - probability))[leaf].sum()
            )
        margins.append(margin)
    assert small_model.predict(inputs) == pytest.approx(sigmoid(margins[3]), abs=1e-5)
    assert large_model.predict(inputs) == pytest.approx(sigmoid(margins[14]), abs=1e-5)
    assert large_model.importances() == pytest.approx(gains / gains.sum(), abs=1e-6)


@pytest.mark.parametrize("task", ["classification", "regression"])
def test_speculative_trees_reduce_passes_without_changing_model(
    train, task, monkeypatch
):
    passes = Counter()
    models = {}
    original_total = blocks.Blocks.total
    with TrainingSet(train, FEATURES, task, block_rows=1_000) as data:
        for n_drafts in (1, 2, 3):
            monkeypatch.setattr(
                blocks.Blocks,
                "total",
                lambda *args, n=n_drafts: passes.update([n]) or original_total(*args),
            )
            (models[n_drafts],) = fit_boosted_trees(
                data, [Trial({"trees": 12, "rate": 0.1})], n_drafts
            )
    for n_drafts in (2, 3):
        assert passes[n_drafts] < 0.8 * passes[1]
        for (nodes, leaves), (expected_nodes, expected_leaves) in zip(
            models[n_drafts].trees, models[1].trees, strict=True
        ):
            assert (
                nodes[["feature", "bin"]].tolist()
                == expected_nodes[["feature", "bin"]].tolist()
            )
            assert nodes["gain"] == pytest.approx(
                expected_nodes["gain"], rel=1e-4, abs=1e-6
            )
            assert leaves == pytest.approx(expected_leaves, abs=1e-6)


def test_leaf_values_equal_mean_residuals_and_small_nodes_are_not_split(train):
    params = {"trees": 12, "depth": 3, "rate": 1.0, "subsample": 1.0}
    trials = [
        Trial(params | overrides)
        for overrides in ({}, {"trees": 11}, {"trees": 1, "min_split_rows": 3_000})
    ]
    with TrainingSet(train, FEATURES, "regression") as data:
        final_preds, previous_preds, stump_preds = (
            m.predict(feature_matrix(TRAIN, FEATURES))
            for m in fit_boosted_trees(data, trials)
        )
    leaf_residuals = (
        (TRAIN.rating - final_preds)
        .groupby((final_preds - previous_preds).round(9))
        .mean()
    )
    assert 2 < len(leaf_residuals) <= 8 and leaf_residuals.abs().max() < 1e-5
    assert len(np.unique(stump_preds)) == 2


def test_importances_concentrate_on_informative_features(fitted):
    importances = dict(
        zip(
            FEATURES.names,
            fitted["regression"]["boosted_trees"].importances(),
            strict=True,
        )
    )
    assert (
        sum(importances.values()) == pytest.approx(1)
        and importances["flat"] == importances["genre_H"] == 0
    )
    assert (
        sum(importances[name] for name in ("nmf_score", "twin", "steps", "genre_G"))
        > 0.98
    )


@pytest.mark.parametrize("classifies", [False, True])
def test_network_gradient_matches_finite_differences(classifies):
    rng = np.random.default_rng(3)
    inputs = rng.normal(size=(20, 3))
    labels = rng.integers(0, 2, 20).astype(float)
    initial_params = rng.normal(size=21)

    def objective(params):
        hidden_layer = params[:16].reshape(4, 4)
        output_layer = params[16:]
        margin = (
            np.maximum(inputs @ hidden_layer[:3] + hidden_layer[3], 0)
            @ output_layer[:4]
            + output_layer[4]
        )
        losses = (
            np.log1p(np.exp(margin)) - labels * margin
            if classifies
            else (margin - labels) ** 2 / 2
        )
        return (
            losses.sum()
            + 0.3 / 2 * ((hidden_layer[:3] ** 2).sum() + (output_layer[:4] ** 2).sum())
        ) / 20

    expected = [
        (objective(initial_params + step) - objective(initial_params - step)) / 2e-6
        for step in 1e-6 * np.eye(21)
    ]
    gradient = network.batch_gradient(
        initial_params, (3, 4, 1), inputs, labels, 0.3, classifies
    )
    assert gradient == pytest.approx(expected, abs=1e-6)


def test_network_stops_early_on_random_labels(train):
    noise_df = train.withColumn("rating", 3 + F.hash("user_id") / 2**31)
    (model,) = fit_models(
        noise_df, FEATURES, "regression", ["mlp"], {"mlp": {"rate": 0.01}}
    ).values()
    assert model.epochs < 20 and model.predict(HELD_OUT_INPUTS).std() < 0.2


def test_training_is_independent_of_partitioning_and_row_order(train, fitted):
    refitted = fit_models(
        train.repartition(5).sortWithinPartitions("steps"),
        FEATURES,
        "regression",
        list(FAST_HYPERPARAMS),
        FAST_HYPERPARAMS,
    )
    for name, model in refitted.items():
        assert model.predict(HELD_OUT_INPUTS) == pytest.approx(
            fitted["regression"][name].predict(HELD_OUT_INPUTS)
        )


def test_training_is_unaffected_by_cache_eviction(train, fitted, monkeypatch):
    monkeypatch.setattr(RDD, "persist", lambda rdd, storage_level: rdd)
    for name, model in fit_models(
        train, FEATURES, "regression", list(FAST_HYPERPARAMS), FAST_HYPERPARAMS
    ).items():
        assert model.predict(HELD_OUT_INPUTS) == pytest.approx(
            fitted["regression"][name].predict(HELD_OUT_INPUTS)
        )


def test_tree_aggregation_over_many_blocks_matches_single_block_models(
    train, fitted, monkeypatch
):
    monkeypatch.setattr(blocks, "_FAN_IN", 2)
    gbt_trial = Trial({"trees": 2, "subsample": 1.0})
    with TrainingSet(train, FEATURES, "regression", block_rows=50) as data:
        (linear,), (multi_block_gbt,) = fit_least_squares(
            data, [Trial()]
        ), fit_boosted_trees(data, [gbt_trial])
    with TrainingSet(train, FEATURES, "regression") as data:
        (single_block_gbt,) = fit_boosted_trees(data, [gbt_trial])
    assert linear.weights == pytest.approx(fitted["regression"]["linear"].weights)
    assert multi_block_gbt.predict(HELD_OUT_INPUTS) == pytest.approx(
        single_block_gbt.predict(HELD_OUT_INPUTS)
    )


def test_network_averaged_over_64_blocks_does_not_lose_accuracy(spark, fitted):
    with TrainingSet(
        spark.createDataFrame(make_synthetic_rows(96_000, 3)),
        FEATURES,
        "regression",
        block_rows=1_500,
    ) as data:
        assert data.blocks.total(lambda block: 1) == 64
        (averaged,) = network.fit_networks(data, [Trial(FAST_HYPERPARAMS["mlp"])])
    single_block_preds = fitted["regression"]["mlp"].predict(HELD_OUT_INPUTS)
    assert rmse(averaged.predict(HELD_OUT_INPUTS), HELD_OUT.rating) < rmse(
        single_block_preds, HELD_OUT.rating
    )


def test_predictions_within_bounding_box_do_not_exceed_upper_bound(fitted):
    rng = np.random.default_rng(4)
    low = HELD_OUT_INPUTS
    high = HELD_OUT_INPUTS + rng.random(HELD_OUT_INPUTS.shape) ** 4
    negative_slope_model = CalibratedFactors(FEATURES, slope=-1.0, intercept=3.0)
    for model in (
        *fitted["regression"].values(),
        *fitted["classification"].values(),
        negative_slope_model,
    ):
        assert model.ceiling(low, low) == pytest.approx(model.predict(low))
        upper_bound = model.ceiling(low, high)
        for _ in range(20):
            assert (
                model.predict(low + (high - low) * rng.beta(0.2, 0.2, low.shape))
                <= upper_bound + 1e-12
            ).all()
