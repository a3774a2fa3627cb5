"""Model registry and helpers for fitting multiple models on the same training data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from reelwise.models.base import Model
from reelwise.models.baselines import CalibratedFactors, Popularity
from reelwise.models.boosting import fit_boosted_trees
from reelwise.models.linear import fit_least_squares, fit_logistic
from reelwise.models.network import fit_networks
from reelwise.models.training import TrainingSet, Trial
from reelwise.operators.dataset import get_label_column
from reelwise.operators.features import FeatureSet
from reelwise.session import run_concurrently_by_name

BASELINES = {"popularity": Popularity.fit, "nmf_ranker": CalibratedFactors.fit}

LEARNERS = {
    "linear": fit_least_squares,
    "ridge": fit_least_squares,
    "logistic": fit_logistic,
    "boosted_trees": fit_boosted_trees,
    "mlp": fit_networks,
}

# Models included in the comparison for each task.
MODELS_BY_TASK = {
    "classification": ("popularity", "nmf_ranker", "logistic", "boosted_trees", "mlp"),
    "regression": ("popularity", "nmf_ranker", "linear", "boosted_trees", "mlp"),
}


def select_model_names(task: str, include: Sequence[str] | None = None) -> list[str]:
    """Return the task's model names, optionally filtered to ``include``. Raise on an unknown task or name."""
    get_label_column(task)
    if unknown := sorted(set(include or ()) - set(MODELS_BY_TASK[task])):
        raise ValueError(
            f"models for {task} must be among {MODELS_BY_TASK[task]}, not {unknown}"
        )
    return [name for name in MODELS_BY_TASK[task] if not include or name in include]


def fit_trials(
    data: TrainingSet, trials: Mapping[str, Sequence[Trial]]
) -> dict[str, list[Model]]:
    """Fit each learner's trials. Learners run concurrently to keep the cluster busy between passes."""
    return run_concurrently_by_name(
        data.spark, lambda name: LEARNERS[name](data, trials[name]), trials
    )


def fit_models(
    train_df: DataFrame,
    features: FeatureSet,
    task: str,
    names: Sequence[str],
    settings: Mapping[str, Mapping[str, object]] | None = None,
) -> dict[str, Model]:
    """Fit the named models on feature rows, each with its own ``settings`` or its defaults."""
    settings = settings or {}
    models = {
        name: BASELINES[name](train_df, task, **settings.get(name, {}))
        for name in names
        if name in BASELINES
    }
    if trials := {
        name: [Trial(settings.get(name, {}))] for name in names if name not in BASELINES
    }:
        with TrainingSet(train_df, features, task) as data:
            models |= {
                name: fitted[0] for name, fitted in fit_trials(data, trials).items()
            }
    return {name: models[name] for name in names}


def fit_model(
    train_df: DataFrame, features: FeatureSet, task: str, name: str, **settings
) -> Model:
    """Fit one model on feature rows."""
    return fit_models(train_df, features, task, [name], {name: settings})[name]
