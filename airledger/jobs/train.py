"""Train models on the store's daily table and save them in the store."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit

from airledger.models.baseline import PERSISTENCE, BaselineModel
from airledger.models.evaluation import evaluate_holdout
from airledger.models.pipelines import FeatureModel
from airledger.models.regression import ForestSettings, fit_forest, fit_least_squares
from airledger.models.splits import TrainTestSplit, split_by_position
from airledger.operators.daily import real_rows
from airledger.operators.features import build_training_examples
from airledger.session import run_concurrently
from airledger.sources.store import Store
from airledger.sources.tables import DAILY

log = logging.getLogger(__name__)

# Store output names for models and their evaluation reports.
ACTIVE_MODEL = "active_model"
PREVIOUS_MODEL = "previous_model"
BASELINE_MODEL = "baseline_model"
TRAINING_REPORT = "training_report"
PROMOTION_REPORT = "promotion_report"


def load_active_model(store: Store) -> FeatureModel:
    """Load the model used by scheduled forecast runs. Raises ``FileNotFoundError`` if none is saved."""
    return FeatureModel.load(store.spark, store.output_path(ACTIVE_MODEL))


def load_baseline(store: Store) -> BaselineModel:
    """Load the baseline model. Raises ``FileNotFoundError`` if none is saved."""
    return BaselineModel.load(store.spark, store.output_path(BASELINE_MODEL))


def train_baseline(store: Store, strategy: str = PERSISTENCE) -> bool:
    """Fit and save a baseline, overwriting the previous one. Nothing is saved if there are no real rows."""
    model = BaselineModel(strategy)
    daily_df = store.read(DAILY)
    if real_rows(daily_df).isEmpty():
        log.warning("no real daily rows, so no baseline was saved")
        return False
    store.save(BASELINE_MODEL, partial(model.fit(daily_df).save, store.spark))
    return True


def build_holdout_split(store: Store) -> TrainTestSplit:
    """Split the store's examples into train and test sets, holding out the last locations."""
    return split_by_position(build_training_examples(store.read(DAILY)))


def train_forest(
    store: Store,
    settings: ForestSettings = ForestSettings(),
    split: TrainTestSplit | None = None,
) -> DataFrame:
    """Fit the forest and make it the active model, whether or not it beats the baseline.

    The saved forest is the one that was evaluated; it is not refitted on the test set. Publishes and
    returns ``training_report``. If there are no training examples, the report is empty and no model is saved.
    """
    split = split or build_holdout_split(store)
    forest = fit_forest(split.train, settings)
    metrics_df = evaluate_holdout(split, forest=forest).filter(col("n_train") > 0)
    report_cols = {
        "model_name": lit(forest.name),
        "beats_baseline": col("mae_forest") < col("mae_lag1"),
    }
    tasks = [
        partial(store.publish, TRAINING_REPORT, metrics_df.withColumns(report_cols)),
        partial(_activate_model, store, forest),
    ]
    with store.transaction():
        report_df, _ = run_concurrently(store.spark, tasks)
    return report_df


def try_challenger(
    store: Store, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Promote a least-squares model to active only if it beats both the baseline and the forest.

    The forest is retrained on the same examples, since a saved one may have been trained on the test set.
    It is saved only if the challenger is not promoted and the store has no active model. Publishes and
    returns ``promotion_report``, which is empty if there are no training examples.
    """
    split = build_holdout_split(store)
    fit_tasks = [
        partial(fit_forest, split.train, settings),
        partial(fit_least_squares, split.train),
    ]
    forest, challenger = run_concurrently(store.spark, fit_tasks)
    metrics_df = evaluate_holdout(split, forest=forest, challenger=challenger).filter(
        col("n_train") > 0
    )
    should_promote = col("mae_challenger") < least("mae_lag1", "mae_forest")
    with store.transaction():
        report_df = store.publish(
            PROMOTION_REPORT, metrics_df.withColumn("promote", should_promote)
        )
        if not report_df.filter("promote").isEmpty():
            _activate_model(store, challenger)
        elif ACTIVE_MODEL not in store.outputs():
            _activate_model(store, forest)
    return report_df


def deploy_model(
    store: Store, path: str, name: str, prediction_column: str = "prediction"
) -> None:
    """Activate an externally trained ``pyspark.ml`` model saved at ``path``.

    Its forecasts are labeled with ``name``. It is validated and copied into the store, so ``path`` can be deleted
    afterwards. If :meth:`~airledger.models.pipelines.FeatureModel.adopt` raises, the active model is unchanged.
    """
    if name == PERSISTENCE:
        raise ValueError(
            f"{PERSISTENCE!r} is the name of the forecasts for locations with a short history"
        )
    _activate_model(
        store, FeatureModel.adopt(store.spark, path, name, prediction_column)
    )


def roll_back_model(store: Store) -> None:
    """Swap the active and previous models. Raises ``FileNotFoundError`` if there is no previous model."""
    store.rename_outputs({ACTIVE_MODEL: PREVIOUS_MODEL, PREVIOUS_MODEL: ACTIVE_MODEL})


def _activate_model(store: Store, model: FeatureModel) -> None:
    if model.is_blank:
        log.warning("no training examples, so no model was saved")
        return
    with store.transaction():
        if ACTIVE_MODEL in store.outputs():
            store.rename_outputs({ACTIVE_MODEL: PREVIOUS_MODEL})
        path = store.save(ACTIVE_MODEL, partial(model.save, store.spark))
    log.info("%s is now the active model, at %s", model.name, path)
