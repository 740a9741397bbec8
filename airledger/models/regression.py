"""Fit MLlib regression models on the lag and rolling features, with one global model for all locations."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, SQLTransformer, StandardScaler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from airledger.models.binned_forest import (
    MAX_DEPTH,
    compute_bin_edges,
    fit_binned_forest,
)
from airledger.models.pipelines import FeatureModel, feature_vector
from airledger.operators.features import FEATURES
from airledger.session import cached, run_concurrently

FOREST = "random_forest_v1"
LEAST_SQUARES = "least_squares_v1"

# MLlib adds the partition index to the seed, so sub-forest seeds are spaced far enough apart not to overlap.
_SEED_STEP = 1 << 32


@dataclass(frozen=True)
class ForestSettings:
    """Random forest training settings.

    MLlib is used for up to ``max_mllib_examples`` examples. Each MLlib task sends histograms for all
    active nodes of its trees, so the forest is split into ``groves`` sub-forests, trained concurrently
    on the full dataset. This uses the same number of cores with ``groves`` times fewer histograms.

    MLlib caches kilobytes per example, so larger datasets use :mod:`~airledger.models.binned_forest`
    unless ``max_depth`` exceeds its limit. It applies the same algorithm, also on the full dataset.
    """

    trees: int = 100
    seed: int = 42
    max_depth: int = 10
    max_bins: int = 64
    groves: int = 4
    examples_per_task: int = 100_000
    max_mllib_examples: int = 250_000


def fit_forest(
    examples: DataFrame, settings: ForestSettings = ForestSettings()
) -> FeatureModel:
    """Fit a random forest on the features and ``target`` of all examples, using the same algorithm at any scale.

    Each tree is trained on a bootstrap sample and predicts the mean if that sample is empty, which
    can happen on tiny datasets. The minimum leaf size is the fourth root of the example count:
    1 for 10 examples, or 20 for 160,000.

    Bootstrap sampling is seeded by partition and row position. Both depend only on the data, so
    training is deterministic across clusters and after executor loss.

    ``examples`` is read up to three times without caching, so materialize expensive inputs with
    :func:`~airledger.session.materialize_to_parquet`, as the split functions do.
    """
    df = examples.select(*FEATURES, "target")
    count, target_mean = df.agg(F.count("*"), F.round(avg("target"))).first()
    if count == 0:
        return FeatureModel(FOREST)
    min_leaf = math.isqrt(math.isqrt(count))
    partitioned_df = df.repartition(
        math.ceil(count / settings.examples_per_task), *df.columns
    )
    sorted_df = partitioned_df.sortWithinPartitions(*df.columns)
    if count <= settings.max_mllib_examples or settings.max_depth > MAX_DEPTH:
        return FeatureModel(
            FOREST, _fit_mllib_forests(sorted_df, settings, min_leaf, target_mean)
        )
    edges = compute_bin_edges(df, FEATURES, settings.max_bins)
    forest = fit_binned_forest(
        sorted_df,
        count,
        edges,
        settings.trees,
        settings.seed,
        settings.max_depth,
        min_leaf,
    )
    return FeatureModel(FOREST, PipelineModel([forest]))


def fit_least_squares(examples: DataFrame) -> FeatureModel:
    """Fit ordinary least squares with an intercept, in one pass over the examples."""
    if examples.isEmpty():
        return FeatureModel(LEAST_SQUARES)
    return FeatureModel(
        LEAST_SQUARES,
        Pipeline(stages=[feature_vector(), _build_linear_regression("features")]).fit(
            examples
        ),
    )


def fit_principal_components(
    examples: DataFrame, n_components: int = 2
) -> PipelineModel | None:
    """Standardize the features and fit least squares on their leading principal components.

    Lags and rolling means are highly correlated, and PCA retains their shared variance. Returns a
    plain Spark pipeline, or ``None`` if there are no examples.
    """
    stages = [
        feature_vector(),
        StandardScaler(inputCol="features", outputCol="standardized", withMean=True),
        PCA(k=n_components, inputCol="standardized", outputCol="components"),
        _build_linear_regression("components"),
    ]
    with cached(examples.select(*FEATURES, "target")) as df:
        count = df.count()
        # Covariance requires at least two rows; duplicating every example does not affect predictions.
        return (
            Pipeline(stages=stages).fit(df.union(df) if count == 1 else df)
            if count
            else None
        )


def _fit_mllib_forests(
    examples: DataFrame, settings: ForestSettings, min_leaf: int, offset: float
) -> PipelineModel:
    """Fit MLlib sub-forests on ``target - offset`` and return a pipeline that averages them and adds ``offset``."""
    tree_counts = filter(
        None,
        (
            len(range(i, settings.trees, settings.groves))
            for i in range(settings.groves)
        ),
    )
    regressors = [
        RandomForestRegressor(
            labelCol="deviation",
            predictionCol=f"grove{i}",
            numTrees=n_trees,
            seed=settings.seed + i * _SEED_STEP,
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            minInstancesPerNode=min_leaf,
            featureSubsetStrategy="all",
            cacheNodeIds=True,
        )
        for i, n_trees in enumerate(tree_counts)
    ]
    with cached(
        feature_vector().transform(
            examples.withColumn("deviation", col("target") - offset)
        )
    ) as train_df:
        models = run_concurrently(
            examples.sparkSession, [partial(rf.fit, train_df) for rf in regressors]
        )

    sum_sql = " + ".join(
        f"{rf.getNumTrees()} * {rf.getPredictionCol()}" for rf in regressors
    )
    mean = SQLTransformer(
        statement=f"SELECT *, {offset}D + ({sum_sql}) / {settings.trees} AS prediction FROM __THIS__"
    )
    return PipelineModel([feature_vector(), *models, mean])


def _build_linear_regression(features_col: str) -> LinearRegression:
    return LinearRegression(
        featuresCol=features_col, labelCol="target", solver="normal"
    )
