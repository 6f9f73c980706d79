"""Helpers for training, evaluating and persisting MLlib models."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit
from pyspark.sql.types import NumericType

from carequeue.functions.columns import alias_columns
from carequeue.functions.dates import last_month_ends
from carequeue.models.features import Features
from carequeue.settings import Settings
from carequeue.sources.folders import Folder
from carequeue.sources.scratch import materialize_with_metrics, create_scratch_dir
from carequeue.sources.tables import StoredTable, store

log = logging.getLogger(__name__)

_FEATURE_PREFIX = "feature_"
# Training stops after this many iterations, and the quality report records the failure to converge.
_MAX_ITERATIONS = 500
# L2 penalty in equivalent rows: rare categories shrink toward the mean, while common ones are barely affected.
_REGULARIZATION_STRENGTH = 5.0


def get_holdout_start_date(settings: Settings, months: int = 6) -> date:
    """Return the start of the holdout period, which is the first day of the last ``months`` full months."""
    return last_month_ends(settings.run_date, months + 1)[0] + timedelta(days=1)


def feature_columns(features: Features) -> list[Column]:
    """Return the features as ``select`` expressions, aliased with the prefix that the models expect."""
    return [value.alias(f"{_FEATURE_PREFIX}{name}") for name, value in features.items()]


def fit_classifier(examples: DataFrame, label: Column) -> PipelineModel:
    """Fit a logistic regression on the ``feature_columns`` of the examples."""
    return _fit(examples, label, LogisticRegression(family="binomial"))


def fit_regressor(examples: DataFrame, label: Column) -> PipelineModel:
    """Fit a linear regression on the ``feature_columns`` of the examples."""
    return _fit(examples, label, LinearRegression(solver="l-bfgs"))


def _fit(examples: DataFrame, label: Column, estimator: Estimator) -> PipelineModel:
    feature_cols = [
        name for name in examples.columns if name.startswith(_FEATURE_PREFIX)
    ]
    # Add two featureless rows labeled 0 and 1, so the fit is well-defined for a site with only one class or no data.
    dummy_rows = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label")
    )
    train_df = examples.select(*feature_cols, label.cast("double").alias("label"))
    train_df = train_df.unionByName(dummy_rows, allowMissingColumns=True)
    estimator.setParams(
        regParam=_REGULARIZATION_STRENGTH / train_df.count(),
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    return Pipeline(
        stages=[*_build_feature_stages(train_df.select(*feature_cols)), estimator]
    ).fit(train_df)


def _build_feature_stages(features: DataFrame) -> list[Estimator | Transformer]:
    """Build stages that zero-fill numeric nulls, one-hot encode categorical columns and assemble the feature vector."""
    numeric_cols = [
        field.name
        for field in features.schema
        if isinstance(field.dataType, NumericType)
    ]
    category_sql = "".join(
        f", '{name}=' || {name}"
        for name in features.columns
        if name not in numeric_cols
    )
    fill_nulls_sql = "".join(
        f", coalesce({name}, 0) AS filled_{name}" for name in numeric_cols
    )
    query = f"SELECT *, array_compact(array('any'{category_sql})) AS categories{fill_nulls_sql} FROM __THIS__"
    return [
        SQLTransformer(statement=query),
        CountVectorizer(
            inputCol="categories", outputCol="indicators", vocabSize=2**31 - 1
        ),
        VectorAssembler(
            inputCols=["indicators", *(f"filled_{name}" for name in numeric_cols)],
            outputCol="features",
        ),
    ]


def with_score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the classifier's positive-class probability as ``score``."""
    if model.stages[-1].hasSummary:
        # The training summary references its session, which is not serializable once it has observed a write. Saving
        # and reloading the model drops the summary.
        path = f"{create_scratch_dir(df.sparkSession, 'model')}/fitted"
        model.save(path)
        model = PipelineModel.load(path)
    return model.transform(df).select(
        *df.columns, vector_to_array(col("probability"))[1].alias("score")
    )


def evaluate_classifier(scored: DataFrame, label_col: str) -> DataFrame:
    """Return a single row of evaluation metrics: row count, ROC AUC, mean ``score`` and actual positive rate."""
    predictions, metrics = materialize_with_metrics(
        scored.select("score", col(label_col).cast("double").alias("label")),
        "held-out",
        size=count("*"),
    )
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(predictions)
        if metrics["size"]
        else None
    )
    return predictions.agg(
        *alias_columns(
            held_out_rows=count("*"),
            area_under_roc=lit(auc).cast("double"),
            mean_score=avg("score"),
            actual_share=avg("label"),
        )
    )


class ModelStore:
    """Directory for one model and its quality report. The previous version is replaced only once both are written."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self._folder = Folder(spark, path or create_scratch_dir(spark, "model"))
        self._report = StoredTable(spark, self._folder.path)
        self._saved: dict[str, str] = {}
        self._fit: dict[str, Column] = {}

    def save(self, model: PipelineModel) -> PipelineModel:
        """Save and reload a model, so that evaluation uses the same artifact that later runs will load."""
        path = self._new_path("model")
        iterations = model.stages[-1].summary.totalIterations
        if not (converged := iterations < model.stages[-1].getMaxIter()):
            log.warning(
                "the fit of the model in %s has not converged", self._folder.path
            )
        self._fit = {"iterations": lit(iterations), "converged": lit(converged)}
        model.save(path)
        return PipelineModel.load(path)

    def save_weights(self, weights: DataFrame) -> DataFrame:
        """Save and reload a model, or a model component, that is represented as a table."""
        return store(weights, self._new_path("weights"))

    def publish(self, quality: DataFrame) -> None:
        """Write and log a single-row quality report, and promote the newly saved model to the current version."""
        self._report.replace(quality.withColumns(self._fit), **self._saved)
        log.info("quality of the model in %s: %s", self._folder.path, self.quality())

    def model(self) -> PipelineModel:
        return PipelineModel.load(self._folder / self._report.notes["model"])

    def weights(self) -> DataFrame:
        return StoredTable(
            self._report.spark, self._folder / self._report.notes["weights"]
        ).read()

    def quality(self) -> Mapping[str, float]:
        return self._report.read().first().asDict()

    def _new_path(self, artifact_type: str) -> str:
        self._saved[artifact_type] = (
            f"{self._folder.make_subfolder(artifact_type)}/fitted"
        )
        return self._folder / self._saved[artifact_type]
