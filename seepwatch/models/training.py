"""Shared logic for model training, persistence, inference and evaluation."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from seepwatch import storage
from seepwatch.functions.sql import exprs, literal

log = logging.getLogger(__name__)

# Partial sums reach the optimizer in nondeterministic order, adding floating-point noise to the
# coefficients. Predictions are rounded to this many decimals so that reruns are reproducible.
_DECIMALS = 6


@dataclass(frozen=True)
class Predictor:
    """Base class that defines a model's features and training pipeline.

    `features` are aliased SQL expressions over the input rows and are the model's only inputs.
    `stages` builds the pipeline for a given training set size; it reads the features, `label` and
    `weight`. Subclasses convert targets to labels and pipeline outputs to predictions.
    """

    features: Sequence[str]
    stages: Callable[[int], list]
    output: str

    def train(
        self, examples: DataFrame, passthrough: Sequence[str], target: str, path: str
    ) -> DataFrame:
        """Train on the rows that are not `held_out`, save the model and score all rows.

        Returns the `passthrough` columns, which must include `held_out` and `target`, plus the
        prediction. Holdout metrics are logged and saved with the model as `quality.json`.
        """
        features_df = storage.materialize(
            examples.selectExpr(*passthrough, *self.features).distinct()
        )
        passthrough_cols = features_df.columns[: len(passthrough)]
        feature_cols = features_df.columns[len(passthrough) :]
        labelled_df = features_df.where(f"{target} IS NOT NULL")
        train_df = (
            labelled_df.where("NOT held_out")
            .groupBy(*feature_cols, *exprs(f"{self._label(target)} AS label"))
            .agg(*exprs("count(*) AS weight"))
        )
        model = self._fit(storage.materialize(train_df))
        storage.archive_existing(examples.sparkSession, path)
        model.save(path)
        metrics = self._quality(
            self._apply(model, labelled_df.where("held_out")), target
        )
        storage.create_json(examples.sparkSession, f"{path}/quality.json", metrics)
        log.info("held-out quality of %s: %s", self.output, metrics)
        return self._apply(model, features_df).selectExpr(
            *passthrough_cols, self.output
        )

    def predict(self, df: DataFrame, path: str) -> DataFrame:
        """Load the model saved at `path` and add its prediction column to `df`."""
        scored_df = self._apply(
            PipelineModel.load(path), df.selectExpr("*", *self.features)
        )
        return scored_df.selectExpr(*df.columns, self.output)

    def _fit(self, train_df: DataFrame) -> PipelineModel:
        num_examples, min_label, max_label = train_df.selectExpr(
            "sum(weight)", "min(label)", "max(label)"
        ).first()
        if min_label != max_label:
            return Pipeline(stages=self.stages(num_examples)).fit(train_df)
        # Fall back to a constant model when there is only one distinct label or no training data.
        constant = "double(NULL)" if min_label is None else literal(min_label)
        statement = f"SELECT *, {constant} AS prediction FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=statement)])

    def _label(self, target: str) -> str:
        raise NotImplementedError

    def _apply(self, model: PipelineModel, df: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _quality(self, scored_df: DataFrame, target: str) -> dict:
        raise NotImplementedError


class Classifier(Predictor):
    """Predicts the probability of a boolean target, or 0.5 if the training set was empty."""

    def _label(self, target: str) -> str:
        return f"double({target})"

    def _apply(self, model: PipelineModel, df: DataFrame) -> DataFrame:
        scored_df = model.transform(df)
        if "probability" in scored_df.columns:
            scored_df = scored_df.withColumn(
                "prediction", vector_to_array("probability")[1]
            )
        probability = f"round(coalesce(prediction, 0.5), {_DECIMALS})"
        return scored_df.selectExpr("*", f"{probability} AS {self.output}")

    def _quality(self, scored_df: DataFrame, target: str) -> dict:
        """Compute class counts and ROC AUC from a probability histogram of at most 10,001 bins."""
        histogram = scored_df.groupBy(*exprs(f"round({self.output}, 4)")).agg(
            *exprs(f"count_if({target})", f"count_if(NOT {target})")
        )
        positives = negatives = area = 0
        for _, true_count, false_count in sorted(histogram.collect()):
            area += true_count * (negatives + false_count / 2)
            positives = positives + true_count
            negatives = negatives + false_count
        num_pairs = positives * negatives
        auc = area / num_pairs if num_pairs else None
        return {"positives": positives, "negatives": negatives, "auc": auc}


class LogRegressor(Predictor):
    """Predicts a positive target by regressing on its log, or null if the training set was empty."""

    def _label(self, target: str) -> str:
        return f"ln({target})"

    def _apply(self, model: PipelineModel, df: DataFrame) -> DataFrame:
        # Cap the log prediction so that extreme inputs cannot overflow exp().
        prediction = f"round(exp(if(prediction > 40, 40, prediction)), {_DECIMALS})"
        return model.transform(df).selectExpr("*", f"{prediction} AS {self.output}")

    def _quality(self, scored_df: DataFrame, target: str) -> dict:
        error = f"avg(abs(log1p({target}) - log1p({self.output}))) AS mean_log_error"
        return scored_df.selectExpr("count(*) AS examples", error).first().asDict()
