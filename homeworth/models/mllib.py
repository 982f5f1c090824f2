"""Adapter for using any MLlib classifier as the final stage of the training pipeline."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import Classifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from homeworth.models.examples import Examples, Learner, repartition_deterministically
from homeworth.operators.matrix import DenseView
from homeworth.runtime import cached
from homeworth.sources.folders import Folder


@dataclass(frozen=True)
class MllibLearner(Learner):
    """Fits ``estimator`` on the selected features. It must use MLlib's default column names."""

    estimator: Classifier

    def fit(self, dataset: Examples) -> MllibModel:
        """Fit on deterministically ordered rows, as MLlib samples by partition and position."""
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(len(dataset.class_sizes), 2)}
        }
        ordered_df = repartition_deterministically(
            dataset.training_rows, dataset.n_training
        )
        labelled_df = ordered_df.select(
            col("label").alias("label", metadata=label_metadata), "features"
        )
        with cached(_with_feature_vectors(labelled_df, dataset.view)) as training_df:
            return MllibModel(
                dataset.view, Pipeline(stages=[self.estimator]).fit(training_df)
            )

    def settings(self) -> dict:
        param_map = self.estimator.extractParamMap()
        params = {param.name: str(value) for param, value in param_map.items()}
        return {"estimator": type(self.estimator).__name__, **params}


@dataclass(frozen=True)
class MllibModel:
    view: DenseView
    fitted: PipelineModel

    def predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        input_df = _with_feature_vectors(
            rows.selectExpr("struct(*) AS row", "features"), self.view
        )
        return self.fitted.transform(input_df).select(
            "row.*", expr("int(prediction)").alias(output_col)
        )

    def save(self, folder: Folder) -> None:
        folder.store_with("mllib", self.fitted.save)
        folder.store_json("kept_features.json", asdict(self.view))

    @classmethod
    def load(cls, folder: Folder) -> MllibModel:
        view = DenseView(**folder.read_json("kept_features.json"))
        return cls(view, PipelineModel.load(folder.path_of("mllib")))


def _with_feature_vectors(df: DataFrame, view: DenseView) -> DataFrame:
    return df.withColumn("features", array_to_vector(view.as_array()))
