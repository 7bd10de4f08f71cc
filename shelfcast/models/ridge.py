"""Ridge regression with a penalty that is invariant to the scale of the features and label."""

import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame

from shelfcast.models.moments import compute_moments


class RidgeRegression(Estimator):
    """Minimises the mean squared error plus ``penalty`` times the sum of (weight * feature standard deviation) ** 2.

    The intercept is not penalised, and constant features get weight 0. Spark aggregates the dataset's moments
    once for any number of penalties. MLlib then fits a small synthetic dataset with the same moments, so the
    model's ``summary`` describes the synthetic rows.
    """

    penalty = Param(
        Params._dummy(),
        "penalty",
        "the price of large standardised weights",
        TypeConverters.toFloat,
    )

    def __init__(self, penalty: float = 0.01) -> None:
        super().__init__()
        self._set(penalty=penalty)

    def _fit(self, dataset: DataFrame) -> LinearRegressionModel:
        moments = compute_moments(dataset)
        if not moments.n_rows:
            raise ValueError("There are no rows to learn from.")
        synthetic_rows = moments.equivalent_rows()
        # Zero out constant features: rounding gives a constant such as 2.99 a tiny variance, which
        # standardisation would amplify.
        features = (synthetic_rows * (moments.lowest != moments.highest))[:, :-1]
        labels = synthetic_rows[:, -1]
        synthetic_df = dataset.sparkSession.createDataFrame(
            pa.table({"features": list(features), "label": labels})
        )
        # Compensate for MLlib dividing its penalty by the label's standard deviation.
        reg_param = self.getOrDefault(self.penalty) * float((labels - labels[0]).std())
        regression = LinearRegression(solver="normal", regParam=reg_param)
        return regression.fit(
            synthetic_df.coalesce(1).withColumn("features", array_to_vector("features"))
        )
