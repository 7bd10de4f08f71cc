"""Feature engineering jobs for model training and inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.features import (
    IdCodes,
    compute_lag_features,
    build_training_rows,
)
from shelfcast.operators.horizons import (
    HORIZON_DAYS,
    build_forecast_origins,
    get_holdout_horizon,
)
from shelfcast.operators.readiness import get_covariates_by_step
from shelfcast.operators.series import SERIES_KEY, SERIES_DAY_KEY
from shelfcast.plans.inputs import InputTables
from shelfcast.sources.results import write_reports
from shelfcast.workspace import checkpointed, new_scratch_path

__all__ = [
    "lag_rolling_features",
    "category_codes",
    "training_table",
    "horizon_covariates",
]


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's lagged sales and the rolling mean and standard deviation over the preceding days."""
    return compute_lag_features(InputTables(spark, data_dir).series())


def category_codes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    horizon: int = HORIZON_DAYS,
    strict: bool = False,
) -> DataFrame:
    """Fit store and item codes on the history, then encode every series in the daily sales and the sales feed.

    Writes ``store_codes`` and ``item_codes`` and encodes from them, so unseen IDs map to null and existing
    codes stay stable. With ``strict``, an unseen ID fails the job with an error identifying it.
    """
    inputs = InputTables(spark, data_dir)
    codes = IdCodes.fit(inputs.history(horizon)).save(
        out_dir or new_scratch_path(spark, "codes")
    )
    series_keys = inputs.sales.select(*SERIES_KEY).union(
        inputs.table("sales_reports").select(*SERIES_KEY)
    )
    return codes.encode(series_keys.dropna().distinct(), strict)


def training_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Build the training table from historical rows that have all 15 features and the sales label.

    Writes the ``store_codes`` and ``item_codes`` used to encode the table.
    """
    inputs = InputTables(spark, data_dir)
    codes = IdCodes.fit(inputs.history(horizon)).save(
        out_dir or new_scratch_path(spark, "training_table")
    )
    return build_training_rows(
        inputs.packed_panel(), codes, get_holdout_horizon(inputs.dates, horizon).cutoff
    )


def horizon_covariates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    horizon: int = HORIZON_DAYS,
    strict: bool = False,
) -> DataFrame:
    """Return calendar and price covariates for each series and holdout day, and report incomplete rows.

    With ``strict``, a missing covariate fails the job with an error identifying the series, date and covariate.
    """
    inputs = InputTables(spark, data_dir)
    origins = build_forecast_origins(
        inputs.packed_panel(), get_holdout_horizon(inputs.dates, horizon)
    )
    covariates = checkpointed(get_covariates_by_step(origins, strict))
    incomplete = covariates.filter(~F.col("complete")).select(*SERIES_DAY_KEY)
    write_reports(
        out_dir or new_scratch_path(spark, "covariates"),
        incomplete_covariates=incomplete,
    )
    return covariates
