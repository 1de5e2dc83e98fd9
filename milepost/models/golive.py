"""Go-live forecasting from features known at deal close, replacing the fixed-duration baseline.

Durations are multiplicative and long-tailed, so a ridge regression is fitted to their logarithm.
This predicts the typical duration, which keeps the absolute error low.
"""

from __future__ import annotations

import logging
import math
import sys
from datetime import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from milepost.functions.classify import size_cohort
from milepost.models.training import (
    TRAINING_CUTOFF,
    split_by_cutoff,
    save_and_reload_model,
)
from milepost.operators.joins import lookup_join
from milepost.plans import silver
from milepost.plans.journey import load_company_progress, with_progress
from milepost.plans.marts import EXPECTED_GOLIVE_DAYS
from milepost.plans.onboarding import days_to_golive
from milepost.sources.tables import InputTables

log = logging.getLogger(__name__)

# Cap forecasts at the square root of the largest double so that their sums also stay finite.
MAX_LOG_DAYS = math.log(sys.float_info.max) / 2


def _log_size(column: str) -> Column:
    return F.log1p(F.greatest(column, F.lit(0)))


def with_features(onboardings: DataFrame) -> DataFrame:
    """Add `features` using only the deal and its CRM company. Nulls and unseen categories are supported."""
    inputs = {
        "fleet": _log_size("daily_routes"),
        "fleet_squared": _log_size("daily_routes") ** 2,
        "cohort": size_cohort(F.col("daily_routes")),
        "amount_without_fleet": F.when(
            F.isnull("daily_routes"), _log_size("deal_amount")
        ),
        "track": F.lower("pipeline"),
        "previous_software": F.lower("current_software"),
        "deal_kind": F.regexp_extract(F.lower("deal_name"), " - ([^-]+)$", 1),
    }
    hasher = FeatureHasher(
        inputCols=list(inputs), outputCol="features", numFeatures=512
    )
    return hasher.transform(onboardings.withColumns(inputs)).drop(*inputs)


def score(model: LinearRegressionModel, onboardings: DataFrame) -> DataFrame:
    """Add `predicted_days`."""
    clamped_log_days = F.least(
        F.greatest("prediction", F.lit(0.0)), F.lit(MAX_LOG_DAYS)
    )
    return model.transform(with_features(onboardings)).select(
        *onboardings.columns, F.expm1(clamped_log_days).alias("predicted_days")
    )


def forecast(
    onboardings: DataFrame, cutoff: datetime, model_dir: str | None = None
) -> DataFrame:
    """Train on onboardings whose deal closed before `cutoff` and predict `actual_days` for later ones."""
    history_df, test_df = split_by_cutoff(onboardings, "close_date", cutoff)
    train_df = history_df.filter("actual_days IS NOT NULL").withColumn(
        "label", F.log1p("actual_days")
    )
    if train_df.isEmpty():
        return test_df.withColumn("predicted_days", F.lit(float(EXPECTED_GOLIVE_DAYS)))
    model = LinearRegression(solver="normal", regParam=0.01).fit(
        with_features(train_df)
    )
    return score(
        save_and_reload_model(
            model, onboardings.sparkSession, "golive-days", model_dir
        ),
        test_df,
    )


def forecast_errors(forecasts: DataFrame) -> Row:
    """Return the mean absolute error of the model and the fixed baseline over rows with a known outcome."""
    return forecasts.selectExpr(
        "count(actual_days) AS measured",
        "avg(abs(predicted_days - actual_days)) AS model_error_days",
        f"avg(abs({EXPECTED_GOLIVE_DAYS} - actual_days)) AS flat_rule_error_days",
    ).first()


def predict_golive_days(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Forecast days to go-live for recent deals, and log the error alongside that of the 30-day baseline."""
    tables = InputTables(spark, data_dir)
    software = silver.CRM_COMPANIES.load(tables, "crm_company_id", "current_software")
    deals = lookup_join(silver.DEALS.load(tables), software, "crm_company_id")
    deal_columns = (
        "close_date",
        "daily_routes",
        "deal_amount",
        "pipeline",
        "deal_name",
        "current_software",
    )
    onboardings = with_progress(deals, load_company_progress(tables)).select(
        "deal_id", "pm_company_id", days_to_golive().alias("actual_days"), *deal_columns
    )
    forecasts = forecast(onboardings, cutoff, model_dir).drop(*deal_columns)
    log.info("go-live forecast: %s", forecast_errors(forecasts).asDict())
    return forecasts
