"""Impute missing sale prices."""

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    day,
    exp,
    greatest,
    least,
    lit,
    log,
    mode,
    struct,
    trim,
    unix_date,
    when,
)

from forecourt.functions.text import match_key
from forecourt.operators.joins import lookup
from forecourt.plans.vehicles import has_valid_vin
from forecourt.sources.scratch import materialize

_FEATURES = ("sale_year", "vehicle_years", "is_used")
# Amounts beyond this factor of a vehicle model's typical price are data entry errors, such as cents read as units.
_LOG_PLAUSIBLE_FACTOR = math.log(3)


def estimate_prices(sales: DataFrame) -> DataFrame:
    """Return a price `estimate` for unpriced sales and for the test set (sales on every fifth day of the month).

    Log price is modelled as a fixed effect per vehicle model plus shared effects for the sale date and the vehicle's
    age since its first sale. Vehicle models with no training data fall back to the global baseline.
    """
    features = materialize(_build_features(sales))
    to_predict = features.filter(col("role") != "training")
    output_columns = ["role", "vin", "model", "invoice_date", "price_amount"]
    training = materialize(
        _remove_price_outliers(features.filter(col("role") == "training"))
    )
    if training.isEmpty():
        return to_predict.select(
            *output_columns, lit(None).cast("double").alias("estimate")
        )

    # The rollup row with a null `model_key` holds the global averages.
    averages = struct(
        *(avg(name).alias(name) for name in ("log_price", *_FEATURES))
    ).alias("average")
    model_averages = materialize(training.rollup("model_key").agg(averages))
    global_averages = (
        model_averages.filter(col("model_key").isNull()).select("average").scalar()
    )

    coefficients = _fit_effects(lookup(training, model_averages, ["model_key"]))
    adjustment = sum(
        coefficient * _centred(name)
        for name, coefficient in zip(_FEATURES, coefficients)
    )
    clipped_adjustment = least(
        greatest(adjustment, lit(-_LOG_PLAUSIBLE_FACTOR)), lit(_LOG_PLAUSIBLE_FACTOR)
    )
    return (
        lookup(to_predict, model_averages, ["model_key"])
        .withColumn("average", coalesce("average", global_averages))
        .select(
            *output_columns,
            exp(col("average.log_price") + clipped_adjustment).alias("estimate")
        )
    )


def _build_features(sales: DataFrame) -> DataFrame:
    """Build each sale's features and `role` (training, test or unpriced). No feature is derived from the price."""
    dated_sales = sales.dropna(subset=["invoice_date"]).withColumn(
        "vin_key", match_key("vin")
    )
    first_sales = (
        dated_sales.filter(has_valid_vin())
        .groupBy("vin_key")
        .agg(F.min("invoice_date").alias("first_sold"))
    )
    vehicle_age_days = coalesce(datediff("invoice_date", "first_sold"), lit(0))
    role = (
        when(coalesce("price_amount", lit(0)) == 0, "unpriced")
        .when(day("invoice_date") % 5 == 0, "test")
        .otherwise("training")
    )
    return lookup(
        dated_sales.dropna(subset=["model"]), first_sales, ["vin_key"]
    ).select(
        role.alias("role"),
        "vin",
        "model",
        "invoice_date",
        "price_amount",
        trim(match_key("model")).alias("model_key"),
        (unix_date("invoice_date") / 365).alias("sale_year"),
        (vehicle_age_days / 365).alias("vehicle_years"),
        (vehicle_age_days > 0).cast("double").alias("is_used"),
    )


def _remove_price_outliers(training: DataFrame) -> DataFrame:
    """Drop training sales priced too far from their vehicle model's most common price band."""
    log_prices = training.select(
        "model_key", log("price_amount").alias("log_price"), *_FEATURES
    )
    modal_prices = log_prices.groupBy("model_key").agg(
        mode(F.round("log_price", 1), deterministic=True).alias("usual")
    )
    is_inlier = F.abs(col("log_price") - col("usual")) < _LOG_PLAUSIBLE_FACTOR
    return lookup(log_prices, modal_prices, ["model_key"]).filter(is_inlier)


def _centred(column: str) -> Column:
    return col(column) - col("average")[column]


def _fit_effects(training: DataFrame) -> list[float]:
    """Fit the regression coefficients on data centred per vehicle model, which eliminates the fixed effects."""
    centred = training.select(
        *(_centred(name).alias(name) for name in ("log_price", *_FEATURES))
    )
    assembled = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(centred)
    regression = LinearRegression(labelCol="log_price", solver="normal", regParam=1e-6)
    return regression.fit(assembled).coefficients.toArray().tolist()
