"""Predict which vehicles will return to the workshop."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    lit,
    log,
    log1p,
    sqrt,
    when,
)

from forecourt.plans.workshop import get_visits
from forecourt.sources.scratch import materialize


def predict_return_probabilities(tickets: DataFrame, year: int) -> DataFrame:
    """Predict each previously serviced vehicle's `probability` of a visit in `year`, and flag whether it `returned`.

    A logistic regression is trained on the visit history before the previous year, with a visit in that year as the
    label, then applied to the history before `year`. No data from `year` or later leaks into the model.
    """
    service_date = col("service_date")
    vehicles = materialize(
        get_visits(tickets)
        .groupBy("vin_key")
        .agg(
            F.min(when(F.year(service_date) < year, col("vin"))).alias("vin"),
            _visit_features_before(date(year - 1, 1, 1)).alias("earlier_record"),
            F.max(F.year(service_date) == year - 1).cast("double").alias("label"),
            _visit_features_before(date(year, 1, 1)).alias("record"),
            F.max(F.year(service_date) == year).alias("returned"),
        )
        .dropna(subset=["record"])
    )
    training = vehicles.dropna(subset=["earlier_record"]).withColumn(
        "features", array_to_vector("earlier_record")
    )
    num_examples, num_positives = training.select(
        count("*"), count_if(col("label") == 1)
    ).first()
    if num_positives in (0, num_examples):
        return vehicles.select(
            "vin",
            "returned",
            lit((num_positives + 1) / (num_examples + 2)).alias("probability"),
        )

    model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(training)
    predictions = model.transform(
        vehicles.withColumn("features", array_to_vector("record"))
    )
    return predictions.select(
        "vin", "returned", vector_to_array("probability")[1].alias("probability")
    )


def _visit_features_before(cutoff: date) -> Column:
    """Build recency, frequency and tenure features from a vehicle's visits before `cutoff`, or null if it has none."""
    days_ago = when(col("service_date") < cutoff, datediff(lit(cutoff), "service_date"))
    recency = F.min(days_ago)
    tenure = F.max(days_ago)
    visit_count = count(days_ago)
    features = array(
        log(recency),
        sqrt(recency),
        log(tenure),
        log(visit_count),
        log1p(count_if(days_ago <= 365)),
        log1p(recency * visit_count / tenure),
    )
    return when(visit_count > 0, features)
