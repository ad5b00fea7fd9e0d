"""Recommend the next vehicle model to past buyers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    desc,
    inline,
    lit,
    row_number,
    struct,
)

from forecourt.operators.joins import lookup, union_by_name
from forecourt.plans.sales import aggregate_purchase_days, get_purchases
from forecourt.sources.scratch import materialize

# Prior pseudo-counts, in buyers, for moving to a best seller and for repurchasing the same model.
_POPULARITY_PRIOR = 20.0
_LOYALTY_PRIOR = 4.0


def recommend_models(sales: DataFrame, year: int, top_n: int = 3) -> DataFrame:
    """Return each buyer's `top_n` most likely next models, ranked by `place`, based on sales before `year`.

    Models are scored by the number of buyers who transitioned to them from the customer's latest model. Scores count
    distinct buyers, not purchases, so a fleet counts once. Best sellers backfill models with few repeat buyers.
    """
    purchases = materialize(get_purchases(sales.filter(F.year("invoice_date") < year)))
    latest_models = purchases.groupBy("customer_id").agg(
        F.max(struct("invoice_date", "model"))["model"].alias("owned")
    )

    transitions = (
        aggregate_purchase_days(purchases)
        .dropna(subset=["previous_model"])
        .groupBy(
            col("previous_model").alias("owned"), col("first_model").alias("model")
        )
        .agg(count_distinct("customer_id").alias("score"))
    )
    ranked = (
        union_by_name(transitions, _compute_prior_scores(purchases, top_n))
        .groupBy("owned", "model")
        .agg(F.sum("score").alias("score"))
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("owned").orderBy(desc("score"), "model")
            ),
        )
        .filter(col("place") <= top_n)
    )
    return lookup(latest_models, materialize(ranked), ["owned"], "inner").select(
        "customer_id", "place", "model"
    )


def _compute_prior_scores(purchases: DataFrame, top_n: int) -> DataFrame:
    """For each `owned` model, compute a prior `score` for the model itself and for the `top_n` best sellers."""
    model_counts = purchases.groupBy("model").count()
    score = (
        col("count") / model_counts.select(F.sum("count")).scalar() * _POPULARITY_PRIOR
    ).alias("score")
    best_sellers = (
        model_counts.select("model", score).orderBy(desc("score"), "model").limit(top_n)
    )
    popularity_scores = best_sellers.select(
        collect_list(struct("model", "score"))
    ).scalar()
    owned_model = col("model").alias("owned")
    return union_by_name(
        model_counts.withColumn("crowd", popularity_scores).select(
            owned_model, inline("crowd")
        ),
        model_counts.select(owned_model, "model", lit(_LOYALTY_PRIOR).alias("score")),
    )
