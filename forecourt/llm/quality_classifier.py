"""Document quality classification using co-training (Blum and Mitchell, 1998).

One logistic regression model uses content features and another uses metadata features; see `quality_views`. In each
round both score the entire unlabelled corpus, and a sample of each model's confident predictions becomes pseudo-labels
for the other. Both are calibrated on held-out labelled documents, and their log odds are averaged.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, lit

from forecourt.llm.batches import make_text_udf
from forecourt.llm.bounded import label_sample, sample_by_id
from forecourt.llm.quality_views import VIEWS, extract_views, to_feature_matrix
from forecourt.sources.scratch import materialize

_CALIBRATION_INTERVAL = 4
_RIDGE_PENALTY = 0.05
_NEWTON_STEPS = 25


class CoTrainingConfig(NamedTuple):
    """Co-training settings. Training uses up to `most_labelled` labelled documents. Each of the `exchanges` rounds
    adds up to `most_pseudo_labels` more, sampled uniformly from predictions that meet the `confidence` threshold.
    """

    most_labelled: int = 10_000
    exchanges: int = 3
    most_pseudo_labels: int = 2_000
    confidence: float = 0.95


class ViewModel(NamedTuple):
    """A fitted model for one view. `weights` gives calibrated log odds, with the intercept last. `pseudo_labels` is
    the number of training examples labelled by the other view."""

    weights: np.ndarray
    pseudo_labels: int


def featurize_documents(docs: DataFrame, metadata_cols: Sequence[str]) -> DataFrame:
    """Return each row's `doc_id` and both feature views, materialized so that the texts are read only once."""
    views = extract_views(col("text"), metadata_cols)
    return materialize(
        docs.select("doc_id", views.alias("views")).select("doc_id", "views.*")
    )


def co_train(
    views: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> dict[str, ViewModel]:
    """Train a model of the `quality` label (0 or 1) for each view produced by `featurize_documents`.

    Returns an empty dict unless each class has at least two examples, one for training and one for calibration.
    """
    sampled_labels = label_sample(labels, "quality", config.most_labelled)
    labelled = _collect_examples(
        views.join(sampled_labels, "doc_id"), ["doc_id"], config.most_labelled
    )
    if min((labelled["label"] == label).sum() for label in (0, 1)) < 2:
        return {}
    is_calibration = labelled.groupby("label").cumcount() % _CALIBRATION_INTERVAL == 0
    training = labelled[~is_calibration]
    calibration = labelled[is_calibration]

    unlabelled = views.join(sampled_labels, "doc_id", "left_anti")
    pseudo_labels = training.assign(teacher="")[:0]
    models = {
        view: _fit_view(view, training, pseudo_labels, calibration) for view in VIEWS
    }
    for iteration in range(config.exchanges):
        new_labels = _generate_pseudo_labels(unlabelled, models, config, iteration)
        pseudo_labels = pd.concat([pseudo_labels, new_labels]).drop_duplicates(
            ["doc_id", "teacher"], keep="last"
        )
        models = {
            view: _fit_view(
                view,
                training,
                pseudo_labels[pseudo_labels["teacher"] != view],
                calibration,
            )
            for view in VIEWS
        }
    return models


def classify(
    docs: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str],
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Predict the probability that each document is high quality. Returns `doc_id`, the per-view `content_score` and
    `metadata_score`, the combined `score`, and `kept`, which is true when the score is at least 0.5.

    Null is treated as its own category in `metadata_cols`. Null texts are treated as empty, and long texts are not
    truncated. Duplicate rows and null ids each get their own result, and other columns are ignored. With too few
    labels to train on, every score is 0.5 and all rows are kept. Empty input produces empty output.
    """
    views = featurize_documents(docs, metadata_cols)
    models = co_train(views, labels, config)
    logits = views.select(
        "doc_id",
        *(
            (_log_odds(view, models) if models else lit(0.0)).alias(view)
            for view in VIEWS
        ),
    )
    mean_logit = sum(col(view) for view in VIEWS) / len(VIEWS)
    return logits.select(
        "doc_id",
        *(_sigmoid(col(view)).alias(f"{view}_score") for view in VIEWS),
        _sigmoid(mean_logit).alias("score"),
        (mean_logit >= 0).alias("kept"),
    )


def _generate_pseudo_labels(
    unlabelled: DataFrame,
    models: dict[str, ViewModel],
    config: CoTrainingConfig,
    seed: int,
) -> pd.DataFrame:
    """Sample featurized documents with a confidently predicted `label`. `teacher` names the view that predicted it."""
    logits = unlabelled.select(
        "doc_id", *(_log_odds(view, models).alias(view) for view in VIEWS)
    )
    predictions = logits.unpivot("doc_id", list(VIEWS), "teacher", "odds")
    confident = predictions.where(_sigmoid(F.abs("odds")) >= config.confidence)
    confident = materialize(
        confident.select(
            "doc_id", "teacher", (col("odds") > 0).cast("int").alias("label")
        )
    )
    sampled = broadcast(sample_by_id(confident, config.most_pseudo_labels, seed + 1))
    return _collect_examples(
        unlabelled.join(sampled, "doc_id"),
        ["doc_id", "teacher"],
        config.most_pseudo_labels,
    )


def _collect_examples(
    examples: DataFrame, sort_keys: list[str], max_rows: int
) -> pd.DataFrame:
    """Collect examples in a deterministic order. The limit enforces `max_rows` even if many rows share a sampled id."""
    return examples.orderBy(*sort_keys, *VIEWS).limit(max_rows).toArrow().to_pandas()


def _fit_view(
    view: str,
    training: pd.DataFrame,
    pseudo_labels: pd.DataFrame,
    calibration: pd.DataFrame,
) -> ViewModel:
    """Fit a view's model and calibrate it with Platt scaling. Soft targets prevent overconfidence on separable data."""
    examples = pd.concat([training, pseudo_labels])
    weights = _fit_logistic_regression(
        to_feature_matrix(examples[view]), examples["label"].to_numpy()
    )

    is_positive = calibration["label"].to_numpy() == 1
    targets = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )
    slope, intercept = _fit_logistic_regression(
        _predict_linear(weights, calibration[view])["odds"][:, None], targets
    )
    return ViewModel(
        np.append(slope * weights[:-1], slope * weights[-1] + intercept),
        len(pseudo_labels),
    )


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit ridge-penalised logistic regression with Newton's method. Returns the weights with the intercept last."""
    features = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (targets - probabilities) - _RIDGE_PENALTY * weights
        scaled = features * np.sqrt(probabilities * (1 - probabilities))[:, None]
        # Avoid `solve`: OpenBLAS's threaded LU factorisation can deadlock after a fork, as happens under Spark.
        step = np.linalg.lstsq(
            scaled.T @ scaled + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )[0]
        weights += step
        if gradient @ step < 1e-2:
            break
    return weights


def _log_odds(view: str, models: dict[str, ViewModel]) -> Column:
    return make_text_udf(partial(_predict_linear, models[view].weights), "odds double")(
        view
    )["odds"]


def _predict_linear(weights: np.ndarray, descriptions: Sequence[bytes]) -> dict:
    return {
        "odds": (to_feature_matrix(descriptions) * weights[:-1]).sum(axis=1)
        + weights[-1]
    }


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
