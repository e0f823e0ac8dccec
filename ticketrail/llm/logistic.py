"""Logistic regression on hashed features, using DataFrame operations for every pass over the training data."""

import json
import math
from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketrail.operators.joins import broadcast_if_small
from ticketrail.storage.workspace import materialize

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10
_ENTRIES_PER_TASK = 1_000_000
_WEIGHT_TABLE_SQL = "SELECT posexplode(from_json(col1, 'array<double>')) AS (slot, weight) FROM VALUES (?)"


def margin(features: Column, weights: np.ndarray) -> Column:
    """Compute the log-odds of a ``features`` array after L2 normalisation. The last weight is the intercept."""
    # Serialise the weights as JSON so that they reach the JVM in one call and are constant-folded.
    weight_array = F.from_json(
        F.lit(json.dumps([value or 0 for value in weights[:-1].tolist()])),
        "array<double>",
    )
    weight_sum = F.aggregate(
        features, F.lit(0.0), lambda acc, slot: acc + weight_array[slot]
    )
    return float(weights[-1]) + weight_sum * _l2_scale_factor(features)


def probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def fit_weights(
    examples: DataFrame, num_slots: int, penalty: float, max_steps: int
) -> np.ndarray:
    """Fit weights that minimise the log loss on ``examples`` plus ``penalty / 2`` times their squared L2 norm.

    ``examples`` has ``features`` (indices below ``num_slots``) and a boolean ``label``.
    Each pass collects at most one row per slot to the driver.
    """
    # Explode to one row per example and feature, including the intercept.
    is_intercept = F.col("slot") == num_slots
    indexed_df = examples.withColumns(
        {
            "example": F.monotonically_increasing_id(),
            "value": _l2_scale_factor(F.col("features")),
        }
    )
    entries_df = indexed_df.select(
        "example",
        "label",
        "value",
        F.explode(F.array_append("features", num_slots)).alias("slot"),
    )
    entries_df = materialize(
        entries_df.withColumn(
            "value", F.when(is_intercept, 1.0).otherwise(F.col("value"))
        )
    )
    frequencies = entries_df.groupBy("slot").count().collect()
    num_partitions = 1 + sum(count for _, count in frequencies) // _ENTRIES_PER_TASK
    entries_df = (
        entries_df.coalesce(1)
        if num_partitions == 1
        else entries_df.repartition(num_partitions, "example")
    )

    label = F.col("label").cast("double")
    log_odds = F.col("log_odds")
    loss = (
        F.greatest(log_odds, F.lit(0.0))
        + F.log1p(F.exp(-F.abs(log_odds)))
        - label * log_odds
    )
    agg_exprs = F.sum((probability(log_odds) - label) * F.col("value")), F.sum(
        F.when(is_intercept, loss).otherwise(0.0)
    )
    weighted_sum = F.sum(F.col("weight") * F.col("value")).over(
        Window.partitionBy("example")
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        weights_df = examples.sparkSession.sql(
            _WEIGHT_TABLE_SQL, [json.dumps(weights.tolist())]
        )
        scored_df = entries_df.join(
            broadcast_if_small(weights_df, num_slots + 1), "slot"
        ).withColumn("log_odds", weighted_sum)
        value = penalty / 2 * weights @ weights
        gradient = penalty * weights
        for slot, slot_gradient, slot_loss in (
            scored_df.groupBy("slot").agg(*agg_exprs).collect()
        ):
            gradient[slot] += slot_gradient
            value += slot_loss
        return value, gradient

    # Precondition each weight with a scale that shrinks with feature frequency, which halves the passes needed.
    scale = np.ones(num_slots + 1)
    for slot, count in frequencies:
        scale[slot] = math.sqrt(40 / (count + 5))

    def scaled_objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = objective(point * scale)
        return value, gradient * scale

    return scale * minimise(scaled_objective, np.zeros(num_slots + 1), max_steps)


def minimise(objective: Objective, point: np.ndarray, max_steps: int) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strictly convex ``objective`` that returns (value, gradient)."""
    value, gradient = objective(point)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_newton_direction(gradient, history)
        if -step @ gradient <= 1e-3 * value:
            break
        while (trial := objective(point + step))[0] > value + 1e-4 * step @ gradient:
            step /= 4
        history.append((step, trial[1] - gradient))
        point, (value, gradient) = point + step, trial
    return point


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _l2_scale_factor(features: Column) -> Column:
    return 1 / F.sqrt(F.greatest(F.size(features), F.lit(1)))
