"""Persistence for fitted models."""

import uuid
from datetime import UTC, datetime

from pyspark.ml import PipelineModel


def save_and_reload(model: PipelineModel, model_dir: str) -> PipelineModel:
    """Save ``model`` as a new timestamped version under ``model_dir`` and return the reloaded copy.

    Scoring with the reloaded copy guarantees that the scores come from the persisted model.
    """
    path = f"{model_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    model.save(path)
    return PipelineModel.load(path)
