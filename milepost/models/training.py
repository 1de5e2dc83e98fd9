"""Shared training utilities: time-based splits, convergence checks, and saving and reloading models for scoring."""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timezone

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.sources.scratch import materialize, create_scratch_folder

log = logging.getLogger(__name__)

# Default cutoff: models train on examples that started before this time and score the rest.
TRAINING_CUTOFF = datetime(2025, 1, 1, tzinfo=timezone.utc)
# Training normally stops at the convergence tolerance. Reaching this limit raises ConvergenceError.
MAX_ITERATIONS = 1_000


def split_by_cutoff(
    examples: DataFrame, time: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Materialize the examples once, then split them into rows before `cutoff` and rows at or after it."""
    materialized = materialize(examples, "examples")
    return materialized.filter(F.col(time) < F.lit(cutoff)), materialized.filter(
        F.col(time) >= F.lit(cutoff)
    )


class ConvergenceError(RuntimeError):
    """Raised when training reaches the iteration limit without converging."""


def require_convergence(iterations: int, name: str) -> None:
    if iterations >= MAX_ITERATIONS:
        raise ConvergenceError(
            f"the {name} model has not converged after {iterations} iterations"
        )


def new_model_folder(spark: SparkSession, name: str, model_dir: str | None) -> str:
    """Return a unique, timestamped path for saving a new version of the named model."""
    base_dir = model_dir or create_scratch_folder(spark, "models")
    model_path = f"{base_dir}/{name}/{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    log.info("saving the %s model to %s", name, model_path)
    return model_path


def save_and_reload_model(
    model: Model, spark: SparkSession, name: str, model_dir: str | None
) -> Model:
    """Save a model to a new folder under `model_dir` and return the reloaded copy."""
    model_path = new_model_folder(spark, name, model_dir)
    model.write().save(model_path)
    return type(model).load(model_path)
