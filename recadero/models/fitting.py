"""Convergence settings and persistence helpers shared by all models."""

from __future__ import annotations

import logging
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from recadero.sources.store import Store
from recadero.sources.targets import Target

logger = logging.getLogger(__name__)

# Training stops when an iteration changes the fit by less than the tolerance. The solvers also
# require an iteration limit; it is set far above what they need, and reaching it logs a warning.
TOLERANCE = 1e-6
ITERATION_LIMIT = 10_000


def report_convergence(name: str, iterations: int) -> None:
    if iterations >= ITERATION_LIMIT:
        logger.warning("%s has not converged after %d iterations", name, iterations)
    else:
        logger.info("%s converged after %d iterations", name, iterations)


def save_model(store: Store, name: str, model: PipelineModel) -> PipelineModel:
    """Save ``model`` to a new directory, commit it under ``name``, and return the reloaded copy.

    Use the returned copy for scoring. A freshly fitted model references its session through its
    training summary, and cannot be serialized for tasks once that session has observed a metric,
    which happens on every refresh.
    """
    model_dir = f"{name}/{uuid.uuid4().hex}"
    model.save(f"{store.root}/{model_dir}")
    store.commit(**{name: model_dir})
    return PipelineModel.load(f"{store.root}/{model_dir}")


def load_model(spark: SparkSession, target: Target, name: str) -> PipelineModel:
    """Load the latest model saved under ``name``."""
    store = Store(spark, target)
    if name not in store.notes:
        raise LookupError(f"{store.root} holds no model {name}")
    return PipelineModel.load(f"{store.root}/{store.notes[name]}")
