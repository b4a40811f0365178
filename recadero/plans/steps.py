"""Define the ten steps of a warehouse load, with their sources, dependencies and output tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from recadero.functions.temporal import instant
from recadero.session import map_concurrently
from recadero.sources import schemas
from recadero.sources.operational import Sources
from recadero.sources.store import Store
from recadero.warehouse import dimensions, model
from recadero.warehouse.fact import build_fact_table
from recadero.warehouse.model import LoadSettings, TableReader

logger = logging.getLogger(__name__)


class StepError(RuntimeError):
    """Raised when a warehouse table fails to build; the original exception is chained."""

    def __init__(self, table: str) -> None:
        super().__init__(f"the load stopped at step {get_step_number(table)}, {table}")
        self.table = table


@dataclass(frozen=True)
class StepInputs:
    """Inputs to a step: operational tables, a reader for built warehouse tables, and settings."""

    sources: Sources
    read: TableReader
    settings: LoadSettings


@dataclass(frozen=True)
class Step:
    """A table's build function, source tables (``reads``) and upstream dependencies (``needs``)."""

    build: Callable[[StepInputs], DataFrame]
    reads: tuple[str, ...] = ()
    needs: tuple[str, ...] = ()


STEPS = {
    model.DIM_DATE: Step(
        lambda inputs: dimensions.build_date_dimension(
            inputs.sources.spark, inputs.settings.calendar
        )
    ),
    model.DIM_TIME: Step(
        lambda inputs: dimensions.build_time_dimension(inputs.sources.spark)
    ),
    model.DIM_CLIENT: Step(
        lambda inputs: dimensions.build_client_dimension(inputs.sources),
        reads=(schemas.CLIENTS,),
    ),
    model.DIM_GEOGRAPHY: Step(
        lambda inputs: dimensions.geography_dimension(inputs.sources),
        reads=(schemas.CITIES, schemas.CATALOG),
    ),
    model.DIM_SITE: Step(
        lambda inputs: dimensions.build_site_dimension(inputs.sources, inputs.read),
        reads=(schemas.SITES,),
        needs=(model.DIM_CLIENT, model.DIM_GEOGRAPHY),
    ),
    model.DIM_COURIER: Step(
        lambda inputs: dimensions.build_courier_dimension(inputs.sources),
        reads=(schemas.COURIERS, schemas.PERSONS, schemas.SERVICES, schemas.CATALOG),
    ),
    model.DIM_URGENCY: Step(
        lambda inputs: dimensions.build_urgency_dimension(inputs.sources),
        reads=(schemas.CATALOG,),
    ),
    model.DIM_STATE: Step(
        lambda inputs: dimensions.build_state_dimension(inputs.sources),
        reads=(schemas.CATALOG,),
    ),
    model.DIM_INCIDENT: Step(
        lambda inputs: dimensions.build_incident_dimension(inputs.sources),
        reads=(schemas.CATALOG,),
    ),
    model.FACT: Step(
        lambda inputs: build_fact_table(
            inputs.sources, inputs.read, inputs.settings.time_match
        ),
        reads=(
            schemas.EVENTS,
            schemas.SERVICES,
            schemas.DESTINATIONS,
            schemas.INCIDENTS,
            schemas.REQUESTERS,
        ),
        needs=model.DIMENSIONS,
    ),
}

# Tables within a stage are independent of each other and depend only on earlier stages.
STAGES = (
    (model.DIM_DATE, model.DIM_TIME, model.DIM_CLIENT, model.DIM_GEOGRAPHY),
    (
        model.DIM_SITE,
        model.DIM_COURIER,
        model.DIM_URGENCY,
        model.DIM_STATE,
        model.DIM_INCIDENT,
    ),
    (model.FACT,),
)


def get_step_number(table: str) -> int:
    return model.TABLES.index(table) + 1


def validate_sources(sources: Sources, tables: Iterable[str]) -> None:
    """Fail fast if any source table needed to build ``tables`` is missing or malformed."""
    sources.check(*(source for table in tables for source in STEPS[table].reads))


@contextmanager
def reported_as_step(table: str) -> Iterator[None]:
    """Log any exception in the block as a failure of the table's step, and raise ``StepError``."""
    try:
        yield
    except Exception as error:
        logger.error("step %d, %s: failed", get_step_number(table), table)
        raise StepError(table) from error


def run_steps(
    sources: Sources,
    store: Store,
    tables: Iterable[str],
    settings: LoadSettings,
    max_workers: int = 8,
) -> Iterator[tuple[str, int]]:
    """Write independent ``tables`` to ``store`` without committing; yield each name and row count.

    The first failure in step order raises ``StepError``, and no later table is added to ``store``.
    """

    def run_step(table: str) -> tuple[str, Store, int]:
        staging_store = store.copy()
        with reported_as_step(table):
            df = STEPS[table].build(StepInputs(sources, staging_store.read, settings))
            if settings.loaded_at is not None:
                df = df.withColumn(model.LOADED_AT, instant(settings.loaded_at))
            staging_store.replace(
                table,
                df.observe(observation := Observation(), count("*").alias("rows")),
            )
            return table, staging_store, observation.get["rows"]

    for table, staging_store, row_count in map_concurrently(
        sources.spark, run_step, tables, max_workers
    ):
        store.adopt(staging_store, [table])
        logger.info(
            "step %d, %s: stored %d rows", get_step_number(table), table, row_count
        )
        yield table, row_count
