"""Test stalled services and route delivery times against hand-computed results."""

from __future__ import annotations

from datetime import datetime

import pytest

from recadero import domain
from recadero.analytics.delays import stalled_services
from recadero.analytics.places import route_delivery_times
from recadero.sources import schemas
from tests.datasets import GOLDEN_TABLES, make_catalog_rows, make_event
from tests.support import collect_rows, collect_sorted_rows, write_tables


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write five services with the same route and request time. The fifth has no terminal event."""
    terminal_events = [
        make_event(11, 1, 5, "2026-03-01 10:00:00"),
        (12, 2, 5, "2026-03-01", "sin hora"),
        make_event(13, 3, 5, "2026-04-20 08:00:00"),
        make_event(14, 4, 9, "2026-03-01 09:00:00"),
    ]
    tables = {
        schemas.CATALOG: GOLDEN_TABLES[schemas.CATALOG]
        + make_catalog_rows(estado={9: domain.CANCELLED}),
        schemas.SERVICES: [(n, 100, 1, 7, 1, 1, 1) for n in range(1, 6)],
        schemas.EVENTS: [
            make_event(n, n, 1, "2026-03-01 08:00:00") for n in range(1, 6)
        ]
        + terminal_events,
    }
    return write_tables(tmp_path_factory.mktemp("open"), GOLDEN_TABLES | tables)


@pytest.mark.parametrize(
    "as_of, stalled",
    [
        (None, [(5, 1200)]),
        (datetime(2026, 3, 3, 8), [(3, 48), (5, 48)]),
        (datetime(2026, 3, 2), []),
    ],
)
def test_terminal_event_closes_service_unless_timestamped_after_as_of(
    spark, source, as_of, stalled
):
    stalled_df = stalled_services(spark, source, as_of=as_of)
    assert (
        collect_sorted_rows(stalled_df.select("servicio_id", "idle_hours")) == stalled
    )


@pytest.mark.parametrize("max_hours, outliers, mean", [(1000, 1, 2), (1201, 0, 601)])
def test_route_delivery_times_count_all_finished_services(
    spark, source, max_hours, outliers, mean
):
    routes_df = route_delivery_times(spark, source, max_hours=max_hours)
    assert collect_rows(routes_df) == [
        (10, "Cali", 10, "Cali", 3, 1, outliers, mean, 1200)
    ]
