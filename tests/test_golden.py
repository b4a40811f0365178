"""Golden tests for the warehouse and the nine business queries, using hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest

from recadero.analytics.demand import requests_by_hour, services_by_month
from recadero.jobs import JOBS
from recadero.warehouse import model
from tests.support import collect_sorted_rows

EXPECTED_DIMENSIONS = {
    model.DIM_CLIENT: [
        (1, 100, "Acme", "Salud"),
        (2, 200, "Beta", None),
        (3, 300, "Cero", "Retail"),
    ],
    model.DIM_GEOGRAPHY: [
        (1, 10, "Cali", "Valle", "Colombia"),
        (2, 20, "Medellín", "Antioquia", "Colombia"),
    ],
    model.DIM_SITE: [
        (1, 1, "Norte", 1, "Cl 1", 1),
        (2, 2, "Sur", 1, "Cl 2", -1),
        (3, 3, "Centro", 2, "Cl 3", 2),
        (4, 4, "Suelta", None, "Cl 4", 1),
    ],
    model.DIM_COURIER: [
        (1, 7, "Ana Paz", "Moto"),
        (2, 8, "Ana Paz", "Carro"),
        (3, 9, None, "No asignado"),
    ],
    model.DIM_URGENCY: [
        (1, 1, "Urgencia vital", "Alta"),
        (2, 2, "CLÍNICO", "Media"),
        (3, 3, "Administrativo", "Baja"),
        (4, 4, "No urgente", "Alta"),
        (5, 5, "2-3 horas", "Media"),
        (6, 6, "Otro", "Baja"),
    ],
    model.DIM_INCIDENT: [
        (1, -1, "Sin Novedad", "Ninguna"),
        (2, 1, "Daño Vehículo", "General"),
        (3, 2, "Cliente Ausente", "General"),
    ],
}

EXPECTED_FACT_KEYS = [
    (1, 396, 1381, 1, 1, 1, 1, 1, 1, 3, 1),
    (2, 396, 1411, 1, 1, 1, 1, 2, 1, 3, 1),
    (3, 397, 61, 1, 1, 1, 1, 5, 1, 3, 1),
    (4, 401, None, 1, 2, None, 1, 1, 2, 2, 2),
    (5, 401, None, 1, 2, None, 1, 2, 2, 2, 2),
    (6, 401, None, 1, 2, None, 1, 2, 2, 2, 2),
    (7, 401, None, 1, 2, None, 1, 5, 2, 2, 2),
    (8, 402, 601, 2, 3, 1, 2, 1, 3, 1, 3),
    (9, 402, 541, 2, 3, 1, 2, 2, 3, 1, 3),
    (10, 457, 601, 2, 3, 1, 2, 5, 3, 1, 3),
    (11, 406, None, 2, None, None, -1, 1, -1, 1, 4),
    (12, None, 361, 1, 1, 1, 3, 1, 1, 1, 5),
]

# Rows are listed in each job's output order.
EXPECTED_RESULTS = {
    "services_by_month": [
        (2024, "Enero", 1, "Enero 2024"),
        (2024, "Febrero", 4, "Febrero 2024"),
        (2024, "Abril", 1, "Abril 2024"),
    ],
    "requests_by_weekday": [
        ("Lunes", 1),
        ("Martes", 1),
        ("Miércoles", 1),
        ("Sábado", 1),
    ],
    "requests_by_hour": [(6, 1), (10, 1), (23, 1)],
    "client_month_grid": [
        (client, 2024, month, month_number, count, f"{month} 2024")
        for client, counts in {
            "Acme": (1, 2, 0),
            "Beta": (0, 2, 1),
            "Cero": (0, 0, 0),
        }.items()
        for month, month_number, count in zip(
            ("Enero", "Febrero", "Abril"), (1, 2, 4), counts
        )
    ],
    "client_month_density": [(3, 3, 9, 4, 400 / 9)],
    "top_couriers": [("Ana Paz", 3), (None, 1)],
    "top_sites": [
        ("Acme", "Norte", 2, "Norte (Acme)"),
        ("Acme", "Sur", 1, "Sur (Acme)"),
        ("Beta", "Centro", 1, "Centro (Beta)"),
    ],
    "avg_delivery_hours": [(3.0,)],
    "phase_delays": [
        ("Con mensajero asignado -> Terminado completo", 1.75),
        ("Iniciado -> Con mensajero asignado", 0.75),
    ],
    "incident_frequency": [
        ("Sin Novedad", 5),
        ("Daño Vehículo", 4),
        ("Cliente Ausente", 3),
    ],
}


def test_client_month_matrix_has_only_active_months_in_calendar_order(
    spark, golden, empty
):
    matrix_df = JOBS["client_month_matrix"](spark, golden)
    assert matrix_df.columns == [
        "Nombre_Cliente",
        "Enero 2024",
        "Febrero 2024",
        "Abril 2024",
    ]
    assert collect_sorted_rows(matrix_df) == [
        ("Acme", 1, 2, 0),
        ("Beta", 0, 2, 1),
        ("Cero", 0, 0, 0),
    ]
    assert JOBS["client_month_matrix"](spark, empty).isEmpty()
