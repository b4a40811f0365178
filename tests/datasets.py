"""Small operational tables for the tests. All names, addresses and data errors are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from recadero import domain
from recadero.sources import schemas


def make_catalog_rows(**catalogs: dict[int, str | None]) -> list[tuple]:
    return [
        (code, name, label)
        for name, codes in catalogs.items()
        for code, label in codes.items()
    ]


def make_event(
    event_id: int, service_id: int | None, state_id: int | None, timestamp: str
) -> tuple:
    return (event_id, service_id, state_id, *timestamp.split())


STATES = dict(enumerate(domain.MAIN_FLOW, start=1))

# Five services whose expected warehouse rows and query results were computed by hand.
GOLDEN_TABLES = {
    schemas.CATALOG: make_catalog_rows(
        departamento={1: "Valle", 2: "Antioquia"},
        tipovehiculo={1: "Moto", 2: "Carro"},
        tiposervicio={
            1: "Urgencia vital",
            2: "CLÍNICO",
            3: "Administrativo",
            4: "No urgente",
            5: "2-3 horas",
            6: "Otro",
        },
        estado=STATES,
        tiponovedad={1: "Daño Vehículo", 2: "Cliente Ausente"},
    ),
    schemas.CITIES: [(10, "Cali", 1), (20, "Medellín", 2), (30, "Huérfana", 9)],
    schemas.CLIENTS: [
        (100, "Acme", "Salud"),
        (200, "Beta", None),
        (300, "Cero", "Retail"),
    ],
    schemas.SITES: [
        (1, "Norte", "Cl 1", 100, 10),
        (2, "Sur", "Cl 2", 100, 30),
        (3, "Centro", "Cl 3", 200, 20),
        (4, "Suelta", "Cl 4", 999, 10),
    ],
    schemas.REQUESTERS: [(1, 1), (2, 2), (3, 3)],
    schemas.PERSONS: [(1, "Ana", "Paz"), (2, "Ana", "Paz"), (3, "Luis", None)],
    schemas.COURIERS: [(6, 99), (7, 1), (8, 2), (9, 3)],
    schemas.DESTINATIONS: [(1, 10, "Av 1"), (2, 30, "Av 2")],
    schemas.SERVICES: [
        (1, 100, 1, 7, 1, 1, 1),
        (2, 100, 2, 7, 2, 2, 2),
        (3, 200, 3, 8, 2, 3, 1),
        (4, 200, None, None, None, 99, None),
        (5, 100, 1, 9, None, 1, 1),
    ],
    schemas.INCIDENTS: [
        (1, 1, "2024-01-31 23:10:00"),
        (1, 2, "2024-02-01 00:10:00"),
        (2, 1, None),
        (2, 2, "2024-02-05 09:00:00"),
        (3, 99, "2024-02-06 11:00:00"),
    ],
    schemas.EVENTS: [
        make_event(1, 1, 1, "2024-01-31 23:00:00"),
        make_event(2, 1, 2, "2024-01-31 23:30:00"),
        make_event(3, 1, 5, "2024-02-01 01:00:00"),
        make_event(4, 2, 1, "2024-02-05 08:00:30"),
        make_event(5, 2, 2, "2024-02-05 09:00:30"),
        make_event(6, 2, 2, "2024-02-05 10:00:30"),
        make_event(7, 2, 5, "2024-02-05 12:00:30"),
        make_event(8, 3, 1, "2024-02-06 10:00:00"),
        make_event(9, 3, 2, "2024-02-06 09:00:00"),
        make_event(10, 3, 5, "2024-04-01 10:00:00"),
        (11, 4, 1, "2024-02-10", None),
        make_event(12, 5, 1, "2022-12-31 06:00:00"),
        make_event(13, 99, 1, "2024-03-01 07:00:00"),
    ],
}

HOT_SERVICE = 41
LONG_ADDRESS = "Cra 9 \"portón\"\t'azul'\n🏠 " * 160

# Deliberately malformed times of day.
INVALID_TIMES = (
    "",
    "sin hora",
    "25:10:00",
    "24:00:00",
    "08:60:00",
    "08:05:60",
    "8:05:00",
    "08:05",
    " 08:05:00",
    "08:05:00 ",
    "08:05:00\n",
    "08:05:00.",
    "08:05:00.0000000",
    "08:05:00Z",
    "٠٨:٠٥:٠٠",
)

# Timestamps near the calendar bounds, the batch boundaries and a DST gap in New York.
_START_TIMES = tuple(
    map(
        datetime.fromisoformat,
        (
            "2022-12-31 22:00",
            "2023-01-01 00:00",
            "2024-01-01 00:00",
            "2024-03-10 01:30",
            "2024-06-30 23:00",
            "2024-11-03 00:30",
            "2024-12-31 23:30",
            "2025-07-01 00:00",
            "2025-11-30 05:59:59.9",
            "2025-12-31 21:00",
        ),
    )
)
# Intervals at and just beyond each threshold used by the jobs.
_GAPS = (
    *(
        timedelta(hours=hours)
        for hours in (0, 0.5, 0.5, 0.5, 1, 1, 2, 2, 3, -1, 500, 1000)
    ),
    timedelta(microseconds=1),
    timedelta(seconds=431),
)
_NAMES = (
    "Ñandú",
    "ñandú",
    " ÑANDÚ  ",
    "Olmo  Sur",
    "olmo sur",
    "Zeta",
    "",
    "  ",
    None,
    *"ABCDEFG",
)
_ADDRESSES = (
    "Cl 1",
    " cl  1",
    "CL 1\t",
    "Av Única",
    "av única",
    "",
    " ",
    None,
    LONG_ADDRESS,
)


def generate_messy_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate random tables with nulls, orphaned foreign keys, name collisions, ties and duplicates.

    Keys are skewed: the first id of each table receives about a third of the references to that table.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def generate_ids(count: int) -> list[int]:
        return [
            HOT_SERVICE,
            -1,
            0,
            2**60,
            2**60 + 1,
            *rng.sample(range(100, 9000), count),
        ]

    def sample_foreign_key(keys) -> int | None:
        keys = list(keys)
        return rng.choices([None, 77, keys[0], choice(keys)], [4, 4, 32, 60])[0]

    def sample_timestamp() -> datetime:
        return choice(_START_TIMES) + choice(_GAPS) + choice(_GAPS)

    catalogs = {
        "departamento": {5: "Valle", 8: None, 11: "Valle"},
        "tipovehiculo": {1: "Moto", 2: None, 90: "Bicicleta"},
        "tiposervicio": {
            1: "No URGENTE",
            2: "CLÍNICO",
            3: "clínico",
            5: None,
            8: "CLÍNICO",
        },
        "tiponovedad": {
            4: "Lluvia",
            -1: "Sin clasificar",
            2: None,
            6: "Sin Novedad",
            9: "Lluvia",
        },
        "estado": {**STATES, 0: STATES[1], 6: None, 9: domain.CANCELLED, 12: STATES[5]},
    }
    cities = generate_ids(3)
    clients = generate_ids(20)
    sites = generate_ids(30)
    requesters = generate_ids(30)
    persons = generate_ids(8)
    couriers = generate_ids(15)
    destinations = generate_ids(40)
    services = generate_ids(200)
    service_parent_keys = (
        clients,
        requesters,
        couriers,
        catalogs["tipovehiculo"],
        catalogs["tiposervicio"],
    )

    state_changes = [
        (HOT_SERVICE, sample_foreign_key(catalogs["estado"]), sample_timestamp())
        for _ in range(450)
    ]
    for service in [*services[1:-5], None, 77]:
        timestamp = sample_timestamp()
        for state in range(1, choice((2, 4, 6, 6, 6))):
            timestamp += choice(_GAPS)
            recorded_state = (
                state
                if rng.random() < 0.85
                else choice([*catalogs["estado"], None, 77])
            )
            state_changes += [(service, recorded_state, timestamp)] * choice(
                (0, 1, 1, 1, 1, 1, 1, 2)
            )
    rng.shuffle(state_changes)

    def to_messy_date_and_time(timestamp: datetime) -> tuple:
        time_of_day = timestamp.time().isoformat(choice(("auto", "microseconds")))
        return (
            timestamp.date() if rng.random() < 0.97 else None,
            time_of_day if rng.random() < 0.95 else choice((*INVALID_TIMES, None)),
        )

    incidents = [
        (
            service,
            sample_foreign_key(catalogs["tiponovedad"]),
            choice([None, *(timestamp - gap for gap in _GAPS)]),
        )
        for service, _, timestamp in rng.sample(state_changes, 220)
    ]

    def generate_edit(edit_id: int) -> tuple:
        entity = choice(("cliente", "sede"))
        operation = choice("IUUUD")
        name = choice(_NAMES[:2] + (None,))
        record = (
            sample_foreign_key([*clients, 9001, 9002]),
            None,
            name,
            choice(("Salud", None)),
            None,
            None,
        )
        if entity == "sede":
            record = (
                choice(clients[:2]),
                sample_foreign_key([*sites, 9001]),
                name,
                None,
                "Cl 1",
                sample_foreign_key(cities),
            )
        return (edit_id, entity, operation, sample_timestamp(), *record)

    edits = [generate_edit(edit_id) for edit_id in generate_ids(250)]
    return {
        schemas.CATALOG: make_catalog_rows(**catalogs),
        schemas.CITIES: [
            (n, choice(_NAMES), choice((5, 5, 8, 11, 11, 77, None))) for n in cities[1:]
        ]
        + [(cities[0], "Capital", 5)],
        schemas.CLIENTS: [
            (n, choice(_NAMES), choice(("Salud", "salud", None))) for n in clients
        ],
        schemas.SITES: [
            (
                n,
                choice(_NAMES),
                choice(_ADDRESSES),
                sample_foreign_key(clients),
                sample_foreign_key(cities),
            )
            for n in sites
        ],
        schemas.REQUESTERS: [(n, sample_foreign_key(sites)) for n in requesters],
        schemas.PERSONS: [
            (n, choice(_NAMES), choice(("Paz", "", None))) for n in persons[1:]
        ]
        + [(persons[0], "Ana", "Paz")],
        schemas.COURIERS: [(n, sample_foreign_key(persons)) for n in couriers[1:]]
        + [(couriers[0], persons[0])],
        schemas.DESTINATIONS: [
            (n, sample_foreign_key(cities), choice(_ADDRESSES)) for n in destinations
        ],
        schemas.SERVICES: [
            (
                n,
                *map(sample_foreign_key, service_parent_keys),
                sample_foreign_key(destinations),
            )
            for n in services
        ],
        schemas.EVENTS: [
            (n, service, state, *to_messy_date_and_time(timestamp))
            for n, (service, state, timestamp) in zip(
                generate_ids(len(state_changes)), state_changes
            )
        ],
        schemas.INCIDENTS: incidents + incidents[:20],
        schemas.EDITS: edits + edits[:20],
    }


def generate_messy_clicks(seed: int = 0) -> list[tuple]:
    """Generate a generic (id, time, case, state) event log in which a third of the rows are identical."""
    choice = random.Random(seed).choice
    rows = [
        (
            choice(range(150)),
            choice(
                (
                    None,
                    *(
                        _START_TIMES[3] + choice(_GAPS) + choice(_GAPS)
                        for _ in range(9)
                    ),
                )
            ),
            choice((None, 1, 1, 1, 2, 3, 4, 5)),
            choice((None, "view", "View", "click", "buy")),
        )
        for _ in range(300)
    ]
    return rows + [(7, _START_TIMES[3] + timedelta(hours=2), 1, "view")] * 150
