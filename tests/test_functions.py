from __future__ import annotations

import random
import re
from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from recadero.domain import Calendar
from recadero.functions import classify, temporal
from recadero.functions.temporal import instant
from recadero.functions.text import has_text, normalise_text
from tests.datasets import INVALID_TIMES
from tests.support import collect_rows


@pytest.fixture
def values_of(large):
    """Evaluate column expressions in a session with a DST gap at 02:00-03:00 on 2024-03-10."""
    return lambda columns: list(collect_rows(large.range(1).select(*columns))[0])


def test_event_time_preserves_microseconds(values_of):
    times = ("00:00:00", "23:59:59.999999", "02:30:00.25")
    assert values_of(
        temporal.event_time(lit(date(2024, 3, 10)), lit(t)) for t in times
    ) == [
        datetime(2024, 3, 10),
        datetime(2024, 3, 10, 23, 59, 59, 999_999),
        datetime(2024, 3, 10, 2, 30, 0, 250_000),
    ]


def test_malformed_times_return_null(values_of):
    texts = [lit(text) for text in INVALID_TIMES]
    times = [temporal.event_time(lit(date(2024, 1, 1)), text) for text in texts]
    minutes = [temporal.minute_of_day(text, whole_minutes_only=False) for text in texts]
    assert set(values_of(times + minutes)) == {None}


def test_time_parsing_accepts_only_strict_format(large):
    """Fuzz the parsers with deliberately corrupted times, using a regex as the reference."""
    rng = random.Random(4)
    fragments = [
        *"0125690::..+- \t\n\0TZ٣",
        "",
        "",
        "UT",
        "UTC",
        "GMT",
        "+1",
        "+01:",
        "+0100",
    ]
    texts = set()
    for _ in range(200_000):
        text = rng.choice(
            ("08:05:00", "23:59:59.999999", "00:00:00.0", "1:2:3", "10:20:00.00")
        )
        for _ in range(rng.randrange(4)):
            position = rng.choice((rng.randrange(len(text) + 1), len(text)))
            text = (
                text[:position]
                + rng.choice(fragments)
                + text[position + rng.randrange(3) :]
            )
        texts.add(text)

    def build_expected_row(text):
        if not re.fullmatch(r"([01][0-9]|2[0-3])(:[0-5][0-9]){2}(\.[0-9]{1,6})?", text):
            return text, None, None, None
        time = datetime.strptime(
            f"2024-03-10 {text[:8]}.{text[9:] or 0}", "%Y-%m-%d %H:%M:%S.%f"
        )
        minute = 60 * time.hour + time.minute
        return text, time, minute, None if time.second or time.microsecond else minute

    text = col("text")
    parsed_df = large.createDataFrame(pa.table({"text": sorted(texts)})).select(
        text,
        temporal.event_time(lit(date(2024, 3, 10)), text),
        *(
            temporal.minute_of_day(text, whole_minutes_only=exact)
            for exact in (False, True)
        ),
    )
    assert set(collect_rows(parsed_df)) == set(map(build_expected_row, texts))


@pytest.mark.parametrize(
    "exact, expected", [(True, [485, 485, None, None]), (False, [485] * 4)]
)
def test_minute_of_day(values_of, exact, expected):
    times = map(lit, ("08:05:00", "08:05:00.000000", "08:05:30", "08:05:00.250"))
    assert (
        values_of(temporal.minute_of_day(t, whole_minutes_only=exact) for t in times)
        == expected
    )


def test_daylight_saving_does_not_shift_business_times(values_of):
    before_gap, in_gap, after_gap = (
        instant(datetime(2024, 3, 10, hour, 30)) for hour in (1, 2, 3)
    )
    assert values_of(
        [
            temporal.hours_between(before_gap, after_gap),
            temporal.truncate_to_hour(in_gap),
        ]
    ) == [
        2.0,
        datetime(2024, 3, 10, 2),
    ]


def test_within_hours_includes_zero_and_excludes_upper_bound(values_of):
    limit = 500 * temporal.MICROS_PER_HOUR
    checks = (
        temporal.within_hours(lit(micros), 500) for micros in (-1, 0, limit - 1, limit)
    )
    assert values_of(checks) == [False, True, True, False]


def test_time_slots_have_equal_width_before_and_after_epoch(values_of):
    timestamps = (
        datetime(1970, 1, 1) + timedelta(minutes=n) for n in (-61, -60, -1, 0, 59, 60)
    )
    slots = (
        temporal.time_slot(instant(timestamp), timedelta(hours=1))
        for timestamp in timestamps
    )
    assert values_of(slots) == [-2, -1, -1, 0, 0, 1]


def test_urgency_class_uses_first_matching_rule(values_of):
    expected = {
        "No urgente": "Alta",
        "Normal pero VITAL": "Alta",
        "CLÍNICO": "Media",
        "2-3 horas": "Media",
        "cli\N{COMBINING ACUTE ACCENT}nico": "Baja",
        "Administrativo": "Baja",
        None: "Baja",
    }
    actual = values_of(
        classify.urgency_class(lit(name).cast("string")) for name in expected
    )
    assert actual == list(expected.values())


def test_day_parts_change_every_six_hours(values_of):
    parts = values_of(
        classify.day_part(lit(hour)) for hour in (0, 5, 6, 11, 12, 17, 18, 23)
    )
    assert parts[::2] == parts[1::2] == ["Madrugada", "Mañana", "Tarde", "Noche"]


def test_normalise_text_preserves_accents_and_tabs(values_of):
    assert values_of([normalise_text(lit("  ÁVILA   del\tRío "))]) == ["ávila del\trío"]
    assert values_of(has_text(lit(text)) for text in ("", "   ", "\t")) == [
        False,
        False,
        True,
    ]


def test_calendar_includes_partial_months_and_rejects_reversed_range():
    calendar = Calendar(date(2023, 12, 31), date(2024, 2, 1))
    assert (calendar.day_count, calendar.months) == (
        33,
        [(2023, 12), (2024, 1), (2024, 2)],
    )
    with pytest.raises(ValueError, match="before it begins"):
        Calendar(calendar.last, calendar.first)
