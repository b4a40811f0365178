"""Rule-based classification of hours, names and states."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, when

from recadero.domain import DAY_PARTS, LOW_URGENCY, MAIN_FLOW, URGENCY_KEYWORDS


def classify_by_lower_bound(value: Column, lower_bounds: Mapping[str, float]) -> Column:
    """Return the label with the highest lower bound at or below ``value``, or null if none."""
    labels = sorted(lower_bounds, key=lower_bounds.get, reverse=True)
    return coalesce(*(when(value >= lower_bounds[label], label) for label in labels))


def classify_by_keywords(
    text: Column, rules: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first label in ``rules`` with a keyword found in ``text``, else ``default``.

    Keywords match as substrings. Matching is case-insensitive but accent-sensitive.
    """
    lower_text = lower(text)
    matches = [
        when(lower_text.contains(keyword.lower()), label)
        for label, keywords in rules.items()
        for keyword in keywords
    ]
    return coalesce(*matches, lit(default))


def map_lookup(value: Column, mapping: Mapping) -> Column:
    """Look up ``value`` in a small mapping, returning null if there is no match."""
    return coalesce(*(when(value == key, result) for key, result in mapping.items()))


def day_part(hour: Column) -> Column:
    return classify_by_lower_bound(hour, DAY_PARTS)


def urgency_class(service_level: Column) -> Column:
    return classify_by_keywords(service_level, URGENCY_KEYWORDS, LOW_URGENCY)


def flow_position(state_name: Column) -> Column:
    """Return a state's 1-based position in the main flow, or null for any other state."""
    return map_lookup(
        state_name, {name: pos for pos, name in enumerate(MAIN_FLOW, start=1)}
    )
