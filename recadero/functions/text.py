"""Text normalisation for comparing manually entered names and addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, trim


def normalise_text(text: Column) -> Column:
    """Lowercase and trim ``text`` and collapse repeated spaces. Accents are preserved."""
    return trim(regexp_replace(lower(text), " {2,}", " "))


def has_text(text: Column) -> Column:
    """Return whether ``text`` has a non-space character, so ``normalise_text`` is non-empty."""
    return trim(text) != ""
