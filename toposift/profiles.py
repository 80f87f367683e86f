"""Strict and lenient rule profiles for deduplicating a dump to one name per feature."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column

from toposift.functions import rules
from toposift.functions.values import ColumnOrName
from toposift.schemas import DUMP_COLUMNS, ESSENTIAL_COLUMNS


@dataclass(frozen=True)
class Profile:
    """Name selection rules: required columns, display filter and language priority."""

    name: str
    required_columns: tuple[str, ...]
    displayable: Callable[[ColumnOrName], Column]
    language_priority: Callable[[ColumnOrName], Column]


STRICT = Profile(
    "strict", DUMP_COLUMNS, rules.has_display_flag, rules.language_priority_tiered
)

# Dumps encode `display` either as a flag or as a list of contexts. This profile is the default
# because it is the only one that returns rows for both encodings.
LENIENT = Profile(
    "lenient",
    ESSENTIAL_COLUMNS,
    rules.has_display_value,
    rules.language_priority_english,
)

PROFILES = (STRICT, LENIENT)
