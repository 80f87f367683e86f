"""Filter predicates and ranking priorities for names. Lower priority values rank first."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from toposift.functions.values import ColumnOrName, as_column, is_number, parse_number
from toposift.schemas import LEVELS

# Name types in order of preference: approved, conventional, non-authoritative, variant.
NAME_TYPES = ("N", "C", "D", "V")

ENGLISH = "eng"

# Widely spoken languages, which the strict rules rank second to English.
MAJOR_LANGUAGES = ("spa", "fra", "deu", "ita", "por", "rus", "ara", "zho", "jpn", "hin")

# Fallback priority for unknown name types and non-numeric ranks.
DEFAULT_RANK = 999

# Suffix of a first-order code that represents a whole country.
GENERAL_SUFFIX = "-000"


def is_administrative(designation: ColumnOrName = "desig_cd") -> Column:
    """Return whether the designation starts with a level code, including historical `ADM2H` etc."""
    designation = as_column(designation)
    return reduce(or_, (designation.startswith(level) for level in LEVELS))


def has_display_flag(display: ColumnOrName) -> Column:
    return as_column(display).isin("Y", "y")


def has_display_value(display: ColumnOrName) -> Column:
    return as_column(display) != ""


def has_coordinates() -> Column:
    """Return whether both coordinates are numeric. Does not check their range."""
    return is_number("lat_dd") & is_number("long_dd")


def is_general_code(code: ColumnOrName) -> Column:
    return as_column(code).endswith(GENERAL_SUFFIX)


def name_type_priority(name_type: ColumnOrName) -> Column:
    name_type = as_column(name_type)
    priority = F.lit(DEFAULT_RANK)
    for score, code in enumerate(NAME_TYPES, 1):
        priority = F.when(name_type == code, score).otherwise(priority)
    return priority


def name_rank_priority(rank: ColumnOrName) -> Column:
    return F.coalesce(parse_number(rank), F.lit(float(DEFAULT_RANK)))


def language_priority_english(language: ColumnOrName) -> Column:
    return F.when(as_column(language) == ENGLISH, 1).otherwise(2)


def language_priority_tiered(language: ColumnOrName) -> Column:
    language = as_column(language)
    return (
        F.when(language == ENGLISH, 1)
        .when(language.isin(*MAJOR_LANGUAGES), 2)
        .otherwise(3)
    )
