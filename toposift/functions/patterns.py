"""Validation and static analysis of search patterns, and matching of those safe to run in Java."""

import re

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from toposift.errors import InvalidPatternError
from toposift.functions import matching, syntax, traits
from toposift.functions.syntax import appraise
from toposift.functions.values import ColumnOrName, as_column

# Java flags that give Perl's behaviour: Unicode classes, and only a line feed ends a line.
CASE_SENSITIVE_FLAGS = "(?Ud)"
CASE_INSENSITIVE_FLAGS = "(?iUd)"

# Statuses for requests whose pattern cannot be evaluated.
INVALID = "invalid_pattern"
UNDECIDED = "undecided_pattern"

_METACHARACTERS = r"[\\^$.|?*+()\[\]{}]"

# Pickle the helper modules by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(matching)
cloudpickle.register_pickle_by_value(syntax)
cloudpickle.register_pickle_by_value(traits)


def is_valid_pattern(pattern: ColumnOrName) -> Column:
    """Return whether Spark can compile the pattern. An invalid one would fail the whole job."""
    compiled = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), as_column(pattern)
    )
    return compiled.isNotNull()


def is_valid(spark: SparkSession, pattern: str) -> bool:
    return spark.range(1).select(is_valid_pattern(F.lit(pattern))).first()[0]


def require_valid_pattern(spark: SparkSession, pattern: str) -> None:
    if not is_valid(spark, pattern):
        raise InvalidPatternError(f"{pattern!r} is no valid regular expression")


def _analyze_pattern(pattern: Column) -> Column:
    """Analyze the syntax tree of a valid pattern. Literal patterns skip parsing and return null."""

    def analyze_batch(patterns: pa.Array) -> pa.Array:
        string_list_type = pa.list_(pa.string())
        result_type = pa.struct(
            {
                "hazardous": pa.bool_(),
                "outlines": string_list_type,
                "marks": string_list_type,
            }
        )
        return pa.array(
            [value and appraise(value) for value in patterns.to_pylist()], result_type
        )

    schema = "hazardous boolean, outlines array<string>, marks array<string>"
    analyze_udf = F.arrow_udf(analyze_batch, schema)
    return analyze_udf(
        F.when(pattern.rlike(_METACHARACTERS), F.make_valid_utf8(pattern))
    )


def classify_pattern(pattern: ColumnOrName) -> Column:
    """Return a struct of `plain` (literal) and `hazardous` flags that select a pattern's matcher.

    The pattern must be valid. A hazardous one risks stack overflow or catastrophic backtracking
    in Java's matcher.
    """
    pattern = as_column(pattern)
    is_hazardous = F.coalesce(_analyze_pattern(pattern)["hazardous"], F.lit(False))
    return F.struct(
        (~pattern.rlike(_METACHARACTERS)).alias("plain"),
        is_hazardous.alias("hazardous"),
    )


def classify_pattern_string(pattern: str) -> tuple[bool, bool]:
    """Return the (plain, hazardous) flags of `classify_pattern` for a Python string."""
    is_literal = not re.search(_METACHARACTERS, pattern)
    return is_literal, not is_literal and appraise(pattern)[0]


def _is_ascii(text: Column) -> Column:
    return F.octet_length(text) == F.length(text)


def matches_pattern(
    text: ColumnOrName, pattern: ColumnOrName, classification: Column, flags: str
) -> Column:
    """Return whether the text matches a valid pattern, given its `classify_pattern` result.

    Literal patterns use a substring search where possible. Hazardous patterns are not evaluated
    and return null.
    """
    text = as_column(text)
    pattern = as_column(pattern)
    if flags == CASE_INSENSITIVE_FLAGS:
        is_ascii_literal = (
            classification["plain"] & _is_ascii(pattern) & _is_ascii(text)
        )
        literal_match = F.when(
            is_ascii_literal, F.contains(F.lower(text), F.lower(pattern))
        )
    else:
        literal_match = F.when(classification["plain"], F.contains(text, pattern))
    return literal_match.when(
        ~classification["hazardous"],
        F.regexp_like(text, F.concat(F.lit(flags), pattern)),
    )


def fold_case(text: ColumnOrName) -> Column:
    """Case-fold text, so letters that are equivalent in a case-insensitive regex compare equal."""
    # Lower-casing İ leaves a combining dot. Removing it between lower() and upper() also stops
    # Catalyst from collapsing the two calls into one, which would distinguish ẞ from ß.
    return F.upper(F.replace(F.lower(text), F.lit("\u0307")))


def literal_outlines(pattern: ColumnOrName) -> Column:
    """Return an outline per alternative of a valid pattern: its literals, with dots for the rest.

    `^San (Jos|Lu)[ei]|Saints?` gives `.SAN JOS.`, `.SAN LU.` and `SAINT.`. After case folding, any
    matching text contains every dot-separated segment of at least one outline.
    """
    pattern = as_column(pattern)
    return F.transform(
        F.coalesce(_analyze_pattern(pattern)["outlines"], F.array(pattern)), fold_case
    )


def text_with_trait_flags(text: ColumnOrName) -> Column:
    """Return the case-folded text with its trait flags appended."""
    return F.concat(fold_case(text), traits.trait_flags(as_column(text)))


def outlines_with_trait_flags(pattern: ColumnOrName) -> Column:
    """Return the `literal_outlines` with their required trait flags appended, each after a dot.

    For any matching text, `text_with_trait_flags` contains every dot-separated segment of at least
    one of these outlines.
    """

    def append_flags(outline: Column, flags: Column) -> Column:
        return F.concat(outline, F.regexp_replace(flags, ".", ".$0"))

    required_flags = F.coalesce(
        _analyze_pattern(as_column(pattern))["marks"], F.lit([""])
    )
    return F.zip_with(literal_outlines(pattern), required_flags, append_flags)


def quote_pattern(text: ColumnOrName) -> Column:
    """Escape regex metacharacters, so the result matches the text literally."""
    return F.regexp_replace(text, _METACHARACTERS, r"\\$0")
