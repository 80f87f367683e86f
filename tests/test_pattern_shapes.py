from pyspark.sql import functions as F

from toposift.functions.patterns import (
    CASE_INSENSITIVE_FLAGS,
    matches_pattern,
    classify_pattern,
)


def test_only_backtracking_or_recursive_patterns_are_hazardous(spark):
    expected = {
        "san jose": (True, False),
        r"san.* \d+": (False, False),
        ".*san.*": (False, False),
        r"san.* \d+$": (False, True),
        r".*.*\d+": (False, True),
        r"san(\w|\W)+": (False, True),
        r"\(old\)+[*+]{2}": (False, False),
        r"(?x) san (\w|\W) +": (False, True),
        "(a|a)" * 30: (False, True),
        r"(.*)\1x": (False, True),
    }
    patterns_df = spark.range(1).select(
        F.explode(F.lit(list(expected))).alias("pattern")
    )
    classified = patterns_df.select("pattern", classify_pattern("pattern")).collect()
    assert {
        pattern: tuple(classification) for pattern, classification in classified
    } == expected


def test_trailing_quantifier_is_safe_on_very_long_name(spark):
    expected = {r"san.* \d+": True, ".*7.*": True, r"san.*x\d+": False}
    patterns_df = spark.range(1).select(
        F.explode(F.lit(list(expected))).alias("pattern")
    )
    name = F.lit("San " + "7" * 50_000)
    is_match = matches_pattern(
        name, "pattern", classify_pattern("pattern"), CASE_INSENSITIVE_FLAGS
    )
    assert dict(patterns_df.select("pattern", is_match).collect()) == expected
