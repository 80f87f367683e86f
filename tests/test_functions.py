import math
import re
import unicodedata
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, haversine_m, utc_timestamp
from toposift.functions import geo, patterns, rules, text, values


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of `cases` to its value."""

    def assert_cases(column_fn, cases: dict, input_type: str = "string"):
        df = make_df(spark, f"given {input_type}", [(value,) for value in cases])
        results = [result for (result,) in df.select(column_fn("given")).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_missing_markers_require_exact_match(check):
    null_cases = dict.fromkeys([*values.MISSING_MARKERS, None])
    check(
        values.normalize_missing,
        null_cases | {"Nan": "Nan", " NA": " NA", "none": "none"},
    )


def test_missing_markers_can_be_overridden(spark):
    df = make_df(spark, "code string", [("nan",), ("it's\\",)])
    assert values.nullify_missing_markers(df, ["it's\\"]).collect() == [
        ("nan",),
        (None,),
    ]


def test_parse_number(check):
    valid = {" 1.5\t": 1.5, "1e3": 1e3, "1.": 1.0, "+.5": 0.5}
    valid |= {"-INF": -math.inf, "1e999": math.inf}
    invalid = [
        "1,5",
        "1d",
        "0x1p3",
        "NaN",
        ".",
        "1e",
        "١",
        "1\u2028",
        "\u00a01",
        "",
        None,
    ]
    check(values.parse_number, valid | dict.fromkeys(invalid))


def test_parse_id(check):
    valid = {"+7": 7, "-007": -7, str(2**63 - 1): 2**63 - 1}
    check(
        values.parse_id,
        valid | dict.fromkeys([str(2**63), "1.0", " 7", "7\n", "", None]),
    )


def test_parse_date(check):
    valid = {
        day: date.fromisoformat(day)
        for day in ("2024-02-29", "0001-01-01", "1582-10-10")
    }
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2020",
        "2020-1-1",
        "2020-01-01 ",
        "2020-01-01T00",
        None,
    ]
    check(values.parse_date, valid | dict.fromkeys(invalid))


def test_utc_day_ignores_session_time_zone(check, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    cases = {
        utc_timestamp("2025-01-31 23:59:59.999999"): date(2025, 1, 31),
        utc_timestamp("1969-12-31 23:59:59.5"): date(1969, 12, 31),
    }
    check(values.utc_day, cases, "timestamp")


def test_priority_rules(check):
    unknown = dict.fromkeys(["NS", "n", None], 999)
    check(rules.name_type_priority, {"N": 1, "C": 2, "D": 3, "V": 4} | unknown)
    check(rules.name_rank_priority, {"2": 2.0, "1000": 1000.0, "x": 999.0, None: 999.0})
    check(rules.language_priority_english, {"eng": 1, "spa": 2, "ENG": 2, None: 2})
    check(
        rules.language_priority_tiered,
        {"eng": 1, "spa": 2, "hin": 2, "tur": 3, None: 3},
    )


def test_export_name(check):
    cases = {
        "Côte d'Ivoire": "Côte dIvoire",
        "Guinea-Bissau": "GuineaBissau",
        "Congo (Kinshasa)": "Congo Kinshasa",
        " Korea, South\u00a0.": " Korea South",
        "../..": "_",
        None: None,
    }
    check(text.export_name, cases)


def test_trim_space_strips_unicode_whitespace(check):
    check(text.trim_space, {"\u3000\t a  b\u00a0\n": "a  b", " ": "", None: None})


def test_name_key_matches_unicodedata_reference(check):
    def expected_key(name: str) -> str | None:
        decomposed = unicodedata.normalize("NFD", name)
        unaccented = "".join(
            c for c in decomposed if unicodedata.category(c)[0] != "M"
        ).lower()
        cleaned = "".join(
            c if c.isalpha() or c.isdecimal() else " " for c in unaccented
        )
        return " ".join(cleaned.split()) or None

    names = ["  São  Tomé!", "A\N{COMBINING ACUTE ACCENT}b", "İstanbul", "m²_x", "--"]
    names += ["ΟΔΟΣ Α", "서울", "がっこう", "टिढनो", "𠊉-𠂬"]
    check(text.name_key, {name: expected_key(name) for name in names} | {None: None})


def test_ngrams_split_on_code_points(check):
    check(
        lambda column: text.grams(column, 2),
        {"a𠊉𠂬": ["a𠊉", "𠊉𠂬"], "aaa": ["aa"], "a": []},
    )


def test_is_valid_pattern(check):
    invalid = dict.fromkeys(["(old", "[a", "?"], False)
    check(patterns.is_valid_pattern, {"a|b": True, "": True} | invalid)


def test_literal_outlines(check):
    cases = {
        "^San (Jos|Lu)[ei]|Saints?": [".SAN JOS.", ".SAN LU.", "SAINT."],
        "(old)": ["OLD"],
        "(?:san|saint) (a|b)": ["SAN A", "SAN B", "SAINT A", "SAINT B"],
        "a(bc)?d(e(f|g))+": ["A.DEF.", "A.DEG."],
        r"ab+c{0,2}d\.": ["AB..D."],
        "(?x) a": ["A"],
        "(((a)))b": ["AB"],
        "((((((a|b)|c)|d)|e)|f)|g)h": [f"{letter}H" for letter in "ABCDEFG"],
        r"(?i)(?<!x)\Q(old)\E\x21[]|]": [".(OLD)!."],
    }
    check(patterns.literal_outlines, cases)


def test_quote_pattern_escapes_regex_metacharacters(spark):
    literal = r"a.b*(c)[d]{2}|^$\+?"
    quoted = spark.range(1).select(patterns.quote_pattern(F.lit(literal))).first()[0]
    assert re.fullmatch(quoted, literal)


def test_has_valid_position(spark):
    valid = [(90.0, -180.0), (0.0, 5.0)]
    invalid = [(0.0, -0.0), (90.1, 0.0), (math.nan, 1.0), (None, 1.0), (1.0, math.inf)]
    df = make_df(spark, "latitude double, longitude double", valid + invalid)
    assert [flag for (flag,) in df.select(geo.has_valid_position()).collect()] == [
        True
    ] * 2 + [False] * 5


def test_distances_match_haversine_formula(spark):
    pairs = [
        (1, 179.9, 1, -179.9),
        (90, 0, 90, 77),
        (10, 20, 10.00001, 20),
        (5, 5, -5, -175),
    ]
    df = make_df(spark, "a double, b double, c double, d double", pairs)
    vectors = df.select(
        *geo.unit_vector("p", "a", "b"), *geo.unit_vector("q", "c", "d")
    )
    distances_m = [
        m
        for (m,) in vectors.select(
            geo.chord_to_metres(geo.chord_distance("p", "q"))
        ).collect()
    ]
    assert distances_m == [haversine_m(pair[:2], pair[2:]) for pair in pairs]
