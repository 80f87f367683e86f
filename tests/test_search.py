from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, collect_tuples
from toposift import build_divisions, build_subdivisions
from toposift.functions.patterns import (
    CASE_INSENSITIVE_FLAGS,
    CASE_SENSITIVE_FLAGS,
    is_valid_pattern,
)
from toposift.operators import country_search, division_search, joins
from toposift.operators.pattern_join import join_patterns
from toposift.schemas import MASTER_SCHEMA
from toposift.sources.readers import read_countries, read_names, read_subdivisions


@pytest.fixture(scope="module")
def master(spark, example):
    countries = read_countries(spark, example.countries)
    return build_divisions(read_names(spark, example.names), countries)


@pytest.fixture(scope="module")
def subdivisions(spark, example):
    countries = read_countries(spark, example.countries)
    return build_subdivisions(read_subdivisions(spark, example.codes), countries)


@pytest.mark.parametrize(
    "flags, few_rows, broadcast",
    [
        (CASE_INSENSITIVE_FLAGS, False, True),
        (CASE_INSENSITIVE_FLAGS, False, False),
        (CASE_SENSITIVE_FLAGS, True, True),
    ],
)
def test_pattern_join_matches_brute_force(
    spark, monkeypatch, flags, few_rows, broadcast
):
    if not broadcast:
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    rng = Random(5)
    letters = [*"aabbcAB 1.]|", *"ßẞİıiσςΣK\u212aſsé", "e\u0301", "𠊉", "\n"]
    tokens = [
        *letters * 2,
        *"?*+|()[]{}^$.\\",
        *(
            "abc",
            "aabba",
            "{2}",
            "{0,1}",
            "??",
            "*+",
            "[a-c]",
            "[^a]",
            "[]a]",
            "[a[b]]",
            r"[\]a]",
        ),
        *(
            "(a|b)",
            "(?:ab)",
            "(?!a)",
            "(?x)",
            "(?-i)",
            r"\d",
            r"\.",
            r"\\",
            r"\b",
            r"\1",
            r"\x61",
        ),
        *(r"\Qa.\E", r"\p{L}", r"\pL", r"\u0061", "((a)b)", "(((a)|b)c)"),
    ]
    texts = ["".join(rng.choices(letters, k=rng.randrange(14))) for _ in range(300)]
    patterns = [
        "".join(rng.choices(tokens, k=rng.randrange(1, 6))) for _ in range(2500)
    ]
    texts_df = make_df(
        spark, "text string", [(text,) for text in [*texts, *texts[:9], "aabba", None]]
    )
    patterns_df = make_df(spark, "pattern string", [(pattern,) for pattern in patterns])

    valid_df = spark.createDataFrame(
        patterns_df.distinct().filter(is_valid_pattern("pattern")).toArrow()
    )
    expected_df = valid_df.join(
        texts_df, F.regexp_like("text", F.concat(F.lit(flags), "pattern"))
    )
    result = join_patterns(texts_df, "text", patterns_df, flags, few_rows)
    assert_same_rows(result.pairs, expected_df)
    assert result.undecided.isEmpty()


@pytest.mark.parametrize(
    "fields, expected",
    [
        (("bbb", "adm1", None), ["Delta Alt"]),
        (("", "", "^.(ET|OT)A"), ["Beta Tr", "Iota", "Zeta"]),
        (("AAA", None, "a$"), ["Alpha", "Gamma", "Kappa"]),
        (("AAA,BBB", None, None), []),
    ],
)
def test_single_division_search(master, fields, expected):
    hits = division_search.get_first_matches(
        division_search.search_divisions(master, *fields)
    )
    assert [row.administrative_name for row in hits.collect()] == expected


def test_summary_uses_country_of_first_match(master):
    hits = division_search.search_divisions(master, name_filter="zeta|iota")
    assert division_search.summarize_matches(hits).collect() == [("Guinea-Bissau", 2)]


def test_batch_division_search(spark, master):
    request_rows = [
        (1, "aaa", "adm2", None),
        (2, None, "", "(ta"),
        *[(3, "", None, ".a$")] * 2,
    ]
    schema = "request_id long, req_country string, req_level string, req_name string"
    requests_df = make_df(spark, schema, request_rows)
    columns = ("request_id", "administrative_name")

    first_hits = division_search.lookup_divisions(master, requests_df, limit=1)
    assert collect_tuples(first_hits, *columns) == [(1, "Beta Tr"), (3, "Alpha")]
    assert division_search.lookup_divisions(master, requests_df).count() == 2 + 5
    literal_hits = division_search.lookup_divisions(master, requests_df, regex=False)
    assert collect_tuples(literal_hits, *columns) == [(1, "Beta Tr"), (1, "Gamma")]
    assert collect_tuples(division_search.find_invalid_requests(requests_df)) == [
        (2, "(ta")
    ]


@pytest.mark.parametrize(
    "query, countries, codes",
    [
        ("aaa", ["AAA"], ["AA-01", "AA-1000"]),
        ("guinea", ["AAA", "BBB"], ["AA-01", "AA-1000", "BB-01"]),
        ("isles", ["CCC"], []),
        ("emptia", [], []),
    ],
)
def test_single_country_query(subdivisions, query, countries, codes):
    matched_df = country_search.get_matched_countries(
        country_search.search_country(subdivisions, query)
    )
    assert [code for code, _ in collect_tuples(matched_df)] == countries
    subdivisions_df = country_search.search_country_subdivisions(subdivisions, query)
    assert [
        code for (code,) in collect_tuples(subdivisions_df, "subdivision_code")
    ] == codes


def test_individual_match_tiers(subdivisions):
    assert country_search.match_country_code(subdivisions, "aaa").count() == 3
    assert (
        country_search.match_country_name(
            subdivisions, "aaa", "country_short_name"
        ).count()
        == 1
    )


def test_batch_country_queries(spark, subdivisions):
    queries = ["aaa", "guinea", " ^guinea$ ", "isles", "emptia", "zzz", "(", " "]
    requests_df = make_df(
        spark, "request_id long, query_text string", enumerate(queries)
    )
    assert collect_tuples(
        country_search.resolve_countries(subdivisions, requests_df)
    ) == [
        (0, "ok", 1, 1, 2, "AAA", "Guinea"),
        (1, "ambiguous", 2, 2, 3, None, None),
        (2, "ok", 2, 1, 2, "AAA", "Guinea"),
        (3, "no_subdivisions", 3, 1, 0, "CCC", "Aaaland"),
        (4, "not_found", None, 0, 0, None, None),
        (5, "ok", 1, 1, 1, "ZZZ", None),
        (6, "invalid_pattern", None, 0, 0, None, None),
    ]
    literal_df = country_search.resolve_countries(
        subdivisions, requests_df, regex=False
    )
    assert collect_tuples(literal_df.filter("status = 'not_found'"), "request_id") == [
        (2,),
        (4,),
        (6,),
    ]


def test_single_and_batch_country_queries_return_same_subdivisions(spark, subdivisions):
    queries = [" aaa\u00a0", "", " ", None, "(", "guinea", "^(\\w|-)+$", "(gu|in|ea)+$"]
    requests_df = make_df(
        spark, "request_id long, query_text string", enumerate(queries)
    )
    batch_df = country_search.list_subdivisions(subdivisions, requests_df)
    single_dfs = (
        country_search.search_country_subdivisions(subdivisions, query)
        for query in queries
    )
    codes_per_query = (collect_tuples(df, "subdivision_code") for df in single_dfs)
    single_results = [
        (request_id, code)
        for request_id, codes in enumerate(codes_per_query)
        for (code,) in codes
    ]
    assert single_results == collect_tuples(batch_df, "request_id", "subdivision_code")
    assert {request_id for request_id, _ in single_results} == {0, 5, 7}


def test_handles_patterns_that_overflow_or_hang_java_regex(spark):
    names = ["ñ " * 2500, "a" * 5000 + "!", "ñ" * 4991 + "١٢٣456789", "Old Town"]
    rows = [
        {"unique_feature_id": i, "administrative_name": name}
        for i, name in enumerate(names)
    ]
    master_df = make_df(spark, MASTER_SCHEMA, rows)
    expected = {
        r"^((\w|\W))+$": [0, 1, 2, 3],
        r".*.*.*\d{9}": [2],
        r"Ñ.*.*.*\d{9}": [2],
        "^(a+)+$": [],
        r"^(\bñ\b| )+$": [0],
        r"^(?!ñ)(a|[^\W\d]|!)+$": [1],
        r"^([\s\S])*wn$": [3],
        r"(\p{javaWhitespace})+T": [3],
        "(old)": [3],
    }
    request_rows = [
        {"request_id": i, "req_name": pattern} for i, pattern in enumerate(expected)
    ]
    batch_df = division_search.lookup_divisions(
        master_df, make_df(spark, "division_requests", request_rows)
    )
    hits = collect_tuples(batch_df, "request_id", "unique_feature_id")
    assert hits == [
        (i, hit)
        for i, feature_ids in enumerate(expected.values())
        for hit in feature_ids
    ]
    for pattern in list(expected)[:2]:
        single_df = division_search.divisions_by_name(master_df, pattern)
        assert [
            hit for (hit,) in collect_tuples(single_df, "unique_feature_id")
        ] == expected[pattern]


def test_country_code_matches_all_unicode_case_variants(spark):
    codes = ["SSI", "ssi", "ßı", "ſSi", "SS", "SSİ", None]
    master_df = make_df(
        spark, MASTER_SCHEMA, [{"country_code": code} for code in codes]
    )
    hits = division_search.divisions_by_country(master_df, "sSi")
    assert {row.country_code for row in hits.collect()} == set(codes[:4])
    assert division_search.divisions_by_country(master_df, "s" * 5000).isEmpty()
