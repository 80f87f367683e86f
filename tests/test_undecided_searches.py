"""A pattern that cannot be decided is reported, gives no hits, and leaves other requests alone."""

import pytest

from tests.support import make_df, utc_timestamp, collect_tuples
from toposift import Store, build_subdivisions
from toposift.errors import UndecidedPatternError
from toposift.operators import country_search, division_search
from toposift.operators.pattern_join import PATTERN_TIMEOUT_SETTING
from toposift.schemas import MASTER_SCHEMA
from toposift.streaming import requests as request_streams
from toposift.streaming.runner import read_folder_stream

# Matches MIRRORED immediately; on ENDLESS, catastrophic backtracking would take days.
PALINDROME_PATTERN = r"^(.+)(.+)(.+)(.+)\4\3\2\1!"
MIRRORED, ENDLESS = "abcddcba!", "a" * 2001 + "!"
NINE_DIGITS_PATTERN = "(.*)" * 10 + r"\1[0-9]{9}"

SEARCHES = [
    (1, None, None, PALINDROME_PATTERN),
    (2, "AAA", None, PALINDROME_PATTERN),
    (3, "BBB", None, PALINDROME_PATTERN),
    (4, None, None, r"(?i)(.*)(.*)(.*)\d{9}"),
    (5, None, None, r"^((\p{javaLowerCase}|\d))+!$"),
    (6, None, None, "town"),
    (7, None, None, "(town"),
]


@pytest.fixture(autouse=True)
def little_patience(configure):
    configure({PATTERN_TIMEOUT_SETTING: 0.1})


@pytest.fixture(scope="module")
def master(spark):
    rows = [
        (1, "AAA", MIRRORED),
        (2, "BBB", ENDLESS),
        (3, "AAA", "Old Town"),
        (4, "BBB", None),
    ]
    columns = ("unique_feature_id", "country_code", "administrative_name")
    return make_df(spark, MASTER_SCHEMA, [dict(zip(columns, row)) for row in rows])


@pytest.fixture(scope="module")
def searches(spark):
    return make_df(
        spark,
        "division_requests",
        [(request_id, None, 7, *filters) for request_id, *filters in SEARCHES],
    )


def subdivisions(spark, *names):
    countries = [
        (f"C{i}", short_name, full_name)
        for i, (short_name, full_name) in enumerate(names)
    ]
    codes = make_df(
        spark, "subdivision_codes", [(code, f"{code}-01") for code, *_ in countries]
    )
    return build_subdivisions(codes, make_df(spark, "country_codes", countries))


def test_each_search_returns_status_and_no_partial_hits(master, searches):
    hits, statuses = division_search.run_searches(master, searches)
    assert collect_tuples(hits, "request_id", "unique_feature_id") == [
        (2, 1),
        (5, 1),
        (5, 2),
        (6, 3),
    ]
    assert collect_tuples(statuses) == [
        (1, "undecided_pattern", 0),
        (2, "ok", 1),
        (3, "undecided_pattern", 0),
        (4, "no_match", 0),
        (5, "ok", 2),
        (6, "ok", 1),
        (7, "invalid_pattern", 0),
    ]


def test_undecided_search_is_excluded_from_zero_hit_searches(master, searches):
    summaries = division_search.summarize_lookups(
        master, searches.filter("request_id < 3")
    )
    assert collect_tuples(summaries) == [
        (1, "undecided_pattern", 0, None),
        (2, "ok", 1, None),
    ]
    zero_hit_searches = division_search.find_zero_hit_searches(master, searches)
    assert collect_tuples(zero_hit_searches, "pattern") == [(SEARCHES[3][3],)]


def test_single_search_returns_complete_results_or_raises(master):
    with pytest.raises(UndecidedPatternError, match="cannot be decided"):
        division_search.search_divisions(master, name_filter=PALINDROME_PATTERN)
    filtered_df = division_search.search_divisions(
        master, "aaa", name_filter=PALINDROME_PATTERN
    )
    assert filtered_df.columns == master.columns and collect_tuples(
        filtered_df, "unique_feature_id"
    ) == [(1,)]


def test_simple_pattern_avoids_quadratic_time_on_very_long_name(spark):
    names = ["a" * 1_000_000 + " 7", "a" * 1_000_000 + " b7", "b7", None]
    rows = [
        {"unique_feature_id": i, "administrative_name": name}
        for i, name in enumerate(names)
    ]
    master = make_df(spark, MASTER_SCHEMA, rows)
    pattern = r"\pL+7"
    assert collect_tuples(
        division_search.divisions_by_name(master, pattern), "unique_feature_id"
    ) == [
        (1,),
        (2,),
    ]
    request_rows = [
        {"request_id": i, "req_name": name}
        for i, name in enumerate([pattern, "a 7", ""])
    ]
    summaries = division_search.summarize_lookups(
        master, make_df(spark, "division_requests", request_rows)
    )
    assert collect_tuples(summaries, "request_id", "hits") == [(0, 2), (1, 1), (2, 4)]


@pytest.mark.parametrize(
    "names, status, codes",
    [
        ([(ENDLESS, "Far"), ("Near", MIRRORED)], "undecided_pattern", None),
        ([(ENDLESS, "Far"), (MIRRORED, "Near")], "undecided_pattern", None),
        ([("Far", ENDLESS), ("Near", MIRRORED)], "undecided_pattern", None),
        ([("Far", ENDLESS), (MIRRORED, "Near")], "ok", [("C1-01",)]),
    ],
    ids=["no later tier", "no part of a tier", "last tier", "an earlier tier decides"],
)
def test_undecided_tier_stops_batch_and_single_country_search(
    spark, names, status, codes
):
    subdivisions_df = subdivisions(spark, *names)
    requests = make_df(
        spark,
        "request_id long, query_text string",
        enumerate([PALINDROME_PATTERN, NINE_DIGITS_PATTERN]),
    )
    batch_results = collect_tuples(
        country_search.resolve_countries(subdivisions_df, requests)
    )
    assert [row[1] for row in batch_results] == [status, "not_found"]
    if codes is None:
        assert batch_results[0][2:] == (None, 0, 0, None, None)
        with pytest.raises(UndecidedPatternError):
            country_search.search_country_subdivisions(
                subdivisions_df, PALINDROME_PATTERN
            )
    else:
        single_result = country_search.search_country_subdivisions(
            subdivisions_df, PALINDROME_PATTERN
        )
        assert collect_tuples(single_result, "subdivision_code") == codes
        assert country_search.search_country_subdivisions(
            subdivisions_df, NINE_DIGITS_PATTERN
        ).isEmpty()


def test_undecided_query_does_not_affect_other_batch_or_stream_requests(
    spark, tmp_path, output
):
    subdivisions_df = subdivisions(spark, (ENDLESS, "Far"), (MIRRORED, "Near"))
    request_rows = [
        (i, utc_timestamp("2025-01-01"), 7, query)
        for i, query in enumerate([PALINDROME_PATTERN, "near"])
    ]
    requests = make_df(spark, "country_requests", request_rows)
    batch_result = country_search.list_subdivisions(subdivisions_df, requests)
    assert collect_tuples(batch_result, "request_id", "subdivision_code") == [
        (1, "C1-01")
    ]

    requests.write.parquet(f"{tmp_path}/feed")
    stream = read_folder_stream(spark, f"{tmp_path}/feed")
    request_streams.keep_country_answers(
        stream, subdivisions_df, output
    ).awaitTermination()
    outcomes = Store(spark, output).read(request_streams.OUTCOMES_TABLE)
    assert collect_tuples(outcomes, "status", "requests") == [
        ("ok", 1),
        ("undecided_pattern", 1),
    ]
