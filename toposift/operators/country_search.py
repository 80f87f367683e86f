"""Resolve a user-entered country code or name against the subdivision table.

The upper-cased query is tried as a country code (tier 1), then as a pattern on the short name
(tier 2), then on the full name (tier 3). The result is all rows from the first tier that matches.
A tier where the pattern is undecided also ends the search, since falling back could be incorrect.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toposift.functions.patterns import (
    INVALID,
    CASE_SENSITIVE_FLAGS,
    UNDECIDED,
    is_valid,
    is_valid_pattern,
    quote_pattern,
)
from toposift.functions.text import name_key, trim_space
from toposift.functions.values import null_as_zero
from toposift.operators.division_search import first_value
from toposift.operators.geocoding import ANY_COUNTRY, find_closest_keys
from toposift.operators.joins import skew_join
from toposift.operators.pattern_join import join_patterns, filter_by_pattern
from toposift.operators.subdivisions import is_specific, filter_specific_subdivisions
from toposift.sources.scratch import materialize

CODE_TIER = 1
NAME_TIERS = {2: "country_short_name", 3: "country_full_name"}

LISTING_ORDER = ("country_code", "subdivision_code", "country_short_name")


def _normalize_query(query: Column) -> Column:
    return F.upper(trim_space(F.coalesce(query, F.lit(""))))


def match_country_code(subdivisions: DataFrame, query: str) -> DataFrame:
    return subdivisions.filter(F.col("country_code") == query.upper())


def match_country_name(subdivisions: DataFrame, query: str, column: str) -> DataFrame:
    """Return the rows where `column` matches the pattern, after upper-casing both.

    An invalid pattern matches nothing. A pattern that is undecided on any name raises an error.
    """
    if not is_valid(subdivisions.sparkSession, query.upper()):
        return subdivisions.limit(0)
    return filter_by_pattern(
        subdivisions, F.upper(column), query.upper(), CASE_SENSITIVE_FLAGS
    )


def search_country(subdivisions: DataFrame, query: str | None) -> DataFrame:
    """Return the rows matching one trimmed query. A blank or invalid query matches nothing.

    A tier is tried only if all earlier tiers have no match; an undecided tier raises an error.
    """
    (query,) = (
        subdivisions.sparkSession.range(1)
        .select(_normalize_query(F.lit(query)))
        .first()
    )
    if not query:
        return subdivisions.limit(0)
    matches = match_country_code(subdivisions, query)
    for column in NAME_TIERS.values():
        if not matches.isEmpty():
            break
        matches = match_country_name(subdivisions, query, column)
    return matches


def search_country_subdivisions(subdivisions: DataFrame, query: str) -> DataFrame:
    """Return a query's specific subdivisions, with no fallback to later tiers if there are none."""
    return filter_specific_subdivisions(search_country(subdivisions, query))


def _country_key() -> Column:
    """Build a struct of the searchable columns, which serves as a null-safe join key."""
    return F.struct("country_code", *NAME_TIERS.values()).alias("country")


def _as_pattern(query: Column, regex: bool) -> Column:
    return query if regex else quote_pattern(query)


def _with_pattern(
    requests: DataFrame, *passthrough_columns: str, regex: bool = True
) -> DataFrame:
    """Return the requests with their trimmed, upper-cased query as `pattern`."""
    query = _normalize_query(F.col("query_text"))
    return requests.select(
        "request_id", *passthrough_columns, _as_pattern(query, regex).alias("pattern")
    )


def _match_queries(
    subdivisions: DataFrame, queries: DataFrame, regex: bool = True
) -> DataFrame:
    """Map each country code and requested pattern to the countries of its first matching tier.

    Each row includes the country's subdivision count. If the tier is undecided, the pattern has a
    single row with a null country and count.
    """
    countries = subdivisions.groupBy(_country_key()).agg(
        F.count_if(is_specific()).alias("subdivisions")
    )
    code = F.col("country.country_code")
    code_matches = countries.withColumns(
        {"pattern": _as_pattern(code, regex), "tier": F.lit(CODE_TIER)}
    )
    name_variants = [
        F.struct(F.lit(tier).alias("tier"), F.upper(f"country.{column}").alias("name"))
        for tier, column in NAME_TIERS.items()
    ]
    names = countries.select("*", F.inline(F.array(*name_variants)))
    patterns = queries.filter(F.col("pattern") != "")
    name_matches = join_patterns(
        names, "name", patterns, CASE_SENSITIVE_FLAGS, few_rows=True, apart_by=["tier"]
    )

    # Each query has at most three rows per country here, regardless of how often it was requested.
    matches = code_matches.unionByName(name_matches.pairs.drop("name"))
    matches = matches.unionByName(name_matches.undecided, allowMissingColumns=True)
    first_tier = F.min("tier").over(Window.partitionBy("pattern"))
    best_matches = matches.withColumn("first_tier", first_tier).filter(
        "tier = first_tier"
    )
    return best_matches.select("pattern", "tier", "country", "subdivisions")


def get_matched_countries(matches: DataFrame) -> DataFrame:
    """Return the distinct countries in a query's matches. More than one means it is ambiguous."""
    return matches.select("country_code", "country_short_name").distinct()


def _aggregate_candidates(
    subdivisions: DataFrame, queries: DataFrame, regex: bool = True
) -> DataFrame:
    """Aggregate matches by country code and short name, the candidates a caller can choose from."""
    candidates = (
        _match_queries(subdivisions, queries, regex)
        .groupBy(
            "pattern", "tier", "country.country_code", "country.country_short_name"
        )
        .agg(F.sum("subdivisions").alias("subdivisions"))
    )
    return candidates.withColumn(
        "countries", F.count("*").over(Window.partitionBy("pattern"))
    )


def build_responses(
    subdivisions: DataFrame,
    requests: DataFrame,
    *passthrough_columns: str,
    regex: bool = True,
) -> DataFrame:
    """Return one response per request, with `passthrough_columns`. An empty query is `blank`."""
    queries = _with_pattern(requests, *passthrough_columns, regex=regex)
    is_unambiguous = F.col("countries") == 1
    results = (
        _aggregate_candidates(subdivisions, queries, regex)
        .groupBy("pattern", "tier", "countries")
        .agg(
            F.sum("subdivisions").alias("subdivisions"),
            F.min(F.when(is_unambiguous, F.col("country_code"))).alias("country_code"),
            F.min(F.when(is_unambiguous, F.col("country_short_name"))).alias(
                "country_short_name"
            ),
        )
    )
    is_undecided = F.isnotnull("tier") & F.isnull("subdivisions")
    status = (
        F.when(F.col("pattern") == "", "blank")
        .when(is_undecided, UNDECIDED)
        .when(F.col("countries") > 1, "ambiguous")
        .when(F.col("subdivisions") == 0, "no_subdivisions")
        .when(F.col("subdivisions") > 0, "ok")
        .when(is_valid_pattern("pattern"), "not_found")
        .otherwise(INVALID)
    )
    return skew_join(queries.distinct(), results, ["pattern"], "left").select(
        "request_id",
        *passthrough_columns,
        status.alias("status"),
        F.when(~is_undecided, F.col("tier")).alias("tier"),
        null_as_zero(F.when(~is_undecided, F.col("countries"))).alias("countries"),
        null_as_zero("subdivisions").alias("subdivisions"),
        "country_code",
        "country_short_name",
    )


def resolve_countries(
    subdivisions: DataFrame, requests: DataFrame, regex: bool = True
) -> DataFrame:
    """Resolve each request with a non-blank query. `regex=False` treats queries as literals.

    The status is `ok`, `ambiguous`, `no_subdivisions`, `not_found`, `invalid_pattern` or
    `undecided_pattern`. The last three have a null tier and country.
    """
    return build_responses(subdivisions, requests, regex=regex).filter(
        F.col("status") != "blank"
    )


def list_ambiguous_candidates(
    subdivisions: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the candidate countries for each request that matches more than one."""
    queries = _with_pattern(requests)
    candidates = _aggregate_candidates(subdivisions, queries).filter(
        F.col("countries") > 1
    )
    return skew_join(queries.distinct(), candidates, ["pattern"]).select(
        "request_id", "country_code", "country_short_name", "tier", "subdivisions"
    )


def list_subdivisions(subdivisions: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the specific subdivisions each request matches, with the list's heading and total."""
    queries = _with_pattern(requests)
    specific_subdivisions = filter_specific_subdivisions(subdivisions).select(
        "*", _country_key()
    )
    matches = _match_queries(subdivisions, queries).select("pattern", "country")
    listings = materialize(
        skew_join(specific_subdivisions, matches, ["country"]).drop("country"),
        "listings",
    )
    headings = listings.groupBy("pattern").agg(
        first_value("country_short_name", LISTING_ORDER).alias("heading"),
        F.count("*").alias("total"),
    )
    request_headings = skew_join(queries.distinct(), headings, ["pattern"])
    return skew_join(request_headings, listings, ["pattern"]).select(
        "request_id",
        "heading",
        "total",
        "country_code",
        "country_short_name",
        "subdivision_code",
        "subdivision_name",
    )


def suggest_countries(subdivisions: DataFrame, requests: DataFrame) -> DataFrame:
    """For each `not_found` request, suggest the closest country short names by edit distance.

    Accents and punctuation are ignored, so a suggestion can have zero `edits`.
    """
    unmatched = resolve_countries(subdivisions, requests).filter(
        F.col("status") == "not_found"
    )
    global_scope = F.lit(ANY_COUNTRY).alias("scope")
    query_keys = requests.join(unmatched, "request_id", "left_semi").select(
        "request_id", global_scope, name_key("query_text").alias("typed")
    )
    queries = materialize(query_keys.dropna().distinct(), "requests")
    names = get_matched_countries(subdivisions).select(
        "*", global_scope, name_key("country_short_name").alias("key")
    )
    country_keys = materialize(names.dropna(subset="key"), "countries")
    closest = find_closest_keys(
        queries.select("scope", "typed").distinct(), country_keys
    )
    return skew_join(queries, closest, ["scope", "typed"]).select(
        "request_id", "country_code", "country_short_name", "edits"
    )
