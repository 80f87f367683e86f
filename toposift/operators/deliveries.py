"""Parse delivered files with differing schemas, using each file's own header.

The input has one row per physical line: `line_id`, `file_name` and `line_text`. Spark's CSV
reader assumes one schema for all files and does not report why a line is malformed, so the lines
are split here with built-in expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toposift.functions.values import normalize_missing, parse_id
from toposift.operators.joins import skew_join
from toposift.operators.names import DISPLAY_ABSENT
from toposift.schemas import DUMP_COLUMNS, ESSENTIAL_COLUMNS, ID_COLUMNS

OK, BAD_QUOTE = "ok", "bad_quote"

# A field is either quoted, with inner quotes escaped by doubling, or does not start with a quote.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^\t]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:\t{_FIELD_PATTERN})*+\z"


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line id, column names and number of non-empty data lines."""
    files = lines.groupBy("file_name").agg(
        F.min("line_id").alias("header_id"),
        F.min_by("line_text", "line_id").alias("header"),
        F.count_if(F.col("line_text") != "").alias("filled_lines"),
    )
    return files.select(
        "file_name",
        "header_id",
        F.split(F.regexp_replace("header", r"\A\ufeff", ""), "\t").alias("columns"),
        (F.col("filled_lines") - (F.col("header") != "").cast("int")).alias(
            "data_lines"
        ),
    )


def _missing_columns(required_columns: Sequence[str]) -> Column:
    return F.array_except(F.lit(list(required_columns)), "columns")


def check_headers(lines: DataFrame) -> DataFrame:
    """Validate each file's header against the columns the strict and lenient builds require."""

    def format_names(names: Column) -> Column:
        return F.array_join(F.sort_array(names), ",")

    return _extract_headers(lines).select(
        "file_name",
        F.size("columns").alias("column_count"),
        format_names(_missing_columns(DUMP_COLUMNS)).alias("missing_columns"),
        format_names(F.array_except("columns", F.lit(list(DUMP_COLUMNS)))).alias(
            "extra_columns"
        ),
        (F.size(_missing_columns(DUMP_COLUMNS)) == 0).alias("strict_ok"),
        (F.size(_missing_columns(ESSENTIAL_COLUMNS)) == 0).alias("lenient_ok"),
        "data_lines",
    )


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit("\t"), line), F.lit(rf"\t({_FIELD_PATTERN})"), 1
    )
    return F.when(~line.contains('"'), F.split(line, "\t")).when(
        line.rlike(_VALID_LINE_PATTERN), F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_lines(
    lines: DataFrame, *passthrough_columns: str, heads: DataFrame | None = None
) -> DataFrame:
    """Parse each non-empty data line into a `status` and the dump columns, valid only if `ok`.

    A line is rejected as `bad_header`, `bad_quote`, `too_many_fields` or `bad_id`, whichever
    applies first. Rejected lines keep their `line_text` so that they can be repaired. Passing each
    file's first line in `heads` avoids a full scan to find the headers.
    """
    file_schemas = _extract_headers(lines if heads is None else heads).select(
        "file_name",
        "header_id",
        F.size("columns").alias("column_count"),
        (F.size(_missing_columns(ESSENTIAL_COLUMNS)) > 0).alias("unusable"),
        (~F.array_contains("columns", "display")).alias(DISPLAY_ABSENT),
        F.transform(
            F.lit(list(DUMP_COLUMNS)),
            lambda name: F.array_position("columns", name).cast("int") - 1,
        ).alias("positions"),
    )
    lines_with_schema = skew_join(
        lines.filter(F.col("line_text") != ""), file_schemas, ["file_name"]
    )
    # Normalizing the fields as one array keeps the generated code small enough to compile.
    fields = F.transform(
        _split_fields(F.col("line_text")), lambda field: normalize_missing(field)
    )
    tokenized = lines_with_schema.filter("line_id != header_id").withColumn(
        "fields", fields
    )
    parsed = (
        tokenized.withColumns(
            {
                name: F.expr(f"get(fields, positions[{i}])")
                for i, name in enumerate(DUMP_COLUMNS)
            }
        )
        .withColumns({f"{name}_text": F.col(name) for name in ID_COLUMNS})
        .withColumns({name: parse_id(name) for name in ID_COLUMNS})
    )

    def is_bad_id(name: str) -> Column:
        return F.isnotnull(f"{name}_text") & F.isnull(name)

    status = (
        F.when(F.col("unusable"), "bad_header")
        .when(F.col("fields").isNull(), BAD_QUOTE)
        .when(F.size("fields") > F.col("column_count"), "too_many_fields")
        .when(is_bad_id("ufi") | is_bad_id("uni"), "bad_id")
        .otherwise(OK)
    )
    return parsed.withColumn("status", status).select(
        "line_id",
        "file_name",
        *passthrough_columns,
        "status",
        *DUMP_COLUMNS,
        DISPLAY_ABSENT,
        F.when(F.col("status") != OK, F.col("line_text")).alias("line_text"),
    )


def get_accepted_names(parsed: DataFrame) -> DataFrame:
    """Return the valid lines as a names table, with `line_no` giving the delivery order."""
    return parsed.filter(F.col("status") == OK).select(
        F.col("line_id").alias("line_no"), "file_name", *DUMP_COLUMNS, DISPLAY_ABSENT
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("status") != OK).select(
        "line_id", "file_name", "status", "line_text"
    )
