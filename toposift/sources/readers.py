"""Readers for the names dump and the two code lists, as delimited text or as Parquet."""

import csv
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toposift.errors import MalformedDumpError, MissingColumnsError, MissingInputError
from toposift.functions.values import MISSING_MARKERS, nullify_missing_markers, parse_id
from toposift.schemas import (
    CHANGE_COLUMNS,
    COUNTRY_COLUMNS,
    DUMP_COLUMNS,
    ESSENTIAL_COLUMNS,
    ID_COLUMNS,
    SUBDIVISION_COLUMNS,
)
from toposift.sources.files import HadoopFileSystem
from toposift.sources.records import join_records, ends_in_quoted_field


def load(spark: SparkSession, path: str, format: str, **options) -> DataFrame:
    """Load a path, raising `MissingInputError` if no input is found."""
    if not HadoopFileSystem(spark, path).matches_any(path):
        raise MissingInputError(f"no input at {path}")
    try:
        return spark.read.load(path, format, **options)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise MissingInputError(f"no {format} files in {path}") from None
        raise


def is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_table(
    spark: SparkSession, path: str, separator: str = ",", multi_line: bool = False
) -> DataFrame:
    """Read Parquet if the path ends in `.parquet`, else delimited text with a header.

    Delimited fields are read as strings, preserving leading zeros in codes such as `01`.
    Mismatched headers across files raise an error.
    `multi_line` allows newlines in quoted fields but limits parallelism to one task per file.
    """
    if is_parquet(path):
        return load(spark, path, "parquet")
    csv_options = {"sep": separator, "escape": '"', "multiLine": multi_line}
    return load(spark, path, "csv", header=True, enforceSchema=False, **csv_options)


def require_columns(df: DataFrame, columns: Sequence[str], source: str) -> DataFrame:
    """Return `df`, or raise an error listing all missing columns. Header case is ignored."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")
    return df


def file_position() -> Column:
    """Build a sort key that orders scanned rows by file and line, computed without a shuffle."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )


def _file_filter(files: Sequence[str]) -> Column:
    """Build a predicate that prunes the file listing, so Spark never opens other files."""
    return F.col("_metadata.file_path").isin(files)


def _read_physical_lines(
    spark: SparkSession, path: str, files: Sequence[str] = ()
) -> DataFrame:
    lines = load(spark, path, "text", lineSep="\n")
    if files:
        lines = lines.filter(_file_filter(files))
    metadata_exprs = (
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
    )
    return lines.selectExpr(*metadata_exprs, "value AS text")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read tab-separated files into logical records with `join_records`, including headers."""
    return join_records(_read_physical_lines(spark, path))


def _find_files_with_quoted_newlines(spark: SparkSession, path: str) -> list[str]:
    """Find files where the CSV reader would split a field at a newline or carriage return."""
    unterminated_lines = load(spark, path, "text").filter(
        ends_in_quoted_field(F.col("value"))
    )
    return [
        file
        for (file,) in unterminated_lines.select("_metadata.file_path")
        .distinct()
        .collect()
    ]


def _is_header(text: str, columns: Sequence[str]) -> bool:
    """Check if `text` is the header for `columns`. Spark numbers blank or duplicate names."""
    fields = next(csv.reader([text.lower()], delimiter="\t"))
    return len(fields) == len(columns) and all(
        column.lower() in (field, f"{field or '_c'}{index}")
        for index, (field, column) in enumerate(zip(fields, columns))
    )


def _extract_headers(records: DataFrame) -> DataFrame:
    """Return the first non-empty record of each file."""
    first_records = records.filter("first_line = 1")
    if first_records.filter("text = ''").isEmpty():
        return first_records
    header_agg = F.min(F.struct("first_line", "text")).alias("header")
    return (
        records.filter("text != ''").groupBy("file").agg(header_agg).select("header.*")
    )


def _parse_records(
    records: DataFrame, raw_df: DataFrame, position: Column, path: str
) -> DataFrame:
    """Parse non-header records with the schema of `raw_df`, adding `position` as `_line_no`."""
    (header, last_line), *other_headers = (
        _extract_headers(records).groupBy("text").max("first_line").take(2)
    )
    if other_headers or not _is_header(header, raw_df.columns):
        raise MalformedDumpError(f"the files in {path} have different headers")
    fields = F.from_csv("text", raw_df.schema.toDDL(), {"sep": "\t", "escape": '"'})
    is_header = (F.col("first_line") <= last_line) & (F.col("text") == header)
    # The explode keeps Catalyst from re-parsing a record for each filter on one of its fields.
    exploded_fields = F.explode(F.array(fields))
    parsed_df = records.filter(~is_header & (F.col("text") != "")).withColumn(
        "fields", exploded_fields
    )
    return parsed_df.select("fields.*", position.alias("_line_no"))


def _read_dump(spark: SparkSession, path: str, multi_line: bool | None) -> DataFrame:
    """Read a dump, reassembling multiline records where needed and scanning other files as is."""
    raw_df = read_table(spark, path, "\t")
    if is_parquet(path) or multi_line is False or not raw_df.columns:
        return raw_df
    if multi_line:
        parsed_df = _parse_records(
            read_records(spark, path), raw_df, F.col("record_id"), path
        )
    elif multi_line_files := _find_files_with_quoted_newlines(spark, path):
        records = join_records(_read_physical_lines(spark, path, multi_line_files))
        position = F.expr("struct(file, 0L AS block, record_id AS row)")
        single_line_df = raw_df.filter(~_file_filter(multi_line_files)).withColumn(
            "_line_no", file_position()
        )
        parsed_df = single_line_df.union(
            _parse_records(records, raw_df, position, path)
        )
    else:
        return raw_df
    if "line_no" in raw_df.columns:
        return parsed_df.drop("_line_no")
    return parsed_df.withColumnRenamed("_line_no", "line_no")


def read_names(
    spark: SparkSession,
    path: str,
    *,
    required: Sequence[str] = ESSENTIAL_COLUMNS,
    markers: Sequence[str] = MISSING_MARKERS,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read a tab-separated names dump, selecting the dump columns by header name.

    `line_no` sorts the rows in file order and defaults to the file position if the input lacks it.
    Non-integer IDs become null. If `markers` is empty, text values are left unchanged.
    Quoted fields may contain newlines; only the affected files use the slower multiline parser.
    Set `multi_line` to True (all files) or False (none) to skip the scan that detects them.
    """
    raw_df = require_columns(_read_dump(spark, path, multi_line), required, path)
    dtypes = {name.lower(): dtype for name, dtype in raw_df.dtypes}
    line_no = F.col("line_no") if "line_no" in dtypes else file_position()
    names = raw_df.select(
        line_no.alias("line_no"), *[c for c in DUMP_COLUMNS if c in dtypes]
    )
    ids = {
        name: parse_id(name)
        for name in ("line_no", *ID_COLUMNS)
        if dtypes.get(name) == "string"
    }
    return nullify_missing_markers(names.withColumns(ids), markers)


def read_names_strict(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read a names dump that must have all 20 columns."""
    return read_names(spark, path, required=DUMP_COLUMNS, **options)


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet change feed, leaving its values unchanged."""
    return require_columns(load(spark, path, "parquet"), CHANGE_COLUMNS, path)


def _read_code_list(
    spark: SparkSession, path: str, columns: Sequence[str], markers: Sequence[str]
) -> DataFrame:
    raw_df = require_columns(read_table(spark, path, multi_line=True), columns, path)
    return nullify_missing_markers(raw_df.select(*columns), markers)


def read_countries(
    spark: SparkSession, path: str, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Read the list of country codes with their short and full names."""
    return _read_code_list(spark, path, COUNTRY_COLUMNS, markers)


def read_subdivisions(
    spark: SparkSession, path: str, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Read the list of first-order subdivision codes."""
    return _read_code_list(spark, path, SUBDIVISION_COLUMNS, markers)
