"""Per-country exports and the full refresh from raw inputs.

There is at most one export per row of the country list, so their names fit in a manifest.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toposift.operators.master import master_sort_order, with_export_name
from toposift.plans.division_report import (
    MASTER_TABLE,
    add_division_report,
    read_report,
)
from toposift.profiles import STRICT, Profile
from toposift.schemas import MASTER_COLUMNS, MASTER_SCHEMA
from toposift.sources.scratch import materialize
from toposift.sources.store import Release, Snapshot, Store

EXPORTS_PREFIX = "exports/"


def _list_export_tables(snapshot: Snapshot) -> list[str]:
    return [name for name in snapshot.tables if name.startswith(EXPORTS_PREFIX)]


def _read_export_rows(snapshot: Snapshot) -> DataFrame:
    return snapshot.read_each(
        _list_export_tables(snapshot), "export_name", MASTER_SCHEMA
    )


def read_exports(spark: SparkSession, root: str) -> DataFrame:
    """Read all current exports into one DataFrame with a leading `export_name` column."""
    return _read_export_rows(Store(spark, root).current())


def _add_exports(release: Release, df: DataFrame, format: str) -> None:
    release.write_each(df, "export_name", master_sort_order(), EXPORTS_PREFIX, format)


def write_by_country(master: DataFrame, root: str, format: str = "parquet") -> None:
    """Publish one table per export name in a single pass, replacing all existing exports.

    Countries whose names differ only in punctuation share an export; no rows are dropped.
    """
    with Store(master.sparkSession, root).release() as release:
        release.retire(*_list_export_tables(release))
        _add_exports(release, with_export_name(master), format)


def run_country_exports(
    spark: SparkSession, report: str, output: str, format: str = "parquet"
) -> None:
    """Split a stored report's master table into per-country exports."""
    write_by_country(read_report(spark, report), output, format)


def _compute_fingerprints(df: DataFrame, output_col: str) -> DataFrame:
    """Compute an order-independent fingerprint per export: its row count and row digest sums."""
    digest = F.sha2(F.to_json(F.struct(*MASTER_COLUMNS)), 256)
    digest_sums = [
        F.sum(F.conv(F.substring("digest", start, 16), 16, 10).cast("decimal(28, 0)"))
        for start in (1, 17)
    ]
    fingerprint = F.struct(F.count("*").alias("rows"), *digest_sums).alias(output_col)
    return df.withColumn("digest", digest).groupBy("export_name").agg(fingerprint)


def compare_exports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare old and new exports, returning `outcome` and `rows_before` per `export_name`."""
    outcome = (
        F.when(F.isnull("old"), "created")
        .when(F.isnull("new"), "removed")
        .when(F.col("old") == F.col("new"), "kept")
        .otherwise("rewritten")
    )
    joined = _compute_fingerprints(old, "old").join(
        _compute_fingerprints(new, "new"), "export_name", "full"
    )
    rows_before = F.col("old.rows").alias("rows_before")
    return joined.select("export_name", outcome.alias("outcome"), rows_before)


def refresh_exports(master: DataFrame, root: str, format: str = "parquet") -> DataFrame:
    """Incrementally refresh the exports from a new master, writing only those that changed.

    Returns each export's `outcome` (`created`, `removed`, `rewritten` or `kept`) and its stored
    row counts before and after the refresh.
    """
    spark = master.sparkSession
    rows = with_export_name(master)
    with Store(spark, root).release() as release:
        outcomes = materialize(
            compare_exports(_read_export_rows(release), rows), "outcomes"
        )
        changed_exports = [
            row.export_name for row in outcomes.filter("outcome != 'kept'").collect()
        ]
        release.retire(*[EXPORTS_PREFIX + name for name in changed_exports])
        _add_exports(
            release, rows.filter(F.col("export_name").isin(changed_exports)), format
        )

    new_counts = (
        read_exports(spark, root)
        .groupBy("export_name")
        .agg(F.count("*").alias("rows_after"))
    )
    return outcomes.join(new_counts, "export_name", "left").fillna(0)


def run_full_refresh(
    spark: SparkSession,
    names_path: str,
    countries_path: str,
    output: str,
    profile: Profile = STRICT,
    format: str = "parquet",
    multi_line: bool | None = None,
) -> dict:
    """Rebuild the report, split its master into exports and publish both atomically.

    A successful run replaces all previous output; a failed run publishes nothing.
    """
    with Store(spark, output).release(fresh=True) as release:
        paths = names_path, countries_path
        metrics = add_division_report(release, *paths, profile, format, multi_line)
        _add_exports(release, with_export_name(release.read(MASTER_TABLE)), format)
    return metrics


def build_table_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Count the rows and distinct features in every report table and export under `root`."""
    snapshot = Store(spark, root).current()
    row_count = F.count("*").alias("row_count")
    feature_count = F.count_distinct("unique_feature_id").alias("features")
    inventory = (
        _read_export_rows(snapshot)
        .groupBy(F.lit("export").alias("kind"), F.col("export_name").alias("dataset"))
        .agg(row_count, feature_count)
    )
    for name in snapshot.tables.keys() - _list_export_tables(snapshot):
        table = snapshot.read(name)
        counts = (
            [row_count, feature_count]
            if "unique_feature_id" in table.columns
            else [row_count]
        )
        entry = table.agg(
            F.lit("report").alias("kind"), F.lit(name).alias("dataset"), *counts
        )
        inventory = inventory.unionByName(entry, allowMissingColumns=True)
    return inventory
