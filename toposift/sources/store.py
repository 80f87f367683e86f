"""A directory-based table store with atomic multi-table commits.

A job writes plain Parquet or CSV directories under a new release, then publishes a small manifest
that points to the current directory of every table. Readers use the latest manifest, so a job that
fails partway has no visible effect and can safely be rerun. Nothing is overwritten or deleted;
`Store.unused_folders` lists the directories that a retention policy may remove.
"""

import json
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from pathlib import PurePosixPath
from posixpath import dirname
from urllib.parse import unquote, unquote_plus
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from toposift.concurrency import run_concurrently
from toposift.errors import ConcurrentReleaseError, MissingInputError
from toposift.functions.values import null_as_zero
from toposift.operators.joins import force_shuffle_join, skew_join
from toposift.sources.files import HadoopFileSystem
from toposift.sources.scratch import materialize

FORMATS = ("parquet", "csv")

# A table's patches or additions are compacted when they would exceed this count.
MAX_PATCHES = 16

# Bucket count and maximum rows per file for new bucketed tables. Each bucket is a directory sorted
# by key, so a point lookup reads one file regardless of table size.
BUCKETS_SETTING = "spark.toposift.buckets"
DEFAULT_BUCKETS = 16
FILE_ROWS_SETTING = "spark.toposift.fileRows"
DEFAULT_FILE_ROWS = 250_000

# Lookups with more keys than this skip file pruning and scan the matching buckets in full.
MAX_SOUGHT_KEYS = 200_000

_MANIFESTS_DIR = "_manifests"
_KEY_RANGES_DIR = "_key_ranges/files"
_BUCKET_COLUMN = "key_bucket"
_PATCH_NO = "_patch_no"
_LAST_PATCH_NO = "_last_patch_no"
_TOMBSTONE = "_tombstone"

# These options preserve whitespace, quotes and line breaks through a CSV round trip.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = {"parquet": {}, "csv": _CSV_OPTIONS}
# An empty field is always null. Overriding `nullValue` keeps quoted empty strings non-null.
READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\uffff"},
}


@dataclass(frozen=True)
class Table:
    """A table's storage metadata. Additions append rows; patches replace rows by key."""

    folder: str
    format: str
    schema: str
    additions: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    bucket_by: str | None = None
    buckets: int = 1
    has_key_ranges: bool = False

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema))

    @property
    def folders(self) -> list[str]:
        return [self.folder, *self.additions, *self.patches]

    @property
    def base(self) -> "Table":
        return replace(self, key=[], patches=[])

    @property
    def bucket_key(self) -> Column:
        return F.col(self.bucket_by).cast(self.struct[self.bucket_by].dataType)

    @property
    def bucket(self) -> Column:
        return (
            F.pmod(F.hash(self.bucket_key), F.lit(self.buckets))
            if self.bucket_by
            else F.lit(0)
        )


@dataclass(frozen=True)
class BaseSubset:
    """A materialized copy of a table's base rows for a set of keys."""

    base: Table
    rows: DataFrame


class Snapshot:
    """A point-in-time view of a store's tables and job metadata (`notes`)."""

    def __init__(
        self, store: "Store", number: int, tables: dict[str, Table], notes: dict
    ):
        self.store = store
        self.number = number
        self.tables = tables
        self.notes = notes

    def path(self, name: str) -> str:
        return self.store.resolve(self._table(name).folder)

    def read(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally pruned to files that may contain the bucket keys in `near`."""
        table = self._table(name)
        paths = [
            self.store.resolve(folder) for folder in (table.folder, *table.additions)
        ]
        reader = self._reader(
            table, {_BUCKET_COLUMN: "integer"} if table.bucket_by else {}
        )
        bucket_filter = F.lit(True)
        if near is not None and table.bucket_by:
            buckets = near.select(table.bucket).distinct().collect()
            bucket_filter = F.col(_BUCKET_COLUMN).isin(
                [bucket for (bucket,) in buckets]
            )
            if table.has_key_ranges:
                reader = reader.option("basePath", paths[0])
                paths = self._files_near(table, near)
        df = reader.load(paths).filter(bucket_filter).drop(_BUCKET_COLUMN)
        if not table.patches:
            return df
        patches = self._patch_rows(table)
        # Prune patches only if the key determines the bucket. Otherwise a patch in any bucket may
        # have moved a row out of the selected buckets.
        if table.bucket_by in table.key:
            patches = patches.filter(bucket_filter)
        unchanged_df = skew_join(df, patches, table.key, "left_anti")
        patch_df = _get_latest_patch_rows(patches, table).filter(
            bucket_filter & ~F.col(_TOMBSTONE)
        )
        return unchanged_df.unionByName(patch_df.select(*df.columns)).select(
            *df.columns
        )

    def lookup(
        self, name: str, keys: DataFrame, subset: BaseSubset | None = None
    ) -> DataFrame:
        """Return the rows matching `keys`, which must include the bucket column if there is one.

        The base is filtered before the join with the patches, so broadcasting them never pays off.
        A `subset` covering the keys is read instead of the base, unless the base was rewritten.
        """

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return skew_join(df, keys, keys.columns, "left_semi").select(*df.columns)

        table = self._table(name)
        use_subset = subset is not None and subset.base == table.base
        base_df = filter_by_keys(
            subset.rows if use_subset else self._unpatched(name).read(name, near=keys)
        )
        if not table.patches:
            return base_df
        patches = self._patch_rows(table)
        patch_df = filter_by_keys(patches)
        # Unless the lookup uses only upsert key columns, any patch may have changed a row so that
        # it no longer matches.
        superseding_df = patch_df if set(keys.columns) <= set(table.key) else patches
        return _filter_superseded_rows(
            base_df, patch_df, force_shuffle_join(superseding_df), table
        )

    def excerpt(self, name: str, keys: DataFrame) -> BaseSubset:
        """Materialize the base rows matching `keys` for repeated lookups within those keys."""
        df = self._unpatched(name).lookup(name, keys)
        return BaseSubset(self._table(name).base, materialize(df, "excerpt"))

    def read_each(self, names: Sequence[str], by: str, schema: str) -> DataFrame:
        """Union tables written by `write_each`, restoring their partition values in column `by`."""
        names_by_parent = defaultdict(list)
        for name in names:
            names_by_parent[dirname(self.path(name))].append(name)
        df = self.store.spark.createDataFrame([], f"{by} string, {schema}").limit(0)
        for parent, table_names in names_by_parent.items():
            reader = self._reader(self.tables[table_names[0]], {by: "string"})
            paths = [self.path(name) for name in table_names]
            df = df.unionByName(reader.load(paths, basePath=parent))
        return df.withColumn(by, F.url_decode(by))

    def _table(self, name: str) -> Table:
        if name not in self.tables:
            raise MissingInputError(
                f"{self.store.root} holds no table {name}; build it first"
            )
        return self.tables[name]

    def _unpatched(self, name: str) -> "Snapshot":
        return Snapshot(
            self.store, self.number, {name: self._table(name).base}, self.notes
        )

    def _files_near(self, table: Table, near: DataFrame) -> list[str]:
        """Return the base files whose min/max key range contains a key from `near`."""
        folder = self.store.resolve(table.folder)
        keys_df = near.select(table.bucket, table.bucket_key).dropna().distinct()
        keys = sorted(map(tuple, keys_df.limit(MAX_SOUGHT_KEYS + 1).collect()))
        if len(keys) > MAX_SOUGHT_KEYS:
            return [folder]
        key_ranges = self.store.spark.read.parquet(
            f"{folder}/{_KEY_RANGES_DIR}"
        ).dropna()
        return [
            f"{folder}/{_BUCKET_COLUMN}={bucket}/{file}"
            for bucket, file, min_key, max_key in key_ranges.toLocalIterator()
            if bisect_left(keys, (bucket, min_key))
            < bisect_right(keys, (bucket, max_key))
        ]

    def _reader(
        self, table: Table, extra: dict[str, str] | None = None
    ) -> DataFrameReader:
        schema = table.struct
        for name, data_type in (extra or {}).items():
            schema.add(name, data_type)
        reader = self.store.spark.read.format(table.format).schema(schema)
        return reader.options(**READ_OPTIONS[table.format])

    def _patch_rows(self, table: Table) -> DataFrame:
        metadata_columns = {
            _TOMBSTONE: "boolean",
            _PATCH_NO: "integer",
            _BUCKET_COLUMN: "integer",
        }
        reader = self._reader(table, metadata_columns)
        return reader.load([self.store.resolve(folder) for folder in table.patches])


def _filter_superseded_rows(
    base_df: DataFrame, patch_df: DataFrame, patches: DataFrame, table: Table
) -> DataFrame:
    """Union `base_df` and `patch_df`, dropping tombstones and rows superseded in `patches`."""
    patch_df = patch_df.filter(~F.col(_TOMBSTONE))
    if len(table.patches) == 1:
        unchanged_df = skew_join(base_df, patches, table.key, "left_anti")
        return patch_df.select(*base_df.columns).unionByName(unchanged_df)
    # Treat the base as patch 0 so a single join resolves the base and all patches.
    versions = base_df.withColumn(_PATCH_NO, F.lit(0)).union(
        patch_df.select(*base_df.columns, _PATCH_NO)
    )
    latest_patch_nos = patches.groupBy(*table.key).agg(
        F.max(_PATCH_NO).alias(_LAST_PATCH_NO)
    )
    joined_df = skew_join(versions, latest_patch_nos, table.key, "left")
    return joined_df.filter(F.col(_PATCH_NO) == null_as_zero(_LAST_PATCH_NO)).select(
        *base_df.columns
    )


def _get_latest_patch_rows(patches: DataFrame, table: Table) -> DataFrame:
    """Return each key's rows from the latest patch that contains it."""
    if len(table.patches) == 1:
        return patches
    latest_patch_nos = force_shuffle_join(
        patches.groupBy(*table.key).agg(F.max(_PATCH_NO).alias(_PATCH_NO))
    )
    return skew_join(
        patches, latest_patch_nos, [*table.key, _PATCH_NO], "left_semi"
    ).select(*patches.columns)


def _explode_lists(df: DataFrame, array_column: str | None) -> DataFrame:
    return df.withColumn(array_column, F.explode(array_column)) if array_column else df


def _count_additions_to_skip(additions: Sequence[str]) -> int:
    """Return how many of the oldest additions to exclude from compaction.

    An addition is skipped if it spans more releases than all later ones combined, which limits
    write amplification.
    """
    release_nos = [int(folder.split("-")[1]) for folder in additions]
    spans = [end - start for start, end in zip([0, *release_nos], release_nos)]
    candidates = (
        i
        for i in range(len(release_nos) - 2)
        if spans[i] <= release_nos[-1] - release_nos[i]
    )
    return next(candidates, len(release_nos) - 2)


class Release(Snapshot):
    """An uncommitted version of a store. It can read its own writes before they are published."""

    def __init__(
        self, store: "Store", number: int, tables: dict[str, Table], notes: dict
    ):
        super().__init__(store, number, tables, notes)
        self.folder = f"release-{number:08d}-{uuid4().hex[:8]}"

    def write(
        self,
        name: str,
        df: DataFrame,
        format: str = "parquet",
        bucket_by: str | None = None,
        unfold: str | None = None,
    ) -> None:
        """Create or replace a table.

        `bucket_by` buckets the table for lookups on that column. `unfold` names an array column
        to explode, which is deferred until after the shuffle and sort.
        """
        table = Table(
            f"{self.folder}/{name}", format, _explode_lists(df, unfold).schema.json()
        )
        if bucket_by:
            table = self._save_by_key(
                name, df, replace(table, bucket_by=bucket_by), unfold
            )
        else:
            self._save(name, _explode_lists(df, unfold), format)
        self.tables[name] = table

    def write_all(
        self, tables: Mapping[str, DataFrame], format: str = "parquet"
    ) -> None:
        writes = [partial(self.write, name, df, format) for name, df in tables.items()]
        run_concurrently(self.store.spark, *writes)

    def write_each(
        self,
        df: DataFrame,
        by: str,
        sort_columns: Sequence[Column],
        prefix: str = "",
        format: str = "parquet",
    ) -> None:
        """Write one sorted table per value of `by` in a single pass, named `prefix` + value.

        The values become directory names, so they must not contain % or +. Range partitioning
        spreads a large table over several files while preserving the sort order across them.
        """
        if not self.store.files.takes_unicode_names():
            df = df.withColumn(by, F.url_encode(by))
        parent = self._save(
            prefix.rstrip("/") or f"by_{by}", df.orderBy(by, *sort_columns), format, by
        )
        schema = df.drop(by).schema.json()
        for child in self.store.files.children(self.store.resolve(parent)):
            column, _, escaped_value = child.partition("=")
            if column == by:
                name = prefix + unquote_plus(unquote(escaped_value))
                self.tables[name] = Table(f"{parent}/{child}", format, schema)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table. The table must be unbucketed and never upserted into."""
        if name not in self.tables:
            self.write(name, df)
            return
        table = self.tables[name]
        if len(table.additions) >= MAX_PATCHES:
            skip_count = _count_additions_to_skip(table.additions)
            recent_paths = [
                self.store.resolve(folder) for folder in table.additions[skip_count:]
            ]
            compacted_folder = self._save(
                f"{name}.folded", self._reader(table).load(recent_paths), table.format
            )
            table = replace(
                table, additions=[*table.additions[:skip_count], compacted_folder]
            )
        folder = self._save(
            f"{name}.added", df.select(*table.struct.names), table.format
        )
        self.tables[name] = replace(table, additions=[*table.additions, folder])

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        touched: DataFrame | None = None,
        bucket_by: str | None = None,
    ) -> None:
        """Replace all rows for the keys in `df`, writing only the new rows as a patch.

        Keys in `touched` but not in `df` are deleted. If the table does not exist, it is created
        using `bucket_by`.
        """
        if name not in self.tables:
            self.write(name, df, bucket_by=bucket_by)
            return
        if len(self.tables[name].patches) >= MAX_PATCHES:
            self._fold_patches(name)
        table = replace(self.tables[name], key=list(key))
        patch_df = df.select(*table.struct.names, F.lit(False).alias(_TOMBSTONE))
        if touched is not None:
            tombstones = touched.select(*key, F.lit(True).alias(_TOMBSTONE))
            patch_df = patch_df.unionByName(tombstones, allowMissingColumns=True)
        metadata_columns = {_PATCH_NO: F.lit(self.number), _BUCKET_COLUMN: table.bucket}
        folder = self._save(
            f"{name}.patch", patch_df.withColumns(metadata_columns), table.format
        )
        self.tables[name] = replace(table, patches=[*table.patches, folder])

    def upserted(self, name: str) -> DataFrame:
        """Return only the rows written by the last `upsert` into an already existing table."""
        table = self._table(name)
        patch_df = self._patch_rows(replace(table, patches=[table.patches[-1]]))
        return patch_df.filter(~F.col(_TOMBSTONE)).select(*table.struct.names)

    def retire(self, *names: str) -> None:
        """Drop the given tables, if they exist, from this and later releases."""
        for name in names:
            self.tables.pop(name, None)

    def _fold_patches(self, name: str) -> None:
        """Compact all patches into one, or into a new base if that costs no more than rereads.

        Every batch reads the patches, so they would be read MAX_PATCHES times before the next
        compaction.
        """
        table = self.tables[name]
        base_size, *patch_sizes = (
            self.store.files.size(self.store.resolve(folder))
            for folder in table.folders
        )
        if MAX_PATCHES * sum(patch_sizes) >= base_size:
            self.write(name, self.read(name), table.format, table.bucket_by)
        else:
            latest_df = _get_latest_patch_rows(self._patch_rows(table), table).orderBy(
                _BUCKET_COLUMN, *table.key
            )
            compacted_folder = self._save(f"{name}.folded", latest_df, table.format)
            self.tables[name] = replace(table, patches=[compacted_folder])

    def _save_by_key(
        self, name: str, df: DataFrame, table: Table, unfold: str | None
    ) -> Table:
        """Write sorted buckets, plus per-file key ranges if they average more than two files."""
        conf = self.store.spark.conf
        folder = self.store.resolve(table.folder)
        table = replace(
            table, buckets=int(conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        )
        # The row hash acts as a salt that spreads a hot key over several tasks.
        sort_columns = _BUCKET_COLUMN, table.bucket_by, F.xxhash64(*df.columns)
        sorted_df = df.withColumn(_BUCKET_COLUMN, table.bucket).orderBy(*sort_columns)
        if unfold:
            # Exploding preserves the order, but Spark cannot tell and would re-sort by bucket only.
            sorted_df = _explode_lists(sorted_df, unfold).sortWithinPartitions(
                _BUCKET_COLUMN, table.bucket_by
            )
        max_file_rows = conf.get(FILE_ROWS_SETTING, str(DEFAULT_FILE_ROWS))
        self._save(
            name,
            sorted_df,
            table.format,
            _BUCKET_COLUMN,
            maxRecordsPerFile=max_file_rows,
        )

        written_df = self._reader(table, {_BUCKET_COLUMN: "integer"}).load(folder)
        if len(written_df.inputFiles()) <= 2 * table.buckets:
            return table
        keys = written_df.selectExpr(
            _BUCKET_COLUMN, "_metadata.file_name", f"`{table.bucket_by}` AS key"
        )
        if unfold:
            # Spark uses a sort aggregate for min/max on strings, so deduplicate the keys first.
            # Catalyst would optimize away a plain `distinct` here.
            keys = keys.groupBy(*keys.columns).count().filter("count > 0")
        min_max = F.min("key").alias("least"), F.max("key").alias("greatest")
        key_ranges = keys.groupBy(_BUCKET_COLUMN, "file_name").agg(*min_max)
        key_ranges.write.parquet(f"{folder}/{_KEY_RANGES_DIR}")
        return replace(table, has_key_ranges=True)

    def _save(
        self,
        name: str,
        df: DataFrame,
        format: str,
        by: str | None = None,
        **options: str,
    ) -> str:
        folder = f"{self.folder}/{name}"
        writer = df.write.options(**WRITE_OPTIONS[format], **options)
        writer.save(self.store.resolve(folder), format, partitionBy=by)
        return folder


class Store:
    """A directory of named tables that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.files = HadoopFileSystem(spark, self.root)

    def resolve(self, folder: str) -> str:
        return f"{self.root}/{folder}"

    def current(self) -> Snapshot:
        latest_number = self._last_number()
        if not latest_number:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(self.files.read_text(self._manifest(latest_number)))
        tables = {name: Table(**entry) for name, entry in manifest["tables"].items()}
        return Snapshot(self, manifest["number"], tables, manifest["notes"])

    def read(self, name: str) -> DataFrame:
        return self.current().read(name)

    @contextmanager
    def release(self, fresh: bool = False) -> Iterator[Release]:
        """Open a release and publish it if the block succeeds. A `fresh` release starts empty."""
        snapshot = self.current()
        tables, notes = ({}, {}) if fresh else (snapshot.tables, snapshot.notes)
        release = Release(self, snapshot.number + 1, tables, notes)
        yield release
        self._publish(release)

    def compact(self) -> None:
        """Rewrite each table with additions or patches as one directory and publish the result."""
        with self.release() as release:
            for name, table in list(release.tables.items()):
                if len(table.folders) > 1:
                    release.write(
                        name, release.read(name), table.format, table.bucket_by
                    )

    def unused_folders(self) -> list[str]:
        """List unreferenced release, table and export directories (superseded or unpublished)."""
        referenced = {
            folder
            for table in self.current().tables.values()
            for folder in table.folders
        }
        ancestors = {
            str(parent)
            for folder in referenced
            for parent in PurePosixPath(folder).parents
        }

        def find_unused(folder: str) -> Iterator[str]:
            if folder in ancestors:
                for child in self.files.children(self.resolve(folder)):
                    if not child.startswith(("_", ".")):
                        yield from find_unused(f"{folder}/{child}")
            elif folder not in referenced:
                yield self.resolve(folder)

        releases = [
            name
            for name in self.files.children(self.root)
            if name.startswith("release-")
        ]
        return [folder for release in releases for folder in find_unused(release)]

    def _manifest(self, number: int) -> str:
        return self.resolve(f"{_MANIFESTS_DIR}/{number:08d}.json")

    def _last_number(self) -> int:
        """Find the latest manifest number by exponential search, relying on gapless numbering."""

        def is_missing(number: int) -> bool:
            return not self.files.exists(self._manifest(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _publish(self, release: Release) -> None:
        tables = {name: asdict(table) for name, table in sorted(release.tables.items())}
        manifest = {"number": release.number, "notes": release.notes, "tables": tables}
        staging_path = self.resolve(f"{_MANIFESTS_DIR}/{release.folder}.draft")
        self.files.create_text(
            staging_path, json.dumps(manifest, indent=1, ensure_ascii=False)
        )
        if not self.files.rename(staging_path, self._manifest(release.number)):
            raise ConcurrentReleaseError(
                f"release {release.number} of {self.root} already exists"
            )
