"""Raw tables from an input folder and the derived tables shared by most queries."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from toposift.functions.values import nullify_missing_markers
from toposift.operators.master import attach_countries
from toposift.operators.names import (
    select_administrative_names,
    coalesce_best_name,
    combine_gazetteer,
    select_usable_names,
)
from toposift.operators.subdivisions import build_subdivisions
from toposift.plans.division_report import write_master
from toposift.profiles import LENIENT, Profile
from toposift.sources import readers
from toposift.sources.scratch import scratch_path
from toposift.sources.store import Store


@dataclass
class QueryInputs:
    """Query inputs read from a folder of named Parquet tables, such as `admin_names.parquet`.

    Queries that run a job publish to a new folder in the session's shared scratch space and
    read their results back from it.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        return readers.read_table(self.spark, self.path(name))

    @cached_property
    def stored_names(self) -> DataFrame:
        """The administrative names dump with missing-value markers preserved."""
        return readers.read_names(self.spark, self.path("admin_names"), markers=())

    @cached_property
    def names(self) -> DataFrame:
        return nullify_missing_markers(self.stored_names)

    @cached_property
    def candidates(self) -> DataFrame:
        return select_usable_names(select_administrative_names(self.stored_names))

    @cached_property
    def divisions(self) -> DataFrame:
        return coalesce_best_name(self.candidates)

    @cached_property
    def master(self) -> DataFrame:
        return attach_countries(self.divisions, self.countries)

    @cached_property
    def gazetteer(self) -> DataFrame:
        localities = readers.read_names(self.spark, self.path("locality_names"))
        return combine_gazetteer(self.divisions, localities)

    @cached_property
    def countries(self) -> DataFrame:
        return readers.read_countries(self.spark, self.path("country_codes"))

    @cached_property
    def codes(self) -> DataFrame:
        return readers.read_subdivisions(self.spark, self.path("subdivision_codes"))

    @cached_property
    def subdivisions(self) -> DataFrame:
        return build_subdivisions(self.codes, self.countries)

    def new_output(self) -> str:
        return scratch_path(self.spark, "output")

    def store_master(self, profile: Profile = LENIENT) -> str:
        """Publish a master table and return its output folder."""
        candidates = select_usable_names(
            select_administrative_names(self.stored_names), profile
        )
        report_path = self.new_output()
        write_master(
            attach_countries(coalesce_best_name(candidates), self.countries),
            report_path,
        )
        return report_path

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Publish one table and read it back."""
        store = Store(self.spark, self.new_output())
        with store.release() as release:
            release.write(name, df)
        return store.read(name)
