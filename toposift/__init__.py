"""Build, audit and query gazetteers of administrative divisions with Spark."""

from toposift.operators.master import build_divisions, build_divisions_strict
from toposift.operators.subdivisions import build_subdivisions
from toposift.profiles import LENIENT, STRICT, Profile
from toposift.sources.readers import read_countries, read_names, read_subdivisions
from toposift.sources.store import Store

__all__ = [
    "LENIENT",
    "STRICT",
    "Profile",
    "Store",
    "build_divisions",
    "build_divisions_strict",
    "build_subdivisions",
    "read_countries",
    "read_names",
    "read_subdivisions",
]
