"""Schemas of the input tables and the master table."""

# The columns of a names dump, in their usual order.
DUMP_COLUMNS = (
    "rk",
    "ufi",
    "uni",
    "full_name",
    "nt",
    "lat_dd",
    "long_dd",
    "efctv_dt",
    "term_dt_f",
    "term_dt_n",
    "desig_cd",
    "fc",
    "cc_ft",
    "adm1",
    "name_rank",
    "lang_cd",
    "transl_cd",
    "script_cd",
    "display",
    "generic",
)
ID_COLUMNS = ("ufi", "uni")
TEXT_COLUMNS = tuple(name for name in DUMP_COLUMNS if name not in ID_COLUMNS)

# These columns are not required to build the master table.
OPTIONAL_COLUMNS = ("display", "rk", "fc", "efctv_dt", "term_dt_f", "term_dt_n")
ESSENTIAL_COLUMNS = tuple(name for name in DUMP_COLUMNS if name not in OPTIONAL_COLUMNS)

CHANGE_COLUMNS = ("change_id", "changed_at", "published_at", "op", *DUMP_COLUMNS)

COUNTRY_COLUMNS = ("country_code", "short_name", "full_name")
SUBDIVISION_CODE = "first_order_administrative_subdivision_code"
SUBDIVISION_COLUMNS = (
    "country_code",
    SUBDIVISION_CODE,
    "name",
    "genc_short_urn_based_identifier",
)

# Designations of first- to fourth-order divisions, and of divisions whose order is unknown.
LEVELS = ("ADM1", "ADM2", "ADM3", "ADM4", "ADMD")
ORDERED_LEVELS = LEVELS[:4]

MASTER_TYPES = {
    "country_code": "string",
    "country_name": "string",
    "country_full_name": "string",
    "administrative_level": "string",
    "administrative_name": "string",
    "adm1_code": "string",
    "latitude": "double",
    "longitude": "double",
    "unique_feature_id": "bigint",
    "unique_name_id": "bigint",
    "name_type": "string",
    "name_rank": "string",
    "language_code": "string",
    "transliteration_code": "string",
    "script_code": "string",
    "generic_term": "string",
}
MASTER_COLUMNS = tuple(MASTER_TYPES)
MASTER_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in MASTER_TYPES.items())
