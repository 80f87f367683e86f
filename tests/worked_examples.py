"""Small synthetic input tables and hand-computed expected results for the built-in queries."""

from typing import NamedTuple

from tests.support import make_dump, utc_timestamp, name


class ExampleCase(NamedTuple):
    tables: dict
    columns: str
    rows: list[tuple]


def january_timestamp(day: int, time: str = "00:00"):
    return utc_timestamp(f"2025-01-{day:02d} {time}")


def make_change(
    change_id: int, changed_day: int, op: str | None, published_at=None, **values
) -> dict:
    timestamps = {
        "changed_at": january_timestamp(changed_day),
        "published_at": published_at or january_timestamp(changed_day),
    }
    return {"change_id": change_id, "op": op, **timestamps, **values}


def at(ufi: int, latitude: float, longitude: float, **values) -> dict:
    return name(
        ufi, f"Place {ufi}", lat_dd=str(latitude), long_dd=str(longitude), **values
    )


COUNTRIES = [("AAA", "Guinea", None), ("BBB", "Zedland", None), ("BBB", "Bland", None)]

LOOKUP_TABLES = {
    "country_codes": COUNTRIES,
    "subdivision_codes": [
        ("AAA", "AA-01", "North", None),
        ("BBB", "BB-01", "Coast", None),
    ],
    "admin_names": make_dump(
        name(1, "Old Town"),
        name(2, "Éire", desig_cd="ADM2H"),
        name(3, "Golden", cc_ft="BBB"),
        name(4, "Nowhere", cc_ft="ZZZ"),
    ),
    "division_requests": [
        *[(1, january_timestamp(1), 7, "aaa", "adm2", None)] * 2,
        (2, january_timestamp(1), 7, "AAA", "ADM2", ""),
        (3, january_timestamp(1), 7, "bbb", "", None),
        (4, january_timestamp(1), 7, " AAA", None, None),
        (5, january_timestamp(1), 7, None, None, "OLD"),
        (6, january_timestamp(1), 7, "none", None, "[a"),
        (7, january_timestamp(2), 7, None, None, "eire"),
        (8, january_timestamp(3), None, "", "", "eire"),
        (9, january_timestamp(1), 7, None, None, "where$"),
        (10, january_timestamp(1), 7, None, None, None),
    ],
    "country_requests": [
        (1, january_timestamp(1), 7, "Guinee"),
        (2, january_timestamp(1), 7, "guínea!"),
        (3, january_timestamp(1), 7, "Guinea"),
        (4, january_timestamp(1), 7, "Atlantis"),
        (5, january_timestamp(1), 7, " land"),
    ],
}

CHANGE_FEED_TABLES = {
    "admin_names": make_dump(
        name(1, "Best", uni=11),
        name(1, "Second", uni=12, nt="V", adm1="AA-01"),
        name(2, "Only", uni=21),
        name(3, "Same", uni=31),
        name(3, "Again", uni=31, nt="V"),
    ),
    "name_changes": [
        *[make_change(1, 1, "delete", january_timestamp(2), uni=11)] * 2,
        make_change(2, 1, "delete", january_timestamp(2, "00:00:01"), uni=21),
        make_change(3, 2, "update", **name(3, "Fleeting", uni=31)),
        make_change(4, 2, "update", **name(3, "Same", uni=31, lat_dd="10.0")),
        make_change(5, 3, "insert", **name(2, "Only", uni=21)),
        make_change(6, 4, "update", **name(4, "NA", uni=21)),
        make_change(7, 4, "Update", **name(1, "Ignored", uni=12)),
        make_change(8, 4, "delete"),
    ],
}

VARIANT_TABLES = {
    "admin_names": make_dump(
        name(1, "Tied first", lang_cd="tur", display="1, 07,7,Y"),
        name(1, "Tied second", lang_cd="spa", generic="District", lat_dd="+10.0"),
        name(1, "Variant", nt="V", lang_cd="spa", cc_ft="BBB", long_dd="21"),
        name(2, "Turkish", lang_cd="tur", efctv_dt="2000-01-01"),
        name(2, "Spanish", lang_cd="spa", term_dt_n="2000-01-01"),
        name(3, "NA", display="N"),
        name(3, "Hidden", display="N", name_rank="2", uni=106),
        name(4, "Lost", lat_dd="1,5"),
        name(5, "Parish", desig_cd="adm2", display=None),
        name(None, "Orphan", uni=99, generic="NULL"),
        name(None, "Orphan", uni=99),
    )
}

CODE_TABLES = {
    "country_codes": [*COUNTRIES, ("CCC", "NA", None), ("DDD", "Emptia", None)],
    "subdivision_codes": [
        ("AAA", "AA-000", "General", None),
        ("AAA", "AA-01", "São-Tomé", None),
        ("AAA", "AA-01", "Other", None),
        ("AAA", "AA-02", "South", None),
        ("EEE", "EE-01", None, None),
    ],
    "admin_names": make_dump(
        name(1, "SAO TOME", desig_cd="ADM1", adm1="AA-01"),
        name(2, "Sud", desig_cd="ADM1", adm1="AA-02"),
        name(3, "Lake", adm1="AA-01"),
        name(4, "Läke", adm1="AA-01", nt="V"),
        name(5, "Lake", adm1="AA-01", desig_cd="ADM3"),
        name(6, "Lake", adm1="AA-000"),
        name(7, " lake", cc_ft="BBB, AAA,,BBB", adm1="BB-09"),
        name(8, "?!", cc_ft=None),
    ),
}

LEVEL_TABLES = {
    "admin_names": make_dump(
        at(1, 1, 179, desig_cd="ADM1", adm1="A"),
        at(2, 1, -179.5, adm1="A"),
        at(3, 1, 178, adm1="A"),
        at(4, 1, -179.5, adm1="A"),
        at(5, 1, 179.9, desig_cd="ADM4", adm1="A"),
        at(6, 1, 179.9, desig_cd="ADM3", adm1="B"),
        at(7, 0, 0, desig_cd="ADM3", adm1="A"),
    ),
    "locality_names": make_dump(
        at(20, 2, -179.5), at(21, 2, 178, cc_ft="BBB"), at(22, 0, 0), at(3, 1, 1)
    ),
}

OUTLIER_TABLES = {
    "admin_names": make_dump(
        *[at(ufi, 10, 20) for ufi in range(10)],
        at(10, -10, 20),
        at(11, 0, 0),
        at(12, 10, 200),
        at(13, 11, 20),
        at(14, -60, 20, cc_ft="BBB"),
    )
}

ORDERING_TABLES = {
    "country_codes": [
        ("AAA", "Old-Land", None),
        ("BBB", "OldLand ", None),
        ("BBB", "?", None),
    ],
    "admin_names": make_dump(
        name(1, "alpha"),
        name(2, "Zeta"),
        name(3, None),
        name(4, "Beta", desig_cd="ADM1H", cc_ft="BBB"),
        name(5, "Alpha", desig_cd="ADM1", cc_ft="ZZZ"),
    ),
}

WORD_TABLES = {
    "admin_names": make_dump(
        name(1, "Ló-Lo", lang_cd="spa"),
        name(1, "lo a", lang_cd="spa", nt="V"),
        name(2, "Lo", lang_cd="nan", desig_cd="ADM3"),
        name(3, "?!", lang_cd="spa"),
        name(4, "Lo", lang_cd="eng", desig_cd="PRSH"),
    )
}
