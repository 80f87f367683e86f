"""Small synthetic raw tables made up mostly of edge-case values.

The data is skewed: one feature, one name id, one caller and one position each account for about a
third of the rows in their tables.
"""

from datetime import timedelta
from random import Random

from tests.support import utc_timestamp
from toposift.schemas import DUMP_COLUMNS

NAMES = [
    *(
        "Alpha",
        "alpha",
        " Alpha ",
        "Álpha",
        "A\u0301lpha",
        "Alpha-Beta",
        "Alpha Beta",
        "Alfa",
    ),
    *(
        "St. Gamma",
        "Stone Gamma",
        "Gamma (old)",
        'The "Delta"',
        "Delta,\tEast",
        "Évora 12",
    ),
    *(
        "Long Valley District",
        "Long Valleys District",
        "Long Valley Districts",
        "Long Long",
    ),
    *(
        "Ново",
        "ΟΔΟΣ",
        "𠊉𠂬𠍴",
        "𠊉𠂬",
        "x",
        "--",
        "None",
        "Nan",
        "",
        None,
        "wide " * 90 + "end",
    ),
]
COUNTRIES = ["AAA"] * 6 + [
    "BBB",
    "BBB",
    "CCC",
    "DDD",
    "EEE",
    "aaa",
    "AAA, BBB,,AAA",
    "NA",
    None,
]
LEVELS = ["ADM1", "ADM2", "ADM2", "ADM2", "ADM3", "ADM3", "ADM4", "ADMD"] * 2 + [
    *("ADM2H", "ADM2h", "ADM2 ", "ADM3.x", "adm2", "ADM5", "N/A", None)
]
DATES = [None] * 6 + [
    *(
        "1980-01-01",
        "1999-12-31",
        "2000-01-01",
        "2000-01-02",
        "2020-01-01",
        "0001-01-01",
    ),
    *(
        "9999-12-31",
        "1582-10-10",
        "0000-01-01",
        "2001-02-29",
        "2000-1-1",
        " 2000-01-01",
        "NULL",
    ),
]
CENTRES = [
    (10.0, 20.0),
    (10.0, 20.0),
    (10.3, 20.1),
    (-16.0, 180.0),
    (89.99, 0.0),
    (-40.0, -70.0),
]
EDGE_CASE_POSITIONS = [
    *(
        ("0", "0"),
        ("-0.0", "0"),
        ("0", "5"),
        ("90", "180"),
        ("-90", "-180"),
        ("95", "20"),
    ),
    *(
        ("inf", "1"),
        ("1e1", "+20.0"),
        (" 10 ", "20."),
        ("1,5", "2"),
        ("1d", "2"),
        ("NaN", "2"),
    ),
    *((None, "2"), ("20.01", "10.01"), ("-10.01", "20.01")),
]
PATTERNS = [None] * 4 + [
    *(
        "",
        "alpha",
        "ALPHA$",
        "^ ?alpha",
        "St.",
        "(old",
        "[old",
        "(old)",
        r"\(old\)",
        r"\d+",
        ".",
    ),
    *(
        "évora|gamma",
        "alpha|beta",
        "l[aeo]+n?g",
        "valleys? d",
        "нов",
        "𠂬",
        "a|",
        "zzz",
        " ",
    ),
]
QUERIES = [
    *(
        "aaa",
        " AAA\t",
        "bbb",
        "ccc",
        "zzz",
        "fff",
        "guinea",
        "^guinea$",
        "isles",
        "emptia",
        "a",
    ),
    *("guinae", "old cote", "guinea bisau"),
    *("côte", "cote", "old|bissau", "(east", "???", r"\d", ".", "", "\u00a0 ", None),
]

COUNTRY_CODES = [
    ("AAA", "Guinea", "Republic of Guinea"),
    ("BBB", "Guinea-Bissau", "Republic of Guinea-Bissau"),
    ("BBB", "Guinea-Bissau", "Republic of Guinea-Bissau"),
    ("CCC", "Côte d'Or .", None),
    ("CCC", "Old Côte", 'The "Old" Coast'),
    ("DDD", "Guinea/Bissau", "Union of Guinea"),
    ("EEE", None, "Kingdom of the Isles"),
    ("FFF", "Emptia", "State of Emptia"),
    ("NA", "???", "Zone Pending a Name"),
]
SUBDIVISION_CODES = [
    ("AAA", "AA-000", "Guinea (general)", None),
    ("AAA", "AA-01", "ALPHA", "urn:1"),
    ("AAA", "AA-01", "ALPHA", "urn:1"),
    ("AAA", "AA-1000", "Alfa", "urn:2"),
    ("AAA", None, "No Code", ""),
    ("BBB", "BB-01", None, "urn:3"),
    ("CCC", "CC-01 ", "Padded", "urn:4"),
    ("EEE", "EE-000", "Isles (general)", None),
    ("ZZZ", "ZZ-01", "Orphan", "urn:5"),
    (None, "NN-01", "Nowhere", "N/A"),
]


def _random_position(rng: Random) -> tuple[str | None, str | None]:
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_POSITIONS)
    if rng.random() < 0.33:
        return "10.01", "20.01"
    latitude, longitude = (coord + rng.gauss(0, 0.02) for coord in rng.choice(CENTRES))
    return f"{min(latitude, 90):.4f}", f"{(longitude + 180) % 360 - 180:.4f}"


def _random_feature(ufi: int | None) -> dict:
    rng = Random(ufi or 0)
    latitude, longitude = _random_position(rng)
    return {
        "lat_dd": latitude,
        "long_dd": longitude,
        "desig_cd": rng.choice(LEVELS),
        "cc_ft": rng.choice(COUNTRIES),
        "adm1": rng.choice(
            ["AA-01", "AA-01", "AA-1000", "AA-000", "BB-01", "XX-9", "", None]
        ),
    }


def _random_name(rng: Random, feature_ids: range) -> dict:
    ufi = 7 if rng.random() < 0.33 else rng.choice([*feature_ids, None, None])
    return {
        **_random_feature(ufi if rng.random() < 0.85 else rng.choice(feature_ids)),
        "ufi": ufi,
        "uni": rng.choice([*range(-50, 900), *[None] * 30]),
        "full_name": rng.choice(NAMES),
        "nt": rng.choice(["N", "N", "C", "D", "V", "NS", "n", None]),
        "name_rank": rng.choice(
            ["1", "1.0", " 1", "2", "-0", "0", "x", "1000", "inf", None]
        ),
        "lang_cd": rng.choice(["eng", "spa", "rus", "tur", "ENG", "nan", None]),
        "display": rng.choice(
            ["Y", "Y", "y", "N", " Y", "1, 02,2,x,", "1234567890", "", None]
        ),
        "generic": rng.choice(["District", "null", None]),
        "script_cd": rng.choice(["Latn", None]),
        **{
            column: rng.choice(DATES)
            for column in ("efctv_dt", "term_dt_f", "term_dt_n")
        },
    }


def _with_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _random_dump(rng: Random, n_rows: int, feature_ids: range) -> list[dict]:
    rows = _with_duplicates(
        rng, [_random_name(rng, feature_ids) for _ in range(n_rows)]
    )
    lines = [{"line_no": 3 * i, **row} for i, row in enumerate(rows)]
    return rng.sample(lines, len(lines))


def _random_timestamp(rng: Random, n_steps: int, step: timedelta):
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1]))
    return utc_timestamp("2025-01-31 20:00") + rng.randrange(n_steps) * step + jitter


def _random_change(rng: Random, change_id: int) -> dict:
    op = rng.choice(["insert", "update", "update", "update", "delete", "UPDATE", None])
    payload = _random_name(rng, range(-60, 320))
    changed_at = _random_timestamp(rng, 40, timedelta(hours=4))
    return {
        **({} if op == "delete" else payload),
        "uni": 5 if rng.random() < 0.33 else payload["uni"],
        "change_id": change_id,
        "changed_at": changed_at,
        "published_at": changed_at + timedelta(hours=rng.choice([0, 1, 24, 25, 700])),
        "op": op,
    }


def _format_field(rng: Random, value) -> str:
    text = "" if value is None else str(value)
    if "\t" in text or rng.random() < 0.1:
        return '"' + text.replace('"', '""') + '"'
    return text


def _random_delivered_lines(rng: Random) -> list[tuple]:
    columns = list(DUMP_COLUMNS)
    headers = {
        "plain.txt": columns,
        "marked.txt": ["\ufeffrk", *columns[1:]],
        "shuffled.txt": [
            *rng.sample(columns, len(columns)),
            "extra",
            "",
            "ufi",
            "extra",
        ],
        "no_display.txt": [name for name in columns if name not in ("display", "rk")],
        "unusable.txt": [name.upper() if name == "ufi" else name for name in columns],
        "blank_header.txt": [""],
    }
    lines = [(file, "\t".join(header)) for file, header in headers.items()]
    for _ in range(300):
        file, header = rng.choice(list(headers.items()))
        row = _random_name(rng, range(40))
        row["uni"] = rng.choice(
            [row["uni"]] * 12 + ["+7", "1.0", " 7", "NA", 2**63, -(2**63)]
        )
        line = "\t".join(_format_field(rng, row.get(name, "9")) for name in header)
        # Deliberately corrupted lines.
        malformed = [
            "",
            line + "\t",
            line[:30],
            '"open\t' + line,
            '"a"b' + line,
            "\t".join(header),
        ]
        lines.append((file, rng.choice([line] * 20 + malformed)))
    return [(2 * i, *line) for i, line in enumerate(lines)]


def _random_record(rng: Random, record_id: int) -> tuple:
    latitude, longitude = (coord + rng.gauss(0, 0.2) for coord in rng.choice(CENTRES))
    position = rng.choice(
        [(latitude, longitude)] * 6
        + [(10.01, 20.01), (None, 1.0), (float("nan"), 1.0), (0.0, 0.0)]
    )
    text = rng.choice(
        [*NAMES, "Alpah", "Alph", "lpha Bta", "Long Valley Distrct", "𠊉𠍴", "qq"]
    )
    country = rng.choice(["AAA", " aaa ", "BBB", "ZZZ", " ", None])
    return (
        record_id,
        country,
        text,
        *position,
        rng.choice([*range(-60, 300), *[None] * 300]),
    )


def _random_requests(rng: Random, *column_choices: list) -> list[tuple]:
    rows = [
        (
            request_id,
            _random_timestamp(rng, 60, timedelta(minutes=30)),
            rng.choice([7, 7, 1, 2, 3, None]),
            *map(rng.choice, column_choices),
        )
        for request_id in range(150)
    ]
    return _with_duplicates(rng, rows)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = Random(seed)
    scopes = ["aaa", "AAA", "BBB", " AAA", "", None, None], [
        "adm2",
        "ADM2H",
        "",
        None,
        None,
    ]
    return {
        "admin_names": _random_dump(rng, 1200, range(-60, 300)),
        "locality_names": _random_dump(rng, 500, range(280, 500)),
        "country_codes": COUNTRY_CODES,
        "subdivision_codes": SUBDIVISION_CODES,
        "dump_lines": _random_delivered_lines(rng),
        "name_changes": _with_duplicates(
            rng, [_random_change(rng, i) for i in range(300)]
        ),
        "place_records": _with_duplicates(
            rng, [_random_record(rng, i) for i in range(150)]
        ),
        "division_requests": _random_requests(rng, *scopes, PATTERNS),
        "country_requests": _random_requests(rng, QUERIES),
    }
