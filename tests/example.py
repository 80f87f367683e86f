"""A synthetic gazetteer in the raw input file formats, small enough to verify results by hand."""

import csv
import io
from dataclasses import dataclass
from pathlib import Path

from toposift.schemas import DUMP_COLUMNS

COUNTRIES_CSV = """\
Country_Code,Short_Name,Full_Name
AAA,Guinea,Republic of Guinea
BBB,Guinea-Bissau,Republic of Guinea-Bissau
CCC,Aaaland,Kingdom of the Isles
DDD,Emptia,State of Emptia
"""

NAMES_CSV = """\
ufi,uni,full_name,nt,lat_dd,long_dd,desig_cd,cc_ft,name_rank,lang_cd,display,generic
1,11,Alpha Old,V,10,20,ADM1,AAA,1,eng,Y,Province
1,12,Alpha,N,10,20,ADM1,AAA,2,,Y,
2,21,Beta Tr,N,11,21,ADM2,AAA,1,tur,y,
2,22,Beta Es,N,11,21,ADM2,AAA,1,spa,Y,
3,31,Gamma,N,12,22,ADM2,AAA,1,eng,"1,2,3",
4,41,Delta,N,abc,23,ADM1,BBB,1,eng,Y,
4,42,Delta Alt,V,13,23,ADM1,BBB,2,eng,Y,
-5,51,Epsilon,N,95,24,ADM1H,BBB,1,eng,Y,
6,61,Zeta,N,15,25,ADMD,"AAA,BBB",1,eng,Y,
7,71,Eta,N,16,26,ADM5,AAA,1,eng,Y,
8,81,Theta,N,17,27,ADM3,AAA,1,eng,,
9,91,Iota Script,NS,18,28,ADM3,BBB,1,rus,Y,
9,92,Iota Far,V,18,28,ADM3,BBB,1000,eng,Y,
9,93,Iota,V,18,28,ADM3,BBB,x,fra,Y,
10,101,Kappa,C,19,29,ADM4,AAA,1,eng,N,
"""

SUBDIVISION_CODES_CSV = """\
Country_Code,First_Order_Administrative_Subdivision_Code,Name,GENC_Short_URN_based_Identifier
AAA,AA-000,Guinea (general),
AAA,AA-01,North,urn:AA-01
AAA,AA-1000,South,urn:AA-1000
BBB,BB-01,Coast,urn:BB-01
CCC,CC-000,Aaaland (general),
ZZZ,ZZ-01,Orphan,urn:ZZ-01
"""


def example_names() -> list[dict]:
    return list(csv.DictReader(io.StringIO(NAMES_CSV)))


def write_dump(path: Path, rows: list[dict], columns=DUMP_COLUMNS) -> str:
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, delimiter="\t", extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


@dataclass(frozen=True)
class Example:
    names: str
    countries: str
    codes: str

    @classmethod
    def write(cls, directory: Path) -> "Example":
        (directory / "countries.csv").write_text(COUNTRIES_CSV)
        (directory / "codes.csv").write_text(SUBDIVISION_CODES_CSV)
        names_path = write_dump(directory / "names.txt", example_names())
        return cls(
            names_path, str(directory / "countries.csv"), str(directory / "codes.csv")
        )
