"""Small test tables in which nearly every row is an edge case.

All data is synthetic and deliberately dirty: nulls, duplicates, ties, empty and blank strings,
line breaks, timestamps on window boundaries, and coordinates at the pole and the antimeridian.
"""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from heritally import schemas
from tests.support import make_arrow_table, settlement

SCHEMAS = {
    "monuments": schemas.CATALOG,
    "monument_edits": schemas.CATALOG_EDITS,
    "code_crosswalk": schemas.CROSSWALK,
    "populated_places": schemas.GAZETTEER,
    "uploads": schemas.UPLOADS,
    "upload_lines": schemas.UPLOAD_LINES,
}

DISTRICTS = ["01101", "01202", "01204", "14101", "14230", "80000"]
PLACE_NAMES = [
    "Зоря",
    "Кам'янка",
    "Кам’янка",
    "Новоселове",
    "Яр",
    "Бір ",
    "Гайок",
    "Стара Гута",
    "𝔄ль",
    "Луг",
    "",
]
PLACE_NAME_TEMPLATES = [
    *[
        "{}",
        "[[{}]]",
        "м. {}",
        "с.&nbsp;{}",
        "смт '''{}'''",
        "[[{} (Одеський р-н)|тут]]",
    ]
    * 3,
    *[
        "\t{} \r\n",
        "сел. {}",
        "{}а",
        "{}ого",
        "х{}ї",
        '"{}"',
        "{}\\",
        "(",
        "|",
        " ",
        "",
        "с[[.{}",
    ],
]
MALFORMED_IDS = [
    None,
    "",
    "?",
    "8",
    "80",
    "01-1",
    " 01-101-0001",
    "01-101-0002 ",
    "01–101–0003",
    "01-101-0004\n",
]
EDGE_CASE_COORDINATES = [
    None,
    "",
    "0",
    "-0.0",
    "48,5",
    "48.",
    ".5",
    "+48.1",
    " 48.1",
    "1e1",
    "90.5",
    "181",
    "NaN",
]
BASE_COORDINATES = [(48.0, 30.0)] * 4 + [
    (89.94, 10.0),
    (-16.0, 179.94),
    (-16.0, -179.94),
    (0.0, 0.0),
]
AUTHORS = ["Ann"] * 5 + [
    "ann",
    "Ann ",
    "Богдан",
    'Cy "C", \\',
    "Di\r\nDi",
    "𝔈",
    "￮",
    " ",
    "",
    None,
]

# Midnight on 2022-10-17 is the boundary of a 31-day window.
BASE_TIMESTAMPS = [
    datetime(2021, 12, 31, 23),
    datetime(2022, 10, 16, 23),
    datetime(2022, 10, 17, 23),
]
BASE_TIMESTAMPS += [
    datetime(2023, 3, 12, 9),
    datetime(2023, 12, 31, 23),
    datetime(2024, 11, 3, 8),
    datetime(2026, 1, 1),
]
TIMESTAMP_FORMATS = ["%Y-%m-%dT%H:%M:%SZ"] * 8 + [
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%d",
    "\t%Y-%m-%dT%H:%M:%SZ \n",
]
TIMESTAMP_FORMATS += [
    "%Y-%m-%dT%H:%M:%S+02:00",
    "%Y-%m-%d %H:%M:%S.1234567-05:30",
    " %Y-%m-%dT%H:%M:%S.5 ",
]
TIMESTAMP_FORMATS += [
    "%Y-%m-%d %H:%M",
    "%Y-%m-%dT%H:%M:%S-0130",
    "%Y-%m-%dT%H:%M:%S+03",
    "%Y-%m-%d %H:%M:%S UTC",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "10:00:00",
    "2023-02-30T10:00:00Z",
    "2023-10-01T24:00:00Z",
    "01.10.2023 10:00",
]


# Uploads that predate the initial watermark. The empty and null authors are indistinguishable in CSV.
EARLY_UPLOADS = [
    {
        "author": author,
        "upload_date": upload_date,
        "monument_id": "01-101-0001",
        "export_no": 0,
    }
    for author, upload_date in (
        ("Ann", "1969-12-20T10:00:00Z"),
        ("", "1901-05-01"),
        (None, "1901-05-01"),
    )
]


def tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    crosswalk, gazetteer = _random_territories(rng)
    ids = [
        f"{d[:2]}-{d[2:].replace('000', '391')}-{n:04}"
        for d in [*DISTRICTS, "99101"]
        for n in range(1, 25)
    ]
    return {
        "code_crosswalk": _inject_duplicates_and_nulls(rng, crosswalk),
        "populated_places": _inject_duplicates_and_nulls(rng, gazetteer),
        "monuments": _inject_duplicates_and_nulls(
            rng,
            [
                _random_listing(rng, monument_id)
                for monument_id in ids + ids[::9] + MALFORMED_IDS
            ],
        ),
        "monument_edits": [
            _random_edit(
                rng, 3 * n, rng.choice(ids[::4] + MALFORMED_IDS + ["14-101-9999"])
            )
            for n in range(90)
        ],
        "uploads": _inject_duplicates_and_nulls(
            rng, [_random_upload(rng, ids) for _ in range(500)], keep="export_no"
        )
        + EARLY_UPLOADS,
        "upload_lines": [
            line for file_id in range(8) for line in _file(rng, file_id, ids)
        ],
    }


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write all six tables as Parquet; tables missing from ``rows_by_table`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _inject_duplicates_and_nulls(
    rng: random.Random, rows: list[dict], keep: str = ""
) -> list[dict]:
    """Duplicate a sample of rows, then set random values to null, except in the ``keep`` column."""
    rows = rows + rng.sample(rows, len(rows) // 8)
    return [
        {k: None if k != keep and rng.random() < 0.03 else v for k, v in row.items()}
        for row in rows
    ]


def _random_point(rng: random.Random) -> dict:
    lat, lon = (
        f"{degrees + rng.uniform(-0.06, 0.06):.4f}"
        for degrees in rng.choice(BASE_COORDINATES)
    )
    if rng.random() < 0.2:
        lat = rng.choice(EDGE_CASE_COORDINATES)
        lon = rng.choice([lon, *EDGE_CASE_COORDINATES])
    return {"lat": lat, "lon": lon}


def _random_territories(rng: random.Random) -> tuple[list[dict], list[dict]]:
    crosswalk, gazetteer = [], []
    for district in DISTRICTS:
        if district != "14230":
            crosswalk.append(
                {"koatuu": f"{district}00000", "category": "P", "name": "Район"}
            )
        for name in [*rng.sample(PLACE_NAMES, 9), *rng.sample(PLACE_NAMES, 2)]:
            region = rng.choice([district[:2]] * 9 + ["14"])
            community = rng.choice([district[2:]] * 9 + ["101"])
            code = f"UA{region}0{rng.randint(1, 2)}{community}{len(crosswalk):03}"
            if rng.random() < 0.95:
                unit = {
                    "katotth": f"{code}0001234",
                    "koatuu": f"{district}8{len(crosswalk):04}",
                }
                crosswalk.append(
                    unit | {"category": rng.choice("KMTCCCXBc"), "name": name}
                )
            for spelling in rng.choices(
                [name, name, name.upper()], k=rng.choice([0, 1, 1, 1, 1, 1, 2])
            ):
                gazetteer.append(
                    settlement(
                        code, f"en {spelling}", adm4_uk=spelling, **_random_point(rng)
                    )
                )
    gazetteer.append(
        gazetteer[0]
        | {"adm4_pcode": "UA0100000000", "adm1_en": "", "adm2_pcode": "UA1401"}
    )
    return crosswalk, gazetteer


def _random_listing(rng: random.Random, monument_id: str | None) -> dict:
    place_name = rng.choice([str] * 9 + [str.upper])(rng.choice(PLACE_NAMES))
    return {
        "id": monument_id,
        "name": rng.choice(
            ["Церква", '[[Млин "Старий"]], 2', "Курган\nдругий", "\\", ""]
        ),
        "municipality": rng.choice(PLACE_NAME_TEMPLATES).format(place_name),
        "image": rng.choice([None] * 5 + ["a.jpg", "b.jpg", "", " \t"]),
        "adm2": rng.choice([None, "Одеський р-н"]),
        **_random_point(rng),
    }


def _random_edit(rng: random.Random, edit_id: int, monument_id: str | None) -> dict:
    removed = rng.random() < 0.25
    edit = {
        "edit_id": edit_id,
        "changed_at": datetime(2024, 7, rng.randint(1, 3), tzinfo=UTC),
        "removed": removed,
    }
    return edit | (
        {"id": monument_id} if removed else _random_listing(rng, monument_id)
    )


def _random_timestamp(rng: random.Random, period: int) -> str | None:
    timestamp = BASE_TIMESTAMPS[period] + timedelta(
        minutes=30 * rng.randint(0, 5), seconds=rng.choice([0, 0, 0, 1])
    )
    return (
        rng.choice(EDGE_CASE_TIMESTAMPS)
        if rng.random() < 0.1
        else timestamp.strftime(rng.choice(TIMESTAMP_FORMATS))
    )


def _random_upload(rng: random.Random, ids: list[str]) -> dict:
    start = rng.randrange(len(ids))
    period = rng.randrange(len(BASE_TIMESTAMPS))
    monument_ids = ids[start : start + rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 2, 3])]
    monument_ids += rng.choices(
        [*MALFORMED_IDS[1:], *monument_ids, "3x", "３1-1", "01-101- 0009"],
        k=rng.random() < 0.15,
    )
    dimensions = [
        "100",
        "200",
        "0200",
        "3000",
        "999999",
        "0",
        "-5",
        "1000000",
        "40 px",
        "",
    ]
    return {
        "title": rng.choice(["File:", "File:File:", ""]) + rng.choice("aB𝔈￮") + ".jpg",
        "author": rng.choice(AUTHORS),
        "upload_date": _random_timestamp(rng, period),
        "monument_id": ";".join(monument_ids),
        "page_id": rng.choice([str(rng.randrange(300))] * 20 + ["", "007"]),
        "width": rng.choice(dimensions),
        "height": rng.choice(dimensions),
        "camera": rng.choice(
            [
                "Lens A",
                " lens a  ",
                "ЗЕНІТ",
                "зеніт",
                "\tLens",
                " ",
                "",
                f"Rare {start}",
            ]
        ),
        "exif_date": _random_timestamp(rng, rng.randint(0, period)),
        "special_nominations": rng.choice(
            [None, "", "Night", "night ;НІЧ;; ніч", "\tnight; "]
        ),
        "export_no": 2 * (period + rng.choice([0, 0, 0, 0, 1, 3])),
    }


def _file(rng: random.Random, file_id: int, ids: list[str]) -> list[dict]:
    columns = schemas.UPLOAD_FILE.names
    headers = [
        columns,
        ["\N{BOM}title", *columns[1:]],
        columns[::-1],
        columns[:-2],
        [*columns, ""],
        [""],
        ["Title"],
        None,
    ]
    lines = {1: ",".join(headers[file_id])} if headers[file_id] else {}
    for line_no in range(2, 2 + 6 * file_id):
        record = _random_upload(rng, ids)
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(map(record.get, columns))
        line = buffer.getvalue().removesuffix("\r\n")
        malformed_lines = [
            "",
            " ",
            f"{line},",
            f'{line}"',
            f'"{line}',
            f" {line}",
            line[: len(line) // 2],
            '"a"b,c',
        ]
        lines[line_no] = rng.choice([line] * 8 + malformed_lines)
    return [
        {"file_id": file_id, "line_no": number, "line_text": line}
        for number, line in lines.items()
    ]
