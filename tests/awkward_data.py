"""Small input tables in which nearly every value is an edge case.

All data is synthetic, including the deliberately corrupted files and archives.
"""

import csv
import datetime
import io
import random
import warnings
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq

from trendlake.schema import FIELDS, STAGED_TYPES

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": _TIMESTAMP_TYPE,
}
SCHEMAS = {
    "trending_staged": pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in STAGED_TYPES.items()}
    ),
    "trending_raw": pa.schema(
        {
            "source_file": pa.string(),
            "landed_at": _TIMESTAMP_TYPE,
            **dict.fromkeys(FIELDS, pa.string()),
        }
    ),
    "feed_files": pa.schema(
        {"file_name": pa.string(), "landed_at": _TIMESTAMP_TYPE, "content": pa.binary()}
    ),
    "feed_archives": pa.schema(
        {
            "archive_id": pa.int64(),
            "received_at": _TIMESTAMP_TYPE,
            "content": pa.binary(),
        }
    ),
    "category_files": pa.schema({"file_name": pa.string(), "content": pa.string()}),
}

BASE_TIMESTAMP = datetime.datetime(2024, 1, 20, 12, tzinfo=datetime.UTC)
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
HEADER = ",".join(FIELDS)
SHORT_HEADER = "video_id,title,trending_date,publish_time"

TEXTS = [
    *[
        "",
        " ",
        "plain",
        "Plain",
        " plain ",
        "N/A",
        "None",
        "#hash",
        "a,b",
        "back\\slash\\",
    ],
    *[
        '"',
        '""',
        'say "hi"',
        '"open',
        '\\"',
        "two\nlines",
        "cr\ronly",
        "crlf\r\n",
        "\n",
        "\ttab",
    ],
    "\N{NO-BREAK SPACE}padded\N{IDEOGRAPHIC SPACE}\x1f\x85",
    "kept\N{ZERO WIDTH SPACE}",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{LATIN SMALL LETTER E WITH ACUTE}",
    "\N{GRINNING FACE}",
    "\N{REPLACEMENT CHARACTER}",
    f"{BOM}marked",
    "nul\0byte",
]
NUMBERS = [
    *[
        "12",
        "12.0",
        " 12 ",
        "012",
        "+12",
        "-3",
        "0",
        "-0",
        "2147483648",
        "5000000000",
        "150000",
    ],
    *[
        "12.5",
        "12.00",
        "12.",
        "1,204",
        "3.4K",
        "1e3",
        "12\n",
        "\t12",
        "-",
        "NaN",
        "",
        None,
    ],
    "9223372036854775808",
    "\N{ARABIC-INDIC DIGIT THREE}",
]
GOOD_DATES = [
    "24.20.01",
    "24.20.1",
    "24.1.2",
    "24.29.02",
    "23.31.12",
    "68.31.12",
    "69.01.01",
]
BAD_DATES = [
    *[
        "23.29.02",
        "24.01.13",
        "24.00.01",
        "2024.20.01",
        "24.20.01\n",
        " 24.20.01",
        "NA",
    ],
    *["2024-01-20", "1969-01-01", "2069-01-01", "2023-02-29", "2024-1-20", None],
]
GOOD_TIMES = [
    *[
        "2024-01-19T09:30:05.000Z",
        "2024-01-19",
        "2024-01-19 09:30",
        "2024-01-19T09:30+18:00",
    ],
    *[
        "2024-01-19T23:59:59.123456789-03:30",
        "1678-01-01T00:00Z",
        "2261-12-31T23:59:59.9",
    ],
    *["1969-12-31T23:59:59.999999Z", "2024-03-10T02:30:00"],
]
BAD_TIMES = [
    *[
        "09:30:05",
        "2024-01-19Z",
        "2024-01-19T24:00:00",
        "2024-01-19T09:30:60",
        "2024-02-30",
    ],
    *[
        "2024-01-19T09:30+18:01",
        "2024-01-19T09:30:05.",
        "1677-12-31",
        "2262-01-01",
        "Jan 19 2024",
    ],
    *[
        "2024-01-19T09",
        "2024-01-19T09:30:05.1234567890",
        "2024-01-19\n",
        "2024-1-19",
        "",
        None,
    ],
    *[
        "May 09 1678",
        "May 9 2262",
        "MAY 9 2024",
        "Feb 30 2024",
        "May 9 2024 ",
        "June 9 2024",
    ],
]
SOURCES = [
    *["USvideos_1.csv", "GBvideos_1.csv", "usvideos.csv"],
    *[
        "007",
        "a/b=c%20 *:[1].csv",
        "_x",
        "",
        "%:" * 125 + "a.csv",
        "%:" * 125 + "b.csv",
    ],
]
TAGS = [
    "cat",
    "Cat",
    ' "dog" ',
    "a b",
    "[none]",
    "[None]",
    "",
    '"',
    "x\ty",
    'in"side',
    "\xc9t\xe9",
]


def make_staged_row(**overrides):
    row = dict.fromkeys(STAGED_TYPES)
    row.update(
        video_id="v",
        trending_date=BASE_TIMESTAMP.date(),
        title="t",
        publish_time=BASE_TIMESTAMP,
    )
    return {
        **row,
        "description": "",
        "source_file": "USvideos.csv",
        "country": "US",
        **overrides,
    }


def make_raw_row(**overrides):
    row = {
        "source_file": "USvideos.csv",
        "landed_at": BASE_TIMESTAMP,
        **dict.fromkeys(FIELDS),
    }
    row.update(
        video_id="v", title="t", trending_date="24.20.01", publish_time="2024-01-19"
    )
    return {**row, **overrides}


def date_at_offset(offset):
    return BASE_TIMESTAMP.date() + datetime.timedelta(days=offset)


def zip_bytes(*members, method=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", method
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def generate_tables(seed=7):
    rng = random.Random(seed)
    files = _generate_files(rng)
    return {
        "trending_staged": _with_duplicates(
            rng, [_random_staged_row(rng) for _ in range(1500)]
        ),
        "trending_raw": _generate_raw_records(rng),
        "feed_files": [
            {"file_name": name, "landed_at": BASE_TIMESTAMP, "content": content}
            for name, content in files.items()
        ],
        "feed_archives": _generate_archives(rng, files),
        "category_files": [
            {"file_name": name, "content": text}
            for name, text in _CATEGORY_JSON_FILES.items()
        ],
    }


def write_tables(output_dir, rows_by_table):
    for table_name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(rows_by_table.get(table_name, []), schema)
        pq.write_table(table, output_dir / f"{table_name}.parquet")
    return str(output_dir)


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 5)


def _random_video_id(rng):
    return (
        rng.choice(["hot", "hot", "Hot", ""])
        if rng.random() < 0.4
        else f"v{rng.randrange(120)}"
    )


def _random_staged_row(rng):
    def random_count():
        return rng.choice(
            [None, 0, -4, 7, 7, 100_000, 5_000_000_000, rng.randrange(2_000_000)]
        )

    return make_staged_row(
        video_id=_random_video_id(rng),
        trending_date=date_at_offset(
            rng.choice([rng.randrange(8, 16), rng.randrange(-25, 45), -200])
        ),
        title=rng.choice(TEXTS),
        channel_title=rng.choice([None, *TEXTS]),
        category_id=rng.choice([None, -1, 1, 1, 2, 7]),
        publish_time=BASE_TIMESTAMP + datetime.timedelta(hours=rng.uniform(-900, 600)),
        tags=rng.choice([None, "|".join(rng.choices(TAGS, k=rng.randrange(5)))]),
        views=random_count(),
        likes=random_count(),
        dislikes=random_count(),
        comment_count=random_count(),
        description=rng.choice(TEXTS) + rng.choice(TEXTS),
        source_file=rng.choice([*SOURCES, "kept.csv", "emptied.csv"]),
        country=rng.choice([None, "US", "US", "GB", "DE", "us"]),
    )


def _random_raw_row(rng):
    return make_raw_row(
        source_file=rng.choice([*SOURCES, "DEvideos_new.csv"]),
        landed_at=BASE_TIMESTAMP
        + datetime.timedelta(hours=rng.choice([0, 347.9, 348, 900])),
        video_id=rng.choice([_random_video_id(rng)] * 6 + ["NA", None]),
        trending_date=rng.choice(GOOD_DATES * 4 + BAD_DATES),
        title=rng.choice([None, *TEXTS]),
        channel_title=rng.choice([None, "newcomer", *TEXTS]),
        publish_time=rng.choice(GOOD_TIMES * 4 + BAD_TIMES),
        tags=rng.choice([None, "null", *TAGS]),
        description=rng.choice([None, *TEXTS]),
        **{name: rng.choice(NUMBERS) for name in FIELDS if "int" in STAGED_TYPES[name]},
    )


def _generate_raw_records(rng):
    rows = [_random_raw_row(rng) for _ in range(600)]
    views_variants = [
        {**row, "views": views}
        for row in rows[:40]
        for views in ("12", "12.0", "x", "NA")
    ]
    title_variants = [
        {**row, "title": title} for row in rows[:40] for title in ("same", " same")
    ]
    invalid_rows = [make_raw_row(source_file="emptied.csv", trending_date="never")]
    return _with_duplicates(rng, rows + views_variants + title_variants + invalid_rows)


def _generate_csv(rng, columns=FIELDS, records=25, **dialect):
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n", **dialect})
    rows = [_random_raw_row(rng) for _ in range(records)]
    writer.writerow(columns)
    for row in _with_duplicates(rng, rows):
        writer.writerow(
            [row.get(name, rng.choice(["1", "NA", ""])) for name in columns]
        )
    return buffer.getvalue()


def _generate_files(rng):
    record = "v,t,24.20.01,2024-01-19"
    texts = {
        "USvideos.csv": _generate_csv(rng),
        "GBvideos (1).csv": BOM + _generate_csv(rng, quoting=csv.QUOTE_ALL),
        "DEvideos_crlf.csv": _generate_csv(rng, lineterminator="\r\n"),
        "FRvideos_reordered.csv": _generate_csv(rng, FIELDS[::-1]).rstrip("\n"),
        "_hidden.csv": _generate_csv(rng, [*FIELDS[:6], "zeta", "Alpha", "zeta", ""]),
        ".csv": f'\n\n{SHORT_HEADER},title\n\n{record},a\n{record},b\n{record},b\n \n""\n\r\n',
        "a:b%20[1]*\xe9.csv": f'{SHORT_HEADER}\nv,"a"b"c,24.20.01,2024-01-19\n'
        'w,x"y"",24.2.1,2024-01-19',
        "types.csv": f"{SHORT_HEADER},i,d,big,b,s\n{record}, +1 ,1e-3,9223372036854775808,TRUE,.5\n"
        f"{record},NA,2,1,false,1\n",
        "%:" * 125 + "a.csv": f"{SHORT_HEADER}\n{record}\n",
        "sub/nested.csv": f"{SHORT_HEADER}\n{record}\n",
        "sub\\nested.csv": f"{SHORT_HEADER}\n{record}\n",
        "header_only.csv": HEADER,
        "empty.csv": "",
        "only_mark.csv": BOM,
        "capitals.csv": f"{SHORT_HEADER.upper()}\n{record}\n",
        "long.csv": f"{SHORT_HEADER}\n{record}\n{record},\n",
        "open.csv": f'{SHORT_HEADER}\n{record},,\nv,"never closed""\n',
        "upper.CSV": f"{SHORT_HEADER}\n{record}\n",
        "old.csv.bak": f"{SHORT_HEADER}\n{record}\n",
        "US_category_id.json": "{}",
    }
    files = {name: text.encode() for name, text in texts.items()}
    files["USvideos_copy.csv"] = files["USvideos.csv"]
    files["latin1.csv"] = files["long.csv"] + b"caf\xe9\n"
    files["surrogate.csv"] = files["upper.CSV"] + b"\xed\xa0\x80\n"
    return files


def _generate_archives(rng, files):
    def make_members(*names):
        return [(name, _generate_csv(rng, records=8)) for name in names]

    zip_to_corrupt = zip_bytes(
        ("twice.csv", "PAYLOAD"), *make_members("after.csv"), method=zipfile.ZIP_STORED
    )
    archives = [
        (5, 0, zip_bytes(*files.items())),
        (
            9,
            1,
            zip_bytes(
                ("dir/", ""), *make_members("twice.csv", "twice.csv", "../outside.csv")
            ),
        ),
        (
            8,
            1,
            zip_bytes(
                *make_members("twice.csv", "USvideos.csv"), method=zipfile.ZIP_BZIP2
            ),
        ),
        (1, 2, zip_to_corrupt.replace(b"PAYLOAD", b"PAYLOAF")),
        (2, 3, zip_bytes(*make_members("cut.csv"))[:-30]),
        (3, 3, b""),
        (-4, 3, zip_bytes()),
    ]
    return [
        {
            "archive_id": archive_id,
            "received_at": BASE_TIMESTAMP + datetime.timedelta(days),
            "content": content,
        }
        for archive_id, days, content in archives
    ]


_CATEGORY_JSON_FILES = {
    "US_category_id.json": """{"kind": "list",
        "items": [
          {"id": "1"},
          {"id": 1, "snippet": {"title": " Caf\\u00e9 ", "assignable": false}},
          {"id": "01", "snippet": {"title": "Second name", "assignable": null}},
          {"id": "-1", "snippet": {"title": "Signed"}},
          {"id": 2.0, "snippet": null},
          {"id": "2147483648", "snippet": {"title": ""}},
          {"id": "7", "snippet": "misshapen"},
          {"id": "7\\n"}, {"snippet": {"title": "No id"}}, null, 3, [], {}
        ]}\r\n""",
    "GB_category_id.json": '{"items": [{"id": "2", "snippet": {"title": "Cut off"}}',
    "DE_category_id.json": '{"items": [{"id": "2", "snippet": {"title": "Then junk"}}]} junk',
    "CA_category_id.json": '{"items": [{"id": "7"}]}, "x": 1',
    "RU_category_id.json": '{"items": [{"id": "7"}]}], [1',
    "FR_category_id.json": "{'items': [{'id': '2'}]}",
    "IN_category_id.json": '[{"items": [{"id": "2"}]}]',
    "JP_category_id.json": '{"items": {"id": "2"}}',
    "KR_category_id.json": '{"items": []}',
    "MX_category_id.json": "",
    "us_category_id.json": '{"items": [{"id": "1", "snippet": {"title": "No country"}}]}',
    "_US_category_id.txt": '{"items": [{"id": "2", "snippet": {"assignable": true}}]}',
}
