"""Small input tables covering nulls, ties, boundary values and malformed text.

All names, addresses and corrupted values are synthetic test data.
"""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyloom.plans.population.yearbooks import FIELDS
from tallyloom.sources.tables import get_table_schema
from tests.media_samples import (
    make_noise_image,
    payload,
    png,
    make_face_image,
    make_sine_wave,
    wav,
)

EDGE_CASE_STRINGS = [
    'a,"b"',
    "two\nlines",
    "cr\r\nlf",
    " padded ",
    "",
    "null",
    "\\N",
    "end\\",
    "é🎮",
    None,
]
NOON = datetime(2024, 3, 9, 12, tzinfo=UTC)
LAST_MICROSECOND = datetime(2024, 3, 9, 23, 59, 59, 999999, tzinfo=UTC)


def write(output_dir, tables):
    """Write each table to Parquet. Rows are tuples, or dicts that may omit null columns."""
    for name, rows in tables.items():
        schema = to_arrow_schema(get_table_schema(name))
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _make_orders():
    rows = [
        (1, "paid", NOON, "0.01"),
        (1, "shipped", LAST_MICROSECOND, "0.02"),
        (2, "paid", LAST_MICROSECOND + timedelta(microseconds=1), "-0.01"),
        (2, "paid", NOON + timedelta(days=1), "-0.02"),
        (3, "paid", None, None),
        (4, "pending", NOON, "9999999999.99"),
        (4, "pending", None, "9999999999.99"),
        (5, "cancelled", NOON, "7.00"),
        (6, None, NOON, "8.00"),
        (7, "", NOON, "0.03"),
        (8, "Paid", NOON, "1.00"),
        (9, "shipped", datetime(1969, 12, 31, 23, tzinfo=UTC), "5.55"),
    ]
    return [(n, *row[:3], row[3] and Decimal(row[3])) for n, row in enumerate(rows, 1)]


def _make_order_items():
    rows = [
        (1, 10, 2, "5.00"),
        (1, 10, 2, "5.00"),
        (2, 11, 4, "5.00"),
        (2, 12, 0, "3.00"),
        (3, 13, -1, "0.01"),
        (6, 10, 1, "1.00"),
        (10, 14, 1, "2.00"),
        (99, 15, 1, "1.00"),
        (12, 16, 2_000_000_000, "99999999.99"),
    ]
    return [(n, *row[:3], Decimal(row[3])) for n, row in enumerate(rows, 1)]


def _make_payments():
    methods = [*EDGE_CASE_STRINGS, "é" * 50, "x" * 51, "\x01"]
    statuses = cycle(["success", "failed", None, "", "pending", "success", "\\N"])
    rows = zip(
        cycle([1, 1, 3, 99, 10]), methods, statuses, cycle([LAST_MICROSECOND, None])
    )
    return [(5 * n, *row) for n, row in enumerate(rows, 1)]


def _make_products():
    dates = cycle(
        [
            "2024-01-31T23:30:00.000-05:00",
            "2024-02-01T04:30:00.000Z",
            "2023-02-29T10:00:00.000Z",
            "2024-06-02T00:15:00.125+02:00",
            "2024-06-02T00:15:00",
            "2024-06-02",
            "unknown",
            None,
            "2023-12-31T23:59:59.999Z",
        ]
    )
    comments = cycle(["Nothing to add", "fine", "", None, "BAD\nreally", "another one"])
    names = cycle(["Ana", "Ana", "ana", None, "Bo", "Ana ", "Bo"])

    def make_product(product_id, category, price, rating, stock, discount, ratings):
        reviews = ratings and [
            (r, next(comments), next(dates), next(names), None) for r in ratings
        ]
        return {
            "product_id": product_id,
            "title": f"Lamp {product_id % 4}",
            "description": EDGE_CASE_STRINGS[product_id % 9],
            "category": category,
            "price": price,
            "rating": rating,
            "stock": stock,
            "discount_percentage": discount,
            "brand": ["Vell", "vell", "", None][product_id % 4],
            "weight": 0.1,
            "availability_status": ["In Stock", None, "Low Stock"][product_id % 3],
            "return_policy": ["30 days", "none", None, ""][product_id % 4],
            "warranty_information": f"{product_id % 7} months",
            "dimensions": [(1.0, 2.0, 3.0), None, (product_id / 2, None, 1.0)][
                product_id % 3
            ],
            "meta": [("a", None, "", "d"), None][product_id % 2],
            "tags": [["a", None, "a", ""], [], None, [None]][product_id % 4],
            "reviews": [*reviews, None] if product_id == 2 else reviews,
        }

    rows = [
        ("home", 0.0, 5.0, 0, 0.0, [1, 2]),
        ("home", 20.0, 4.5, 20, 5.0, [1, None, 1]),
        ("home", 20.01, 4.5, 9, 15.0, [1]),
        ("home", 50.0, 4.5, 9, 20.0, [1, 1, 1, 1, 1, 1]),
        ("home", 5000.0, 2.99, 101, 20.5, [5, 5, 4, 5, 5, 5, 5, 5]),
        ("Home", 100.0, 4.5, 100, None, [1]),
        ("home ", 100.5, 4.5, None, 10.0, [1, 1]),
        ("é", 7.0, None, -3, -1.0, [None]),
        ("é", 7.0, 1.0, 50, 16.0, []),
        ("🎮", 900.0, 2.5, 10, 7.5, None),
        ("～", -1.0, 3.0, 19, 12.0, [3, 4]),
        ("～", 33.0, 4.0, 500, 2.0, [2, 3, 3]),
        ("toys", 41.0, 3.5, 1, 3.0, [3, 5, 2, 2, 4]),
    ]
    return [make_product(n, *row) for n, row in enumerate(rows, 1)]


def _make_ratings():
    timestamps = [
        "2024-02-29 23:59:59",
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "0000-00-00 00:00:00",
        "2024-1-1 1:00:00",
        "2024-01-01 00:00:00\n",
        "0",
        "1709251199",
        "17092511990",
        "-5",
        "",
        None,
    ]
    ratings = cycle([0.5, 4.0, None, 5.0, 3.5])
    base_rows = zip(range(40), cycle([1, 2, 3, 4, 99, 1]), ratings, cycle(timestamps))
    rows = [(n % 7, *rest) for n, *rest in base_rows]
    return [*rows, *[(8, 1, 4.5, timestamps[0])] * 50, *[(9, 6, None, None)] * 50]


def _make_lines():
    data = [
        'N01,"Isles, the",2018,Share aged under 15 (%),"1,282.2",,"Office ""A"""',
        'N01,"Isles, the",2018,Share aged under 15 (%),"1,282.2",,"Office ""A"""',
        'n11, padded ,2008,SHARE of residents (%),,"",\\',
        "S01,Short,2008",
        "",
        "S02,Long,2008,a,b,c,d,e",
        'S03,"open quote,2008,a,b,c,d',
        'S04,"stray"quote,2008,a,b,c,d',
        ",,,,,,",
        '#05,"""",,Share aged over 64 (%),"  ",'
        + '"'
        + 'very ""long"" ' * 2000
        + '","a\\"',
        'S06,""" x",2013,"a"",""b",",",""",", é',
    ]
    files = {
        "b.csv": [
            "Title,,,,,,",
            "Region/Country/Area,,Year,Series,Value,Footnotes,Source",
            *data,
        ],
        "a b.csv": ["Title", "no header", *data[:3]],
        "title only.csv": ["Title"],
    }
    rows = [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows, 1)]


def _make_edits():
    """Build edit requests. The source files end at ID 18, so new records get IDs 19, 20 and 21."""
    full_record = dict.fromkeys(FIELDS, "new")
    requests = [
        ("update", 19, {"year": "too early"}),
        ("delete", 19, None),
        ("create", 3, full_record),
        ("update", 19, {"year": None, "extra": 1}),
        ("update", 3, {"value": "1", "source": "x"}),
        ("update", 3, {"value": "2"}),
        ("update", 3, {"value": 3}),
        ("update", 3, {"Value": "4"}),
        ("update", 5, {"footnotes": None}),
        ("delete", 4, "not json"),
        ("update", 4, {"value": "too late"}),
        ("delete", 4, None),
        ("create", None, {**full_record, "year": None}),
        ("create", None, {name: "" for name in FIELDS if name != "footnotes"}),
        ("delete", 20, None),
        ("create", None, {**full_record, "footnotes": None, "series": 'é "q"\n'}),
        ("Update", 3, {}),
        ("update", None, {}),
        ("update", 6, {}),
        ("update", 5, '{"value": "cut'),
        ("update", 5, '{"value": "a"} trailing'),
        ("update", 5, [{"value": "in a list"}]),
        ("update", 5, {"value": ["x"]}),
        ("update", 5, None),
        ("update", 11, {}),
    ]
    rows = [
        (n * 10**10, NOON - timedelta(n), operation, record_id, _to_json(body))
        for n, (operation, record_id, body) in enumerate(requests, 1)
    ]
    return [*rows, rows[2], rows[4], rows[9]]


def _make_documents():
    documents = [
        ("departments", {"name": "Audit"}),
        ("departments", {"name": "Audit"}),
        ("departments", {"site": {"name": "PR"}}),
        ("departments", {"name": "Logistics", "title": "x", "age": 3}),
        ("departments", {"name": "Logistics"}),
        ("employees", {"name": "Orvel Tanmisk", "age": "40", "department_id": "01"}),
        (
            "employees",
            {"name": "Orvel Tanmisk", "age": 4.0, "salary": 9, "department_id": "02"},
        ),
        (
            "employees",
            {"name": 'é "q"\n', "age": -1, "salary": 2**40, "department_id": "77"},
        ),
        ("employees", {"name": None, "salary": 2**40, "department_id": "04"}),
        ("employees", {"name": 5, "Age": 30, "salary": 10**20, "department_id": "03"}),
        ("employees", '{"name": "Izbeth Quorane", "age": 3'),
        ("employees", '{"name": "Izbeth Quorane"}]'),
        ("employees", "{'name': 'Izbeth Quorane'}"),
        ("projects", {"title": "Harbor Ledger", "employee_id": "06"}),
        ("projects", {"title": "Harbor Ledger", "employee_id": "07"}),
        ("projects", {"employee_id": "06"}),
        ("projects", {"title": "Aimed at a department", "employee_id": "01"}),
        ("projects", {"title": "Nameless owner", "employee_id": "11"}),
        ("projects", [{"title": "In a list"}]),
        ("projects", "null"),
        ("projects", ""),
        ("notes", {"name": "Ignored"}),
    ]
    return [
        (f"{n:02d}", name, _to_json(body))
        for n, (name, body) in enumerate(documents, 1)
    ][::-1]


def _make_listings():
    columns = {
        "source_file": ["train", "train", "train", "test", "train", "other", "train"],
        "average_user_rating": [
            "4.5",
            " 3 ",
            "1.0",
            None,
            "2.5",
            "5",
            "unrated",
            "1e0",
            "",
            "NaN",
        ],
        "app_id": [
            1,
            2,
            None,
            4,
            5,
            6,
            7,
            8,
            9,
            10,
            11,
            12,
            13,
            14,
            15,
            16,
            17,
            18,
            19,
            20,
            21,
        ],
        "app_name": EDGE_CASE_STRINGS,
        "user_rating_count": [
            0.0,
            -1.0,
            float("nan"),
            99.0,
            None,
            float("inf"),
            5.0,
            -2.0,
        ],
        "price": ["0", " 1.99 ", "Free", None, "0.0", "$2", "Infinity", "4.99", "-1"],
        "in_app_purchases": ["1.99, 2.99", "", None, "1, varies", "5,", "0.5"],
        "age_rating": ["4+", "12+", "all ages", None],
        "languages": ["EN, DE", "", None, ",", "EN"],
        "size_bytes": [1048576.0, None, float("-inf"), 5e6, -1.0],
        "developer": ["Zed", "zed", None, "nan", "", "🎮", "～", "Zed "],
        "primary_genre": ["Games", None, "Puzzle"],
        "original_release_date": [
            "1/2/2020",
            "31/02/2020",
            "29/02/2020",
            "1/2/20",
            None,
            "soon",
        ],
        "current_version_release_date": [
            "03/02/2020",
            "1/1/2019",
            "13/13/2020",
            "9/9/2021",
            "1/3/2020",
        ],
        "description": [
            "The Maze, the MAZE and a maze_2!",
            None,
            'Ñandú "runs"\nruns; runs 🎮 ΟΔΟΣ',
            "",
            "x y 42 runs\\",
            "maze " * 500 + "exit",
        ],
        "unnamed_18": [None, "see notes"],
    }
    return [
        {
            "listing_id": n + 1,
            **{name: values[n % len(values)] for name, values in columns.items()},
        }
        for n in range(28)
    ]


def _make_media_files():
    image = png(make_noise_image(20, 31), [4])
    clip = wav(make_sine_wave(440))
    files = [
        (
            "digits",
            "digits/train/1.png",
            None,
            "7",
            png(make_noise_image(28, 28, 1), [0, 1, 2, 3, 4]),
        ),
        (
            "digits",
            "digits/train/2.png",
            None,
            "07",
            png(make_noise_image(28, 28, 1, 1)),
        ),
        ("digits", "digits/test/3.png", None, "0", png(make_noise_image(28, 28, 1, 2))),
        ("digits", "digits/test/4.png", None, "1", png(make_noise_image(28, 28, 3))),
        ("digits", "digits/test/5.png", None, "2", png(make_noise_image(27, 28, 1))),
        ("pets", "pets/1.png", None, "cat", image),
        ("pets", "pets/2.png", None, "dog", image),
        ("pets", "pets/3.png", None, "dog", png(make_noise_image(70, 90, 4), [3])),
        ("pets", "pets/4.png", None, "Dog", png(make_noise_image(1, 1, 1))),
        ("pets", "pets/5.png", None, "cat", image[:-1]),
        ("pets", "pets/6.png", None, None, png(make_face_image())),
        ("uploads", "uploads/1.png", "image/jpg", None, image),
        (
            "uploads",
            "uploads/2.png",
            "image/png",
            None,
            png(make_noise_image(33, 47, 1)),
        ),
        ("uploads", "uploads/3.png", "IMAGE/PNG", None, png(make_noise_image(5, 5))),
        ("uploads", "uploads/4.png", None, None, image),
        ("uploads", "uploads/5.png", "image/webp", None, b"<html>"),
        ("uploads", "uploads/6.png", "image/jpeg", None, None),
        ("masks", "masks/with_mask/a b+c%20(1).png", None, "with_mask", image),
        (
            "masks",
            "masks/with_mask/[é]{x}#?.png",
            None,
            "with_mask",
            png(make_noise_image(130, 3, 1)),
        ),
        (
            "masks",
            "masks/without_mask/1.png",
            None,
            None,
            png(make_noise_image(9, 200, 4)),
        ),
        ("masks", "masks/without_mask/2.png", None, "without_mask", b""),
        ("masks", "masks/unsorted/3.png", None, None, image),
        ("speech", 'speech/a b+c,"d".wav', None, "Positive", clip),
        (
            "speech",
            "speech/2.wav",
            None,
            "Negative",
            wav(np.c_[make_sine_wave(300), make_sine_wave(900)], 44100),
        ),
        ("speech", "speech/3.wav", None, " odd, ", wav([5], 16000)),
        ("speech", "speech/4.wav", None, "Neutral", clip[:-2]),
        ("speech", "speech/5.wav", None, "Neutral", wav([])),
        ("speech", "speech/6.wav", None, "Neutral", b""),
        ("speech", "speech/7.wav", None, "", None),
        ("speech", "speech/8.wav", None, "Neutral", wav([1, 2], width=1)),
        ("speech", "speech/9.wav", None, None, wav([0] * 1024)),
    ]
    return [(n, *row) for n, row in enumerate(files, 1)]


def _make_frames():
    two_faces = png(make_face_image((0, 0, 50, 50, False), (100, 30, 60, 66, True)))
    one_face = png(
        make_face_image((20, 20, 55, 60, False), (100, 10, 49, 80, False)), [1, 2]
    )
    frames = [
        (1, 0, payload(two_faces)),
        (1, 39, payload(one_face, "")),
        (1, 40, payload(png(make_face_image()))),
        (2, None, payload(one_face, "data:,")),
        (1, 40, payload(one_face)),
        (3, 5, None),
        (1, -86_400_000, payload(two_faces)),
        (1, 79, "data:image/png;base64,"),
        (1, 80, payload(two_faces[:-5])),
        (3, 44, "data:image/png;base64,%%lost%%"),
        (3, 45, payload(b"ab").rstrip("=")),
        (2, None, payload(two_faces)),
        (3, 500, payload(one_face, "a,b,")),
        (4, 7, payload(png(make_face_image((0, 0, 90, 90, False))[..., 0]))),
    ]
    rows = [
        (
            n * 10**10,
            camera_id,
            None if ms is None else NOON + timedelta(milliseconds=ms),
            text,
        )
        for n, (camera_id, ms, text) in enumerate(frames, 1)
    ]
    return [*rows, rows[0], rows[0], rows[5]]


def _to_json(body):
    return body if body is None or isinstance(body, str) else json.dumps(body)


ROWS = {
    "shop_orders": _make_orders(),
    "shop_order_items": _make_order_items(),
    "shop_payments": _make_payments(),
    "catalog_products": _make_products(),
    "movies": [
        (1, "Twin", "Drama|Drama| comedy"),
        (2, "Twin", ""),
        (3, None, "Drama|"),
        (4, " Padded ", None),
        (5, "Unrated", "War"),
        (6, "Only null ratings", "Noir"),
    ],
    "movie_ratings": _make_ratings(),
    "population_lines": _make_lines(),
    "population_edits": _make_edits(),
    "company_docs": _make_documents(),
    "game_listings": _make_listings(),
    "media_files": _make_media_files(),
    "camera_frames": _make_frames(),
}
