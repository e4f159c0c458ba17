"""Small raw inputs with a high proportion of edge cases.

All data here, including the corrupted records, is synthetic.
"""

import csv
import io
import json
from datetime import datetime, timedelta
from random import Random
from typing import Any

from starloom.sources.schemas import RAW_TIPS, WEEKDAYS

BUSINESS_IDS = [
    "hot",
    "HOT",
    " hot",
    "",
    "b'\"",
    "￮",
    "😋",
    *[f"b{n}" for n in range(25)],
]
USER_IDS = ["busy", "Busy", " ", "", "ü", *[f"u{n}" for n in range(35)]]
CITIES = ["Mesa", "Mesa", "Mesa", "mesa", " Mesa", " ", "", None, "Éze", "￮", "😋"]
STATES = ["AZ", "AZ", "AZ", "NV", "", None]
CATEGORIES = ["Food, Bars", "Food,Food , food", " ,", "", None, "Bars,\tGyms", "Gyms"]
OPENING_INTERVALS = [
    *["9:0-17:0", "17:30-2:0", "0:0-0:0", "23:59-23:58", "09:05-09:06"],
    *[
        "24:0-1:0",
        "9:60-10:0",
        " 9:0-17:0",
        "9:0-17:0\n",
        "009:0-17:0",
        "closed",
        "",
        None,
    ],
]
EDGE_CASE_TIMES = [
    *[
        "2021-03-14 02:30:00",
        "2021-11-07 01:30:00",
        "2020-02-29",
        "  2021-03-15 08:00:00 ",
    ],
    *[
        "2021-02-29",
        "2021-03-14 24:00:00",
        "2021-03-14 23:59:60",
        "0000-01-01",
        "2021-3-14",
    ],
    *[
        "2021-03-14T10:00:00",
        "2021-03-14 10:00",
        "2021-03-14 10:00:00.5",
        "2021-03-14\n",
    ],
    *["\t2021-03-14", "2021-03-14  10:00:00", "٢٠٢١-٠٣-١٤", "2021", "n/a", "", " "],
]
COUNTS = [
    *["0", "1", "+2", "-3", " 4 ", "1.9", "-0.9", "007", "2147483647.9", "-2147483648"],
    *[
        "2147483648",
        "1e3",
        "1.",
        ".5",
        "1,200",
        "\t1",
        "1\n",
        "٣",
        "two",
        "",
        " ",
        None,
    ],
]
PHRASES = [
    "good pizza",
    "Good  Pizza ",
    "slow",
    "slow oven",
    "é",
    "😋",
    "￮",
    "",
    " ",
    None,
]
WORDS = [
    *[
        "pizza",
        "pizza",
        "Thin crust",
        "thin CRUST",
        "crème brûlée",
        "the",
        "and",
        "of",
        "ok",
    ],
    *[
        "slow",
        "oven,",
        "top-notch",
        "42",
        "😋",
        "漢字語",
        "𝒶𝒷𝒸",
        "waiter",
        "sauce.",
        "it's",
    ],
]
SPACES = [" ", " ", " ", "  ", "\n", "\t", "\xa0", " ", "　", "\x1c", "\x85"]
TIP_TEXTS = [
    "plain",
    'a "quote", a comma',
    "line\r\nbreak\n",
    "back\\",
    ' "x" ',
    "",
    None,
]

MALFORMED_JSON = [
    *[
        None,
        "",
        "null",
        "[]",
        "7",
        "timeout",
        "{}",
        '{"business_id": 7}',
        '{"business_id": null}',
    ],
    *[
        '{"business_id": "b1"',
        '{"business_id": "b1"} x',
        '{"business_id": "b1"}, {"a": 1}',
    ],
    *['[{"business_id": "b1"}]', "{'business_id': 'b1'}", '{"Business_ID": "b1"}'],
    '{"business_id": "b1"}]',
    '{"other": {"business_id": "b1"}}',
]
MISTYPED_JSON = [
    '{"business_id": "b2", "name": 5, "is_open": "1", "latitude": "3.5", "longitude": 4}',
    ' {"business_id": "b3", "hours": "always", "is_open": true, "city": ["x"], "state": "NM"} ',
    '{"business_id": "b4", "hours": {"monday": 9, "sunday": "1:0-2:0"}, "is_open": 1.5}',
    '{"hours": [{"monday": "1:0-2:0"}], "name": {"name": "x"}, "business_id": "b5", "city": "Z"}',
]
MALFORMED_CSV = [
    *[None, "", ",,,,", "u1,hot,x,2021-03-14", "u1,hot,x,2021-03-14,1,extra"],
    *[
        'u1,hot,"open,2021-03-14,1',
        'u1,hot,st"ray,2021-03-14,1',
        'u1,hot,"a"b,2021-03-14,1',
    ],
    *[
        'u1,hot, "a",2021-03-14,1',
        "u1,hot,bare\nbreak,2021-03-14,1",
        "u1,hot,x,2021-03-14,1\n",
    ],
    *[",".join(RAW_TIPS.names), ",".join(f'"{name}"' for name in RAW_TIPS.names)],
    '"u1","hot","","2021-03-14",""',
    'u1,hot,"""",2021-03-14,1',
]


def generate_edge_case_inputs(seed: int = 1) -> dict[str, list[dict[str, Any]]]:
    """Generate records for each raw input, with about a third skewed to one business and user."""
    rng = Random(seed)
    choice = rng.choice

    def random_business_id() -> str | None:
        return (
            "hot" if rng.random() < 0.33 else choice([*BUSINESS_IDS, "unknown", None])
        )

    def random_user_id() -> str | None:
        return (
            "busy" if rng.random() < 0.33 else choice([*USER_IDS[:-3], "unknown", None])
        )

    def random_timestamp() -> datetime:
        start = choice(
            ["2021-03-13", "2021-03-13", "2021-11-06", "2021-12-31", "2023-12-31"]
        )
        return datetime.fromisoformat(start) + timedelta(
            minutes=30 * rng.randrange(120)
        )

    def random_timestamp_str() -> str:
        return (
            choice(EDGE_CASE_TIMES) if rng.random() < 0.3 else str(random_timestamp())
        )

    def make_business(business_id: str) -> dict[str, Any]:
        return {
            "business_id": business_id,
            "name": choice(["Café", "Café", "", None]),
            "address": choice(["1 Main St", "1 Main St", None]),
            "city": "Mesa" if business_id == "hot" else choice(CITIES),
            "state": "AZ" if business_id == "hot" else choice(STATES),
            "postal_code": choice(["01001", "", None]),
            "latitude": choice([0.0, 0.0, 0.001, rng.uniform(0, 0.004), 91.0, None]),
            "longitude": choice([179.9995, -179.9995, -179.999, 179.9981, 0.0, None]),
            "is_open": choice([1, 1, 1, 1, 0, None]),
            "categories": choice(CATEGORIES),
            "hours": choice(
                [None, *[{day: choice(OPENING_INTERVALS) for day in WEEKDAYS}] * 3]
            ),
        }

    def make_review(review_id: str) -> dict[str, Any]:
        return {
            "review_id": review_id,
            "user_id": random_user_id(),
            "business_id": random_business_id(),
            "date": (
                None
                if rng.random() < 0.05
                else random_timestamp().replace(microsecond=choice([0, 7]))
            ),
            "stars": choice([0, 1, 1, 2, 3, 4, 5, None]),
            "cool": choice([0, 1, -2, 2**31 - 1, None]),
            "funny": choice([0, 1, 2**31 - 1]),
            "useful": choice([0, 3]),
        }

    def random_text() -> str | None:
        length = choice([None, 0, 3, 24, 27, 30, 60, 400])
        if length is None:
            return None
        return "".join(choice(WORDS) + choice(SPACES) for _ in range(length))

    def random_keywords() -> list[str | None] | None:
        keywords = [
            choice([*PHRASES, f"w{rng.randrange(40)}"]) for _ in range(rng.randrange(7))
        ]
        return None if rng.random() < 0.1 else keywords

    def make_tip() -> dict[str, str | None]:
        date = None if rng.random() < 0.05 else random_timestamp_str()
        values = (
            random_user_id(),
            random_business_id(),
            choice(TIP_TEXTS),
            date,
            choice(COUNTS),
        )
        return dict(zip(RAW_TIPS.names, values, strict=True))

    def make_checkin(business_id: str) -> dict[str, str | None]:
        timestamps = [
            random_timestamp_str()
            for _ in range(300 if business_id == "hot" else rng.randrange(12))
        ]
        return {
            "business_id": business_id,
            "date": choice([", ", ","]).join(timestamps),
        }

    def make_feed(lines: list[str | None]) -> list[dict[str, Any]]:
        rng.shuffle(lines)
        return [
            {
                "line_id": 2**40 + 7 * n,
                "received_at": random_timestamp().replace(hour=0),
                "line": line,
            }
            for n, line in enumerate(lines)
        ]

    businesses = [make_business(business_id) for business_id in BUSINESS_IDS]
    tips = [make_tip() for _ in range(250)]
    keyword_review_ids = [f"r{rng.randrange(520)}" for _ in range(400)] + ["r1"] * 150
    changed_review_ids = [f"r{rng.randrange(450, 560)}" for _ in range(120)] + [
        "r2"
    ] * 60
    review_changes = [
        {
            "change_id": 5 * n,
            "changed_at": random_timestamp().replace(hour=0, minute=0),
            **make_review(review_id),
        }
        for n, review_id in enumerate(
            rng.sample(changed_review_ids, len(changed_review_ids))
        )
    ]
    business_updates = [
        json.dumps(make_business(random_business_id() or "new")) for _ in range(90)
    ]
    return {
        "raw_business": businesses + businesses[:3] + businesses[:1] * 15,
        "raw_checkins": [
            *[
                make_checkin(business_id)
                for business_id in [*BUSINESS_IDS[:-3], "hot", "b1", "unknown"]
            ],
            {"business_id": "b24", "date": None},
        ],
        "raw_users": [
            {
                "user_id": key,
                "name": choice(["Zoë ", "", None]),
                "member_since": choice([random_timestamp(), None]),
            }
            for key in USER_IDS
        ],
        "raw_reviews": [
            make_review(f"r{n}") | {"text": random_text()} for n in range(500)
        ],
        "raw_tips": tips + tips[:20],
        "raw_keywords": [
            {"review_id": review_id, "keywords": random_keywords()}
            for review_id in keyword_review_ids
        ],
        "business_feed": make_feed(
            [*business_updates, *business_updates[:20], *MALFORMED_JSON, *MISTYPED_JSON]
        ),
        "review_feed": review_changes + review_changes[::9],
        "tip_feed": make_feed(
            [
                *[to_csv_line(make_tip()) for _ in range(150)],
                *MALFORMED_CSV,
                *MALFORMED_CSV[-2:],
            ]
        ),
        "stop_words": [{"word": word} for word in ("the", "and", "of")],
        "late_business_feed": make_feed(
            [
                *MALFORMED_JSON,
                *[
                    json.dumps(make_business(key))
                    for key in ["unknown", "b1", "b2"] * 4
                ],
            ]
        ),
        "user_feed": [
            {
                "change_id": n % 7,
                "changed_at": datetime(2025, 1, 3 - n % 7 // 3),
                "user_id": key,
            }
            | {"name": f"name {n % 7}" if n % 7 else None}
            for n, key in enumerate(
                ["u1", "busy", "busy", "busy", "Unknown", "unknown", "new"] * 2
            )
        ],
    }


def to_csv_line(tip: dict[str, str | None]) -> str:
    """Serialize a tip as a CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(tip[name] for name in RAW_TIPS.names)
    return buffer.getvalue().removesuffix("\r\n")
