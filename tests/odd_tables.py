"""Generators for small edge-case versions of all tables.

All data is synthetic, including the corrupted messages and email addresses. Keys, log sequence
numbers (LSNs) and timestamps are drawn from small value sets so that ties, duplicates and exact
boundary values occur frequently.
"""

import base64
import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.builders import event, to_epoch_micros, to_epoch_millis

BIG_ID = 2**40 + 7
UNKNOWN_ID = 999

# Each timestamp is a cutoff used by a job, except the one inside a daylight-saving gap.
BOUNDARY_TIMESTAMPS = [
    datetime(2025, *parts)
    for parts in [
        (2, 3),
        (2, 17),
        (3, 3),
        (3, 9, 2, 30),
        (3, 10),
        (3, 17),
        (3, 21),
        (3, 24),
    ]
]
TIME_OFFSETS_MS = [
    -86_400_000,
    -1,
    0,
    0,
    1,
    9_999,
    10_000,
    600_000,
    600_001,
    1_800_000,
    1_800_001,
    3_600_000,
    86_400_000,
]

TEXTS = [
    None,
    "",
    " \u00a0\t",
    "Extra cheese please",
    "extra EXTRA extra sauce, no cheese",
    "Don't add jalapeño, 2x extra_cheese; café SPICY-hot",
    'say "hi"\nthen ring\\knock\u2028twice',
    "cafe\u0301 без ЛУКА 少放盐 🔥spicy🔥",
    "\U0001d4b6bc abc",
    "the and it",
    "rice " * 300 + "last",
]
NAMES = [
    "Ada",
    "ada",
    " Ada",
    "Zoë Rice",
    "Noodle Hall",
    "Noodle Hall",
    "",
    "～ wide",
    "\U0001f35c bowl",
]
CATEGORIES = [
    "Grill",
    "grill",
    "",
    None,
    "Noodle Hall",
    *(f"Kitchen {n}" for n in range(9)),
]
EMAILS = [
    None,
    "",
    "  ",
    "nobody@post.example",
    " NOBODY@post.example",
    "a@post.example",
    " A@Post.example ",
]
PRICES = [
    Decimal(text)
    for text in [
        "0.00",
        "1.27",
        "1.28",
        "-1.28",
        "-1.29",
        "327.68",
        "99999999.99",
        "-99999999.99",
    ]
]

NON_OBJECT_PAYLOADS = [
    None,
    "",
    " ",
    "ping",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"op":"c","after":{"id":1}}]',
    "{",
]
MALFORMED_NUMBERS = ["seven", "7", 1.5, 2.0, True, 2**63, [1], {"id": 1}, ""]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = Random(seed)
    orders = {key: _random_order(rng, key) for key in [*range(-2, 260), BIG_ID]}
    prior_orders = [
        rng.choice([row, row, _random_order(rng, key), {**row, "description": None}])
        for key, row in orders.items()
    ]
    return {
        "customers": [
            (key, rng.choice(NAMES), rng.choice(EMAILS)) for key in [*range(12), BIG_ID]
        ],
        "restaurants": [
            (key, (NAMES + CATEGORIES[5:])[key], CATEGORIES[key]) for key in range(14)
        ],
        "menu_items": [
            (key, _key(rng, 3), rng.choice(NAMES), rng.choice(PRICES))
            for key in range(16)
        ],
        "food_orders": list(orders.values()),
        "food_orders_prior": [*rng.sample(prior_orders, 150), _random_order(rng, 5000)],
        "order_messages": _simulate_delivery(
            rng,
            [("dining.public.orders", payload) for payload in _generate_order_log(rng)],
        ),
        "dimension_messages": _simulate_delivery(rng, _generate_dimension_log(rng)),
        "order_requests": _generate_requests(rng),
        "staged_rows": _generate_staged_rows(rng),
        "search_requests": list(
            enumerate(
                [
                    *TEXTS,
                    *NAMES,
                    "\u00a0Noodle Hall\n",
                    "noodle hall",
                    "Grill",
                    "?!",
                    "%",
                    "last",
                ]
            )
        ),
    }


def _random_timestamp(rng: Random) -> datetime:
    return rng.choice(BOUNDARY_TIMESTAMPS) + timedelta(
        milliseconds=rng.choice(TIME_OFFSETS_MS)
    )


def _key(rng: Random, num_keys: int) -> int | None:
    """Return a skewed foreign key: the hot key a third of the time, and occasionally null or unmatched."""
    return rng.choices(
        [1, rng.randrange(num_keys), None, UNKNOWN_ID, BIG_ID], [10, 17, 1, 1, 1]
    )[0]


def _random_order(rng: Random, key: int) -> dict:
    edge_case_timestamps = [
        None,
        datetime(1969, 12, 31, 23, 59, 58, 500_000),
        datetime(1969, 12, 31, 23, 59, 59, 1),
    ]
    return {
        "id": key,
        "customer_id": _key(rng, 6),
        "restaurant_id": _key(rng, 14),
        "menu_item_id": _key(rng, 8),
        "quantity": rng.choice([1, 1, 2, 0, -3, 2_000_000_000]),
        "description": rng.choice(TEXTS),
        "created_at": (
            rng.choice(edge_case_timestamps)
            if rng.random() < 0.1
            else _random_timestamp(rng)
        ),
    }


def _random_event(rng: Random, before: dict, after: dict) -> dict:
    op = rng.choice(
        [*"ccccuuuuuurddd", "create", "update", "read", "delete", "C", "c ", None, 5]
    )
    sent_ts_ms = rng.choice([None, 1, 2, 3])
    source = {
        "lsn": rng.choice([None, "high", *range(-2, 40)]),
        "ts_ms": (
            None if rng.random() < 0.05 else to_epoch_millis(_random_timestamp(rng))
        ),
        "txId": rng.choice([None, *range(6)]),
        "table": rng.choice(["orders", None, {"name": [1, "x"]}]),
        "snapshot": rng.choice(["true", False]),
    }
    return {
        "before": (
            before
            if op == "d" or rng.random() < 0.4
            else rng.choice([None, None, "gone", []])
        ),
        "after": None if op == "d" else after,
        "source": source if rng.random() < 0.95 else rng.choice([None, "log"]),
        "op": op,
        "ts_ms": sent_ts_ms,
    }


def _random_order_image(rng: Random, key: int) -> dict:
    image = _random_order(rng, key)
    image["created_at"] = image["created_at"] and to_epoch_micros(image["created_at"])
    corruption_draw = rng.random()
    if corruption_draw < 0.12:
        image[rng.choice(["id", "customer_id", "quantity", "created_at"])] = rng.choice(
            MALFORMED_NUMBERS
        )
    elif corruption_draw < 0.25:
        schema_violations = [
            {"quantity": 2**31},
            {"description": {"a": [1]}},
            {"ID": 5},
            {"a.b": 1.5},
            {"tip": False},
        ]
        image |= rng.choice(schema_violations)
    elif corruption_draw < 0.3:
        del image[rng.choice(list(image))]
    return image


def _generate_order_log(rng: Random) -> list[dict]:
    keys = [
        rng.choice([1, rng.randrange(40), rng.randrange(250, 270)]) for _ in range(520)
    ] + [BIG_ID, -1]
    events = [
        _random_event(rng, _random_order_image(rng, key), _random_order_image(rng, key))
        for key in keys
    ]
    # An order whose primary key changes repeatedly, returning to its original value once along the way.
    order_ids = [700, 701, 702, 700, *range(703, 710)]
    for lsn, (old_id, new_id) in enumerate(zip(order_ids, order_ids[1:]), 100):
        events += [event("d", old_id, lsn), event("c", new_id, lsn, customer_id=2)]
    # Cancellations on and just outside the boundaries of the ten-minute window.
    for key, lifetime_ms in enumerate([0, 600_000, 600_001, -1], 800):
        created_at = BOUNDARY_TIMESTAMPS[0] + timedelta(minutes=7)
        events += [
            event("c", key, key, created_at),
            event("d", key, key + 50, created_at + timedelta(milliseconds=lifetime_ms)),
        ]
    return events


def _generate_dimension_log(rng: Random) -> list[tuple[str, dict]]:
    def make_row_image(key: int) -> dict:
        cents = rng.choice([*(int(price * 100) for price in PRICES), 10**10])
        encoded_price = base64.b64encode(
            cents.to_bytes(rng.choice([5, 8]), signed=True)
        ).decode()
        return {
            "id": key,
            "name": rng.choice([*NAMES[:2], None]),
            "email": rng.choice(EMAILS),
            "category": rng.choice(CATEGORIES[:4]),
            "restaurant_id": _key(rng, 3),
            "price": (
                encoded_price
                if rng.random() < 0.8
                else rng.choice(["fw==", "gA==", "", "no base64!", 1234, None])
            ),
        }

    events = []
    for _ in range(320):
        table = rng.choice(
            ["customers", "restaurants", "menu_items"] * 4 + ["orders", "Customers"]
        )
        key = _key(rng, 12)
        events.append(
            (
                f"dining.public.{table}",
                _random_event(rng, make_row_image(key), make_row_image(key)),
            )
        )
    # Link accounts into one long chain, each sharing a historical email address with the next.
    linked_ids = rng.sample(range(100, 200), 24)
    for index, key in enumerate(linked_ids):
        events += [
            (
                "dining.public.customers",
                event("u", key, n, email=f"{index + n}@post.example"),
            )
            for n in (0, 1)
        ]
    return [
        *events,
        ("dining.public.customers", event("d", 3, 99)),
        ("dining.public.customers", event("d", 77, 99)),
    ]


def _make_corrupted_payloads(text: str) -> list[str]:
    return [
        text[:-1],
        text[: len(text) // 2],
        text + " x",
        text + "}",
        text + "]",
        f"{text},{text}",
        text[:-1] + ",}",
        text[:-1] + ',"x":NaN}',
        text[:-1] + ',"op":"a\tb"}',
        text.replace('"', "'"),
    ]


def _serialize(rng: Random, payload: dict, damage: float) -> str | None:
    text = json.dumps(
        payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, None, 1])
    )
    return (
        rng.choice([*NON_OBJECT_PAYLOADS, *_make_corrupted_payloads(text)])
        if rng.random() < damage
        else f"{text}\n"
    )


def _simulate_delivery(rng: Random, events: list[tuple[str, dict]]) -> list[tuple]:
    """Simulate broker delivery with out-of-order events, duplicates, corrupted payloads and offset gaps."""
    sent_events = events + rng.sample(events, len(events) // 10)
    rng.shuffle(sent_events)
    messages, offset = [], 4000
    for topic, payload in sent_events:
        envelopes = [
            {"schema": None, "payload": payload},
            {"payload": payload, "schema": {"fields": []}, "op": "d"},
            payload,
        ]
        envelope = rng.choice([*envelopes, {**payload, "payload": "none"}])
        text = _serialize(
            rng, envelope, damage=0.1 if "txId" in str(payload["source"]) else 0
        )
        offset += rng.choice([1] * 30 + [2, 5000])
        received_at = _random_timestamp(rng) + timedelta(
            microseconds=rng.choice([0, 0, 999])
        )
        messages.append(
            (
                None,
                text if text is None else text.encode(),
                topic,
                offset // 64 % 3,
                offset,
                received_at,
            )
        )
    return messages


def _generate_requests(rng: Random) -> list[tuple]:
    edge_case_values = [
        *MALFORMED_NUMBERS,
        None,
        0,
        "-0",
        "007",
        " 7",
        "7\n",
        "+7",
        "٧",
        1e30,
        2**31,
        str(2**63),
    ]
    bodies = []
    for _ in range(170):
        body = {
            field: value
            for field, value in _random_order(rng, 0).items()
            if field != "created_at"
        }
        for field in rng.sample(list(body), rng.choice([0, 0, 1, 2])):
            body[field] = rng.choice(edge_case_values)
        if rng.random() < 0.05:
            body["Quantity"] = body.pop("quantity")
        bodies.append(_serialize(rng, body, damage=0.1))
    timestamped_bodies = [(_random_timestamp(rng), body) for body in bodies]
    offsets_seconds = [0, 0, 5, 10, 20, 30.000001, 41, 50, 70, 200]
    for _ in range(50):
        timestamped_bodies.append(
            (
                BOUNDARY_TIMESTAMPS[0] + timedelta(seconds=rng.choice(offsets_seconds)),
                rng.choice([*bodies[:3], None]),
            )
        )
    rng.shuffle(timestamped_bodies)
    requests = [(key, *request) for key, request in enumerate(timestamped_bodies)]
    return requests + rng.sample(requests, 30)


def _generate_staged_rows(rng: Random) -> list[tuple]:
    keys = [1, 2, "3", "-4", 600, 601, BIG_ID]
    valid_timestamps = [
        "2025-03-09 02:30:00",
        "2025-02-01 18:30:00.5",
        "2024-02-29 23:59:59.999999",
    ]
    invalid_timestamps = [
        "2025-02-30 10:00:00",
        "2025-02-01",
        "2025-02-01T18:30:00",
        "2025-02-01 24:00:00",
        valid_timestamps[2] + "9",
        5,
    ]
    values_by_field = {
        "id": (keys, MALFORMED_NUMBERS),
        "customer_id": (keys, MALFORMED_NUMBERS),
        "restaurant_id": (keys, MALFORMED_NUMBERS),
        "quantity": ([0, -1, "2"], [2**31, *MALFORMED_NUMBERS]),
        "description": (TEXTS, [42, ["mild"]]),
        "created_at": (
            valid_timestamps,
            [*invalid_timestamps, "2025-02-01 18:30:60", "0000-01-01 00:00:00"],
        ),
        "name": (NAMES, [42, *("🍜" * n for n in (100, 101, 150, 151))]),
        "email": (EMAILS, ["e" * 150, "e" * 151]),
        "category": (CATEGORIES, ["c" * 100, " " * 101]),
        "price": (
            ["1.005", "-3.505", 2.675, 7, "99999999.994"],
            ["99999999.995", -(10**8), "1e2", 1e30, "4,50", "", True],
        ),
    }
    rows = []
    for row_id in range(420):
        row = {}
        for field, (valid_values, edge_case_values) in values_by_field.items():
            if rng.random() < 0.92:
                row[field] = rng.choice(
                    valid_values if rng.random() < 0.8 else [None, *edge_case_values]
                )
        target_table = rng.choice(
            ["orders"] * 4 + ["menu_items"] * 3 + ["customers", "restaurants", "Orders"]
        )
        rows.append(
            (
                row_id,
                target_table,
                _random_timestamp(rng),
                _serialize(rng, row, damage=0.06),
            )
        )
    return rows + rng.sample(rows, 30)
