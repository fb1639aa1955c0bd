"""Small synthetic test tables, including deliberately malformed lines and invalid values."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from ratewright.sources.tables import SCHEMAS, table_path
from tests.helpers import arrow_table

GUEST = 7
# Some ids share their low 32 bits, and some are at the limits of the 64-bit range.
USERS = [GUEST, GUEST + 2**32, -(2**63), 2**63 - 1, 0, -5, *range(100, 124)]
ITEMS = [10, 10 + 2**32, -(2**63), 2**63 - 1, 2**63 - 2, 0, *range(20, 44)]
APRIL = datetime(2024, 4, 1, tzinfo=timezone.utc)

MALFORMED_LINES = [
    "",
    "   ",
    " \t ",
    "user::item::stars::time",
    "1::11::3.5::101",
    "2::10::4.0::102",
    "2::11::::103",
    "3::10::2::2023-07-03",
    "3::11::1",
    "3::11",
    "::12::3::106",
    "4:::12::3::107",
    "4,12,3,107",
    "4:: 12::3::107",
    "4::12::3 ::107",
    "4::12::3::107::ラ::" + "ü" * 20_000,
    "0000000000000000000000005::+12::-1::-1",
    "9223372036854775807::-9223372036854775808::2147483647::9223372036854775807",
    "9223372036854775808::12::3::1",
    "5::12::2147483648::9223372036854775808",
    "5::12::9223372036854775808.5::1",
    "5::12::NaN::1",
    "5::12::1e1::1",
    "5::12::3.::1",
    "5::12::.5::1",
    "5::12::3d::1",
    "5::12::★★★::1",
    "5::12::3::1 ",
    "#5::12::3::1",
    "5::NULL::3::1",
]
FILE_NAMES = ["a.dat", "A.dat", "", "_hidden", "dir/ü *[1]%20=.dat", "x" * 300]


def make_synthetic_ratings(seed: int = 0) -> list[tuple]:
    """Generate latent-factor ratings for 60 users and 30 items; GUEST accounts for a third."""
    factor_rng = np.random.default_rng(0)
    user_ids = [*USERS, *range(200, 230)]
    user_factors = factor_rng.normal(size=(len(user_ids), 2))
    item_factors = factor_rng.normal(size=(len(ITEMS), 2))
    rng = np.random.default_rng(seed + 1)
    user_indices = [*rng.integers(len(user_ids), size=1_000), *[0] * 500]
    rows = []
    for user, item in zip(
        user_indices, rng.integers(len(ITEMS), size=len(user_indices))
    ):
        rating = (
            3 + 0.8 * user_factors[user] @ item_factors[item] + rng.normal(scale=0.1)
        )
        rows.append(
            (
                user_ids[user],
                ITEMS[item],
                np.rint(2 * rating) / 2,
                int(rng.integers(400)),
            )
        )
    return rows


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate all eight tables with nulls, ties, duplicates, extreme values and hot keys."""
    rng = random.Random(1)

    def make_user_item_pair() -> tuple:
        user = GUEST if rng.random() < 1 / 3 else rng.choice([None, *USERS])
        return user, ITEMS[0] if rng.random() < 1 / 4 else rng.choice([None, *ITEMS])

    def make_rating() -> tuple:
        rating = rng.choice(
            [None, nan, inf, -inf, -1.0, 0.0, 4.25, 10.0, *[1.0, 3.5, 4.0, 5.0] * 8]
        )
        return (
            *make_user_item_pair(),
            rating,
            rng.choice([None, -1, 0, 86_399, 86_400, 5, 5, 1_700_000_000_000]),
        )

    def make_vector() -> list[float]:
        return [rng.uniform(-2, 2) for _ in range(3)]

    def make_timestamp() -> datetime:
        days = rng.randrange(10)
        microseconds = rng.choice([0, -1, 43_200_000_000])
        return APRIL + timedelta(days=days, microseconds=microseconds)

    def make_recommendation() -> dict | None:
        return (
            None
            if rng.random() < 0.1
            else {"item_id": make_user_item_pair()[1], "prediction": rng.random()}
        )

    def make_served_list() -> list | None:
        length = rng.choice([None, 0, 3, 10, 10, 25])
        return (
            None if length is None else [make_recommendation() for _ in range(length)]
        )

    all_item_ratings = [(USERS[1], item, 3.0, 1) for item in [*ITEMS, 999]]
    singleton_ratings = [(500, 600, 5.0, None), (501, ITEMS[0], 2.0, 1)]
    duplicate_top_ratings = [(USERS[6], ITEMS[2], 10.0, None)] * 60
    messages = [
        (message_id, *make_rating(), make_timestamp()) for message_id in range(150)
    ]
    messages += [(150, USERS[1], 888, 4.0, 1, APRIL), (151, 777, 888, 4.0, 1, APRIL)]
    shared_vector = make_vector()
    predictions = [None, nan, inf, -0.25, -1e-30, 1.0, 2.5, 2.5, 3.3, 4.75, 6.0]
    lines = [
        f"{rng.randrange(9)}::{rng.randrange(15)}::{rng.randrange(6)}::1"
        for _ in range(90)
    ]
    return {
        "rating_lines": [
            (rng.choice(FILE_NAMES), line) for line in lines + MALFORMED_LINES * 2
        ]
        + [("only blank", "")],
        "ratings": [make_rating() for _ in range(400)]
        + all_item_ratings
        + singleton_ratings
        + duplicate_top_ratings,
        "holdout_ratings": [make_rating() for _ in range(200)]
        + [(777, 888, 3.0, 1), (USERS[1], ITEMS[3], 3.0, 1), (998, ITEMS[3], -1.0, 1)]
        + [(GUEST, ITEMS[1], 4.0, 1)] * 100,
        "rating_feed": messages + messages[::4],
        "user_factors": [(user, make_vector()) for user in [*USERS[:-4], 998]]
        + [(USERS[-4], [0.0] * 3)],
        "item_factors": [(item, make_vector()) for item in [*ITEMS[:14], 999]]
        + [(item, shared_vector) for item in ITEMS[14:26]]
        + [(ITEMS[26], [0.0] * 3), (ITEMS[27], [2 * x for x in shared_vector])],
        "candidate_scores": [
            (
                rng.choice(["a", "A", "a ", "é"]),
                *make_user_item_pair(),
                rng.choice(predictions),
            )
            for _ in range(1_200)
        ]
        + [
            ("unusable", GUEST, ITEMS[0], nan),
            ("unmatched", 1, 1, 1.0),
            ("huge", 777, 888, 3e38),
        ],
        "served_lists": [
            (user, make_served_list(), None if rng.random() < 0.1 else make_timestamp())
            for user in [*USERS[3:], 777]
        ]
        + [(GUEST, [make_recommendation() for _ in range(12)], APRIL)],
    }


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as three Parquet files; missing tables are written with no rows."""
    for name, schema in SCHEMAS.items():
        path = Path(table_path(str(data_dir), name))
        path.mkdir(parents=True)
        for index in range(3):
            rows = tables.get(name, [])[index::3]
            pq.write_table(arrow_table(rows, schema), path / f"{index}.parquet")
    return str(data_dir)
