"""Generate small raw tables of synthetic edge-case data for tests.

Keys are sampled from a small pool to produce duplicates, collisions and one hot key. Nullable
columns frequently contain nulls.
"""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tablewright.jobs.conventions import GENDERS, ORDER_STATUSES, PAYMENT_METHODS
from tablewright.jobs.loads.seeds import ACCOUNT_HEADER, MEMBER_TYPES

TEXTS = [
    *["", " ", " pad ", "a,b", '"', '""', 'say "hi"', "\\", 'end\\"'],
    *["\\N", "null", "#note", "a_b"],
    *[
        "two\nlines",
        "cr\rinside",
        "crlf\r\n",
        "\n",
        "tab\there",
        "nul\0",
        "﻿bom",
        "\x85 ",
    ],
    *["é", "é", "😀😀 ｚｚ", "￿", "o'clock", "Ann", "ann", "x" * 300 + "  "],
]
IDS = [*[1] * 12, *range(-2, 30), -(2**63), 2**63 - 1, 2**53 + 1]
INTS = [0, 1, 2, 3, 5, 8, -1, -700, 1999, 2000, 35000, 2**31 - 1, -(2**31)]
DAYS = [date(1582, 10, 10), date(1969, 12, 31), date(2024, 2, 29), date(9998, 12, 31)]
DAYS += [date(2024, 3, 1) + timedelta(days) for days in range(0, 520, 23)] + [
    date(2025, 6, 1)
]
TIMES = [
    datetime(1500, 1, 31, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 2, 29, 23, 59, 59, 10),
]
TIMES += [
    datetime(2025, 1, 31) + timedelta(days=n, microseconds=n % 3 * 250000)
    for n in range(40)
]
EXTRACT_TIMES = [datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 24)]
EXTRACT_TIMES += [datetime(2024, 3, 24, 0, 0, 0, 500), datetime(2025, 2, 10)]
STATUSES = [*ORDER_STATUSES * 3, "Placed", "returned ", "", "😀", "￿"]
EMAILS = [
    "a@mail001.example",
    "a@mail😀é1.example",
    "a@mail001.example\n",
    "@",
    "x@y@z",
    *TEXTS[:9],
]

INTEGER_TEXTS = ["0", "007", "-5", "-0"] * 6
INTEGER_TEXTS += ["2147483648", "9223372036854775808", "+1", " 1", "1\n", "١"]
DECIMAL_TEXTS = ["1.5", "-0.0000005", "3", "0.1234564999"] * 6
DECIMAL_TEXTS += ["1.", ".5", "1e3", "9" * 23, "9" * 400]
BOOLEAN_TEXTS = ["true", "FALSE", "True"] * 6 + ["1", "t", "falſe"]
DATE_TEXTS = ["2024-02-29", "0001-01-01", "1582-10-10"] * 6 + [
    "2023-02-29",
    "2024-2-9",
    "2024",
]
TIMESTAMP_TEXTS = ["2024-03-10 02:30:00"] * 18
TIMESTAMP_TEXTS += ["2024-01-01", "2024-01-01 24:00:00", "2024-01-01 00:00:00.5"]
BIRTH_DATE_TEXTS = [
    "02/29/2024",
    "02/29/2023",
    "10/10/1582",
    "01/01/0000",
    "12/31/9999",
    "2/3/2024",
]
BIRTH_DATE_TEXTS += [
    "13/01/2024",
    "01/01/2024\n",
    " 01/01/2024",
    "01/01/20245",
    "01-01-2024",
    "",
]
MALFORMED_LINES = [
    "",
    '"',
    'a"b,c',
    '"a"b,c',
    "a\nb",
    '"a" ,b',
    ",",
    '""',
    "1,2,3",
    "x\r",
]


def write_edge_case_tables(
    output_dir: Path, seed: int = 1, rows: int = 160, extreme: bool = True
) -> str:
    """Write the edge-case tables to ``output_dir`` as Parquet and return its path.

    With ``rows=0``, all tables except ``csv_headers`` are empty. With ``extreme=False``, date and
    timestamp columns are limited to 2024 and 2025.
    """
    dates, timestamps = (
        [value for value in pool if extreme or value.year in (2024, 2025)]
        for pool in (DAYS, TIMES)
    )
    rng = random.Random(seed)

    def generate_table(
        column_specs: Mapping[str, tuple[pa.DataType, Sequence]], **overrides: list
    ) -> pa.Table:
        num_rows = len(next(iter(overrides.values()))) if overrides else rows
        columns = {}
        for name, (data_type, pool) in column_specs.items():
            sampled_values = (
                None if rng.random() < 0.1 else rng.choice(pool)
                for _ in range(num_rows)
            )
            columns[name] = pa.array(
                overrides[name] if name in overrides else list(sampled_values),
                data_type,
            )
        return pa.table(columns)

    def generate_csv_record(pools: Sequence[Sequence[str]]) -> str:
        values = ["" if rng.random() < 0.1 else rng.choice(pool) for pool in pools]
        return ",".join(
            (
                '"' + value.replace('"', '""') + '"'
                if set(value) & set('",\r\n') or rng.random() < 0.2
                else value
            )
            for value in values
        )

    def sample_timestamps(batch_indices: Sequence[int]) -> list:
        return [
            rng.choice([None, *timestamps[: 12 + 8 * batch_index]])
            for batch_index in batch_indices
        ]

    key_spec = (pa.int64(), IDS)
    text_spec = (pa.string(), TEXTS)
    timestamp_spec = (pa.timestamp("us"), timestamps)
    person_specs = {"id": key_spec, "first_name": text_spec, "last_name": text_spec}
    order_specs = {
        "id": (pa.int64(), [*IDS, *range(30, 90)]),
        "user_id": key_spec,
        "order_date": (pa.date32(), dates),
        "status": (pa.string(), STATUSES),
        "store_code": (pa.string(), ["S1", "S11", "s1", "", " "]),
        "receipt_no": (pa.int64(), [0, 200, 1200, *range(1, 12)]),
        "item_count": (pa.int32(), INTS),
        "coupon_codes": (pa.string(), ["", ",", "A", "A,,A, b,", " "]),
    }
    user_specs = {
        **person_specs,
        "email": (pa.string(), EMAILS),
        "gender": (pa.string(), [*GENDERS * 9, *TEXTS]),
        "ip_address": (pa.string(), ["10.0.0.1", "100.2", "::1", "", "."]),
        "updated_at": timestamp_spec,
    }

    shipping_type = pa.struct(
        [("carrier", pa.string()), ("parcel_grams", pa.list_(pa.int32()))]
    )
    shipping_values = [
        {"carrier": c, "parcel_grams": g}
        for c in ("post", None)
        for g in ([], [1, None], None)
    ]
    batch_indices = [3 * row_index // max(rows, 1) for row_index in range(rows)]
    order_updates = generate_table(
        {
            "change_id": key_spec,
            "batch_no": (pa.int32(), ()),
            **order_specs,
            "item_count": key_spec,
            "updated_at": timestamp_spec,
            "channel": (pa.string(), ["web", "Web", ""]),
            "shipping": (shipping_type, shipping_values),
        },
        change_id=rng.sample(range(-rows, rows), rows),
        batch_no=[(-3, 2, 10)[batch_index] for batch_index in batch_indices],
        updated_at=sample_timestamps(
            [batch_index + 1 for batch_index in batch_indices]
        ),
    )

    user_ids = sorted(set(IDS)) if rows else []
    extract_rows, user_states = [], {}
    for batch_index, extracted_at in enumerate(EXTRACT_TIMES):
        user_updates = generate_table(
            user_specs,
            id=user_ids,
            updated_at=sample_timestamps([batch_index] * len(user_ids)),
        )
        for row in user_updates.to_pylist():
            state = user_states.setdefault(row["id"], row)
            state.update(
                {name: value for name, value in row.items() if rng.random() < 0.25}
            )
            if rng.random() < 0.6 + 0.1 * batch_index and row["id"] < 10 ** (
                1 + 6 * batch_index
            ):
                extract_rows.append({**state, "extracted_at": extracted_at})

    member_pools = [
        INTEGER_TEXTS,
        TEXTS,
        BOOLEAN_TEXTS,
        INTEGER_TEXTS,
        DECIMAL_TEXTS,
        DATE_TEXTS,
        TIMESTAMP_TEXTS,
        INTEGER_TEXTS,
        TEXTS,
    ]
    account_pools = [
        INTEGER_TEXTS,
        INTEGER_TEXTS[:4],
        ["1", "2147483648"],
        DECIMAL_TEXTS,
        DATE_TEXTS[:3],
        BOOLEAN_TEXTS[:3],
    ]
    account_pools += [
        ["0", "1", "1", "true"],
        ["2024", "9" * 400],
        TEXTS,
        ["2024-01-01", TIMESTAMP_TEXTS[0]],
        [""],
    ]
    lines = [("members", generate_csv_record(member_pools)) for _ in range(rows)]
    lines += [("accounts", generate_csv_record(account_pools)) for _ in range(rows)]
    if rows:
        lines += [
            (name, line)
            for name in ("members", "Members", "single")
            for line in MALFORMED_LINES
        ]
        lines.append(("members", '1,a,true,1,1,,,,"' + '""é,' * 30000 + '"'))
    headers = {
        "members": ",".join(MEMBER_TYPES),
        "accounts": ACCOUNT_HEADER,
        "single": "",
        "bare": "a,,a",
    }

    tables = {
        "raw_customers": generate_table(person_specs).slice(0, rows // 4),
        "raw_orders": generate_table(
            {
                **order_specs,
                "note": text_spec,
                "updated_at": (timestamp_spec[0], timestamps[:15]),
            }
        ),
        "raw_payments": generate_table(
            {
                "id": key_spec,
                "order_id": order_specs["id"],
                "payment_method": (
                    pa.string(),
                    [*PAYMENT_METHODS * 3, "Coupon", "", "o'clock"],
                ),
                "amount": (pa.int32(), INTS),
            }
        ),
        "order_updates": order_updates,
        "people": generate_table(
            {
                **person_specs,
                "favorite_color": text_spec,
                "subscribed": (pa.bool_(), [True, False]),
                "tenure": (pa.int32(), INTS),
                "created_at": (timestamp_spec[0], timestamps[1:]),
                "birth_text": (pa.string(), BIRTH_DATE_TEXTS),
            }
        ),
    }
    tables = {
        name: pa.concat_tables([table, table.slice(0, 9)])
        for name, table in tables.items()
    }
    tables["user_extracts"] = pa.Table.from_pylist(
        extract_rows,
        user_updates.schema.append(pa.field("extracted_at", timestamp_spec[0])),
    )
    tables["raw_users"] = pa.Table.from_pylist(
        [s for s in user_states.values() if rng.random() < 0.8], user_updates.schema
    )
    tables["csv_lines"] = generate_table(
        {"line_id": key_spec, "file_name": text_spec, "csv_text": text_spec},
        line_id=list(range(len(lines))),
        file_name=[name for name, _ in lines],
        csv_text=[line for _, line in lines],
    )
    tables["csv_headers"] = pa.table(
        {"file_name": list(headers), "header_text": list(headers.values())}
    )
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
