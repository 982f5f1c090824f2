"""Small synthetic input tables that cover many edge cases."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa

from homeworth.sales import CSV_HEADERS, SALE_COLUMNS, TEXT_COLUMNS
from tests.helpers import write_tables

MISSING_NUMBERS = [None, math.nan, math.inf, -math.inf]
START_TIME = datetime(2025, 1, 1, 23, 59, 59, tzinfo=UTC)

_CATEGORY_VALUES = {
    "suburb": ["Hotspot"] * 5 + ["hotspot", "Hotspot ", "", "é", "é", "￮", "🏠"],
    "address": ['1 "The Nook", Bend St', "x" * 20_000, 'a,"' * 4_000]
    + ["2 Plain Rd"] * 60,
    "property_type": list("hhhhhhuuttH"),
    "sale_method": ["S", "SP", "sp", "PI"],
    "seller": [
        "acme",
        "Acme",
        "A.B`Co",
        "O'Neil\\",
        "Unknown",
        '"Q", Ltd',
        "￮",
        "🏠",
        "${x}",
    ],
    "council_area": ["", "North", "South"],
    "region_name": ["Only"],
}
_EDGE_CASE_DATES = [
    "31/02/2022",
    "29/2/2023",
    "29/2/2024",
    "29/2/1500",
    "10/10/1582",
    "1/1/0001",
    "1/1/0000",
    "0/1/2022",
    "1/13/2022",
    "2022-12-03",
    "3/12/22",
    " 3/12/2022",
    "3/12/2022\n",
    "٣/12/2022",
    "003/12/2022",
    "",
]
_EDGE_CASE_FIELDS = [
    "NA",
    '"N/A"',
    "#N/A",
    "nan",
    "NULL",
    '""',
    "na",
    " NA",
    "612 sqm",
    "1e999",
    "inf",
]
_EDGE_CASE_FIELDS += [
    "Infinity",
    "0x10",
    "1d",
    "1_0",
    " 7 ",
    "\t7",
    "+.5",
    "5.",
    "-1E+1",
    ".",
    "٣",
]
_MALFORMED_LINES = [
    "",
    " ",
    '"open,1',
    'mid"quote,1',
    '"shut"x,1',
    ' "late",1',
    "," * 40,
    '"',
    "a,b",
]


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(7)
    return write_tables(
        folder,
        listings=_make_listings(rng),
        listing_lines=_make_csv_lines(rng, coded=False),
        price_lines=_make_csv_lines(rng, coded=True),
        listing_feed=_make_feed(rng),
        tier_predictions=_make_tier_predictions(rng),
        price_predictions=_make_price_predictions(rng),
        search_trials=_make_trials(rng),
    )


def _make_table(
    rng: random.Random, rows: list[dict], n_copies: int = 0, **types
) -> pa.Table:
    rows = rows + rng.sample(rows, n_copies)
    rng.shuffle(rows)
    columns = {name: [row[name] for row in rows] for name in rows[0]}
    return pa.table(
        {name: pa.array(values, types.get(name)) for name, values in columns.items()}
    )


def _make_sale(rng: random.Random) -> dict:
    rooms = rng.randint(1, 5)
    distance = rng.randint(0, 300) / 10
    valid_date = (
        f"{rng.randint(1, 28)}/{rng.randint(1, 12):02}/{rng.randint(2021, 2024)}"
    )
    sale = {name: rng.choice(values) for name, values in _CATEGORY_VALUES.items()} | {
        "rooms": rooms,
        "price": round(3e5 * rooms - 1e4 * distance + rng.gauss(4e5, 1e5), -4),
        "sale_date": rng.choice(_EDGE_CASE_DATES) if rng.random() < 0.3 else valid_date,
        "distance": distance,
        "postcode": 3000.1,
        "bedroom2": float(rng.choice([rooms, rooms, 0, -1, 30])),
        "bathroom": rooms * 0.5,
        "car": rng.choice([0.0, -0.0, 1.0, 2.0]),
        "landsize": rng.choice(
            [0.0, -1.0, 1e-3, rng.uniform(50, 900), rng.lognormvariate(6, 2)]
        ),
        "building_area": rng.choice([0.0, 120.0, 120.0, rng.uniform(40, 300)]),
        "year_built": rng.choice([1089.0, 2030.0, float(rng.randint(1900, 2020))]),
        "property_count": float(rng.randint(1, 33)),
    }
    for name in SALE_COLUMNS:
        if rng.random() < 0.04:
            sale[name] = (
                rng.choice(MISSING_NUMBERS) if isinstance(sale[name], float) else None
            )
    return {name: sale[name] for name in SALE_COLUMNS}


def _make_listings(rng: random.Random) -> pa.Table:
    sparse_ids = [rng.randrange(-(2**62), 2**62) for _ in range(100)]
    row_ids = sorted({-(2**63), *sparse_ids, *range(2**15 - 200, 2**15 + 200)})
    sales = [{"row_id": row_id, **_make_sale(rng)} for row_id in row_ids]
    for sale in sales[:3] + sales[200:260]:
        sale["sale_date"] = None
    for sale in sales[300:320]:
        sale.update(sales[299], row_id=sale["row_id"])
    return _make_table(rng, sales)


def _make_csv_lines(rng: random.Random, coded: bool) -> pa.Table:
    def make_field(name: str | None, sale: dict) -> str:
        value = sale.get(name, 0)
        if rng.random() < 0.03:
            return rng.choice(_EDGE_CASE_FIELDS)
        if coded and name in TEXT_COLUMNS:
            return str(rng.randint(1, 9))
        text = "" if value is None else str(value).replace("\n", "")
        is_quoted = '"' in text or "," in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if is_quoted else text

    default_headers = list(CSV_HEADERS.values())
    header_to_column = {v: k for k, v in CSV_HEADERS.items()}
    header_variants = [
        default_headers,
        ["", "Unnamed: 0", *reversed(default_headers), "Price", "unnamed", ""],
        [
            name
            for name in default_headers
            if name not in ("Rooms", "Date", "CouncilArea")
        ]
        + [" Rooms"],
        [f'"{name}"' for name in default_headers],
    ]
    files = {}
    for file_id, headers in zip((5, -2, 2**40, 6), header_variants):
        columns = [header_to_column.get(name.strip('"')) for name in headers]
        sales = [_make_sale(rng) for _ in range(90)]
        lines = [",".join(make_field(name, sale) for name in columns) for sale in sales]
        files[file_id] = [",".join(headers), *lines, *lines[:2], *_MALFORMED_LINES]
    files[7], files[8], files[9] = (
        [None, "1,2", ""],
        ["", "1,2"],
        ['"Price,Rooms', "1,2", '"'],
    )
    files[10], files[11] = ["Lonely"], [
        "Wide,Wider",
        f"{2**63 - 1},{2**63}",
        f" -{2**63},+1",
    ]
    rows = [
        {"file_id": file_id, "line_no": line_no * 1_000, "line_text": text}
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines)
        if text is not None
    ]
    return _make_table(rng, rows)


def _random_timestamp(rng: random.Random) -> datetime:
    days = rng.choice([0, 1, 2, 40, -30_000])
    seconds = rng.choice([0, 0.5, 1])
    return START_TIME + timedelta(days, seconds)


def _make_feed(rng: random.Random) -> pa.Table:
    messages = [
        {
            "message_id": message_id,
            "listing_id": 1 if message_id % 3 == 0 else rng.randint(-40, 40),
            "sent_at": _random_timestamp(rng),
            **_make_sale(rng),
        }
        for message_id in range(240)
    ]
    for message in messages[::9]:
        message.update(suburb="Newtown", seller="ACME", sale_method="")
    for message in messages[::4]:
        message["price"] = rng.choice([*MISSING_NUMBERS, 9e9])
    return _make_table(rng, messages, n_copies=30)


def _make_tier_predictions(rng: random.Random) -> pa.Table:
    rows = [
        {
            "run_id": run_id,
            "model_name": model,
            "sale_id": sale_id,
            "suburb": rng.choice([*_CATEGORY_VALUES["suburb"], None]),
            "actual_tier": (
                None if run_id == 4 else rng.choice([0, 0, 1, 1, 2, 2, None, 7])
            ),
            "predicted_tier": rng.choice(
                [0, 1] if model == "svm" else [0, 1, 2, 2, -1, None]
            ),
            "scored_at": _random_timestamp(rng),
        }
        for run_id, n_sales in enumerate([120, 1, 2, 9, 3, 2])
        for model in ("forest", "Forest", "boosting", "svm")
        for sale_id in range(n_sales)
        if rng.random() < 0.9
    ]
    return _make_table(
        rng, rows, n_copies=60, actual_tier=pa.int32(), predicted_tier=pa.int32()
    )


def _make_price_predictions(rng: random.Random) -> pa.Table:
    def random_price() -> float | None:
        is_edge_case = rng.random() < 0.1
        return (
            rng.choice([*MISSING_NUMBERS, 0.0, -5e5])
            if is_edge_case
            else rng.gauss(1e6, 2e5)
        )

    predictions = [
        (rng.randint(0, 3), random_price(), random_price()) for _ in range(200)
    ]
    predictions += (
        [(4, 0.1, 0.1)] * 9 + [(5, 0.1, 0.2)] * 9 + [(6, 7.0, 7.0), (7, None, 1.0)]
    )
    rows = [
        {
            "prediction_id": prediction_id,
            "run_id": run_id,
            "data_split": rng.choice(["train", "test", None]),
            "suburb": "Hotspot",
            "actual_price": actual,
            "predicted_price": predicted,
            "scored_at": _random_timestamp(rng),
        }
        for prediction_id, (run_id, actual, predicted) in enumerate(predictions)
    ]
    return _make_table(rng, rows)


def _make_trials(rng: random.Random) -> pa.Table:
    int_type, double_type = pa.int32(), pa.float64()
    param_types = {
        "select_k": int_type,
        "n_estimators": int_type,
        "max_depth": int_type,
        "min_samples_split": int_type,
        "min_samples_leaf": int_type,
        "criterion": pa.string(),
        "learning_rate": double_type,
        "num_leaves": int_type,
        "min_child_samples": int_type,
        "subsample": double_type,
        "colsample_bytree": double_type,
    }
    forest_params = dict(zip(param_types, [900, 12, 6, 4, 2, "entropy"]))
    invalid_scores = [None, [], [0.9] * 4, [0.9] * 6, [0.9] * 5 + [None]]
    invalid_scores += [[0.9] * 4 + [missing] for missing in MISSING_NUMBERS]

    def random_fold_scores() -> list | None:
        if rng.random() < 0.25:
            return rng.choice(invalid_scores)
        return rng.sample([0.1, 0.2, 0.3, 0.7, rng.choice([0.5, 0.6, 0.9])], 5)

    searches = [
        (0, "forest", range(30)),
        (0, "boosting", range(12)),
        (1, "forest", range(-1, 33)),
    ]
    searches += [(8, "svm", range(3)), (9, "boosting", [3, 2**20, 2**50])]
    rows = [
        {
            "run_id": run_id,
            "model_name": model,
            "trial_no": trial_no,
            "params": rng.choice(
                [
                    None,
                    forest_params,
                    forest_params,
                    {"select_k": 5, "learning_rate": 0.1},
                ]
            ),
            "fold_scores": random_fold_scores(),
            "logged_at": _random_timestamp(rng),
        }
        for run_id, model, trial_nos in searches
        for trial_no in trial_nos
    ]
    return _make_table(rng, rows, n_copies=15, params=pa.struct(param_types))
