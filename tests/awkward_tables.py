"""Input tables of edge-case rows. All content, including corrupted text, is synthetic test data."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from lakegate.sources.datasets import SCHEMAS
from tests.support import make_arrow_table, make_landing_rows

NAN, INF = float("nan"), float("inf")
HEADER = "order_id,order_date,product,revenue\n"

ORDER_IDS = [
    None,
    "",
    " ",
    "\t",
    "\u00a0",
    "nan",
    "7",
    "07",
    " 7",
    "a",
    "A",
    "é",
    "\uff5e",
    "\U0001f600",
    "x, y",
]
VALID_DATES = [
    *(
        "2025-11-15",
        "2025-11-14 23:59:59",
        "2025-12-14T23:59:59",
        "2025-12-15",
        "2025-03-09 02:30:00",
        "2024-02-29",
    ),
    *(
        "2026-01-01 23:59:59",
        "2026-01-02",
        "2026-01-02 00:00:01",
        "0001-01-01",
        "9999-12-31 23:59:59",
        "1582-10-10",
    ),
]
OTHER_DATES = [
    *(
        "11/15/2025",
        "02/29/2024",
        "02/29/2025",
        "13/01/2025",
        "1/2/2025",
        "01/01/0000",
        "15.11.2025",
        "0000-01-01",
    ),
    *(
        "2025-02-30",
        "2025-1-5",
        "2025-11-15\n",
        " 2025-11-15",
        "2025-11-15 24:00:00",
        "2025-11-15 10:00:60",
        "2025",
    ),
    *(
        "2025-11-15 10:00",
        "2025-11-15t10:00:00",
        "\uff12025-11-15",
        "",
        " ",
        "\u2003",
        "nan",
        None,
    ),
]
PRODUCTS = [
    None,
    "",
    "Mug",
    "mug",
    "Mug ",
    "Pan Lid",
    'Frame, 24"',
    "two\nlines",
    "Crème",
    "Cre\u0300me",
]
AMOUNTS = [None, 0.0, -0.0, -4.5, NAN, INF, -INF, *[12.5, 19.99, 1250.0] * 5]
COLUMN_NAMES = [
    *(
        "order_id",
        "ID",
        " id",
        "Order ID",
        "order_date",
        "Date",
        "event_timestamp",
        "timestamp",
        "product",
        "name",
    ),
    *(
        "revenue",
        "amount",
        "price",
        "quantity",
        "unit_price",
        "customer_id",
        "",
        "ref",
        "İd",
        "extra_col_1",
    ),
]

LANDING_FILES = {
    "plain.csv": HEADER
    + "1,2025-01-01,Mug,5\n2,2025-01-02,Cup,1.2e+02\n,2025-01-02,Cup,-3\n4,,Cup, 12.50 \n",
    "copy of plain.txt": HEADER
    + "1,2025-01-01,Mug,5\n2,2025-01-02,Cup,1.2e+02\n,2025-01-02,Cup,-3\n4,,Cup, 12.50 \n",
    "_MARKED.CSV": (
        '\ufeff"Order_ID", ORDER_DATE\u00a0,Name\r\n\r\n5,01/31/2025,"a ""b"",\r\nc"\r\n6,2098-01-01,x"y\r\n'
    ),
    "ragged.csv": HEADER
    + "7,2025-01-03\n8,2025-01-03,Mug,1,surplus\n9,2025-01-03,Mug,$4,\n"
    + HEADER,
    "numbers.csv": (
        "id,date,price,quantity,revenue\n1,x,-.5,9223372036854775808,1e999\n2,x,-1d,+07,NaN\n3,x,-0,1.0,5.\n"
    ),
    "types.csv": "a,b,c,d,e,,g\n1,1,2025-01-01,2025-01-01,TRUE,x\n -2 ,2.5,2024-02-29,2025-01-01T10:00:00,false,1\n",
    "half_repeats.csv": HEADER
    + "10,2025-01-04,Mug,0\n10,2025-01-04,Mug,-0.0\n11,2025-01-04,,\n11,2025-01-04,,junk\n",
    "many_repeats.csv": HEADER + "12,2025-01-04,Mug,1\n" * 3,
    "many_nulls.csv": HEADER + '13,2025-01-04\n"",2025-01-05\n,2025-01-06\n',
    "rivals.csv": (
        "id,event_timestamp,date,order_id,name,product_name,Order_ID,a.b\n1,2025-02-01,2025-02-02,14,n,p,15,z\n"
    ),
    "header_only.csv": HEADER,
    "header_only_without_date.csv": "order_id,product",
    "no_date.csv": "order_id,product\n16,Mug\n",
    "detected.csv": "ref,note,note,booked,amount\n17,-,2025-01-01,soon,1\n18,-,-,2025-02-03,2\n",
    "date_is_first.csv": "booked,amount\n2025-02-04,1\n",
    "named_date_is_first.csv": "timestamp,amount\n2025-02-04,1\n",
    "four.csv": "19,2025-02-05\n20,2025-02-06,Mug\n",
    "six.csv": "21,500,Mug,2.5,-1,2025-02-07,more\n22,501,Cup,2.5,1,2025-02-08,more,most\n",
    "grows_to_six.csv": "23,2025-02-09\n24,2025-02-10,Mug,1,1,2025-02-11\n",
    "mistaken.csv": "25,2025-02-12,Pan Lid,3\n26,2025-02-13,Mug,4\n",
    "one_column.csv": "27\n28,2025-02-14\n",
    "open_quote.csv": HEADER + '29,2025-02-15,"never closed,\n30,2025-02-15',
    "stray_returns.csv": HEADER + '31\r,2025-02-16,"a"b"c,\\\r\r\n""\n \n\r',
    "empty.csv": "",
    "only_breaks.csv": "\ufeff\n\r\n",
    "latin.csv": (HEADER + "32,2025-02-17,Crème,1\n").encode("latin-1"),
    "array.json": '\ufeff [{"id": 1.50, "date": "2025-03-01", "name": {"a": [1, "}"] }, "revenue": 1E2},\n{"id": ""}] ',
    "object.JSON": (
        '{\n"order_id": "a\\"\\u00e9\\n", "order_id": "\\ud83d\\ude00\\\\",\n"order\\u005fdate": "nan", "price": -1}'
    ),
    "lines.json": '{"ID": 33, "Date": "2025-03-02"}\r\n\u00a0\n {"id": 34, "ID": null, "Date": true, "": []} \n',
    "string_null.json": '[{"id": "null", "date": "n\\u0075ll", "name": "\\u0031"}]',
    "nested_date.json": '[{"ref": 35, "parcel": {"sent": "2025-03-03"}, "on": "2025-03-04"}]',
    "no_keys.json": "[{}, {}]",
    "no_records.json": " [ ] ",
    "empty.json": "",
    "cut_off.json": '[{"order_id": 36, "order_date": "2025-03-05"}, {"order_id":',
    "trailing_junk.json": '{"order_id": 37, "order_date": "2025-03-05"} x',
    "two_on_a_line.json": '{"order_id": 38}{"order_id": 39}',
    "object_across_lines.json": '{"order_id": 40}\n{"order_id":\n41}',
    "mixed_array.json": '[{"order_id": 42}, null]',
    "not_a_number.json": '{"order_id": NaN}',
    "single_quotes.json": "{'order_id': 43}",
    "bad_escape.json": '{"order_id": ["\\x"]}',
    "raw_tab.json": '{"order_id": "\t"}',
    "archive.csv.gz": b"\x1f\x8b\x08",
    "README": "no extension",
    ".csv": HEADER + "44,2025-03-06,Mug,1\n",
}

COMMITS = [
    '{"add":{}}\n\n {"commitInfo":{"timestamp":1741516200999,"operation":"WRITE","isBlindAppend":false}}\r\n',
    '{"commitInfo":{"timestamp":-1,"operationParameters":{"b":"2","é":"\\"","a":1,"B":"","b":"3"},'
    '"userName":"\\u00e9"}}',
    '{"commitInfo":{"timestamp":"5","operation":7,"operationParameters":[],"isBlindAppend":"true","engineInfo":null}}',
    '{"commitInfo":{"timestamp":9223372036854775807,"operationParameters":{}}}\n{"commitInfo":{"operation":"LATER"}}',
    '{"commitInfo":null}\n{"commitInfo":{"operation":"LATER"}}',
    '{"add":{"commitInfo":{"operation":"NESTED"}}}',
    "",
]


def random_json(rng: random.Random) -> str:
    """Generate a JSON array, object or JSON Lines document, with a random corruption applied half of the time."""

    def random_value(depth):
        scalars = [None, True, -1.5e-9, 0, "", 'q"\\', "{[,:'", "é\n"]
        return rng.choice(
            [*scalars, [random_value(depth - 1)], random_record(depth - 1)]
            if depth
            else scalars
        )

    def random_record(depth):
        return {
            rng.choice(["a", "b", '"', ""]): random_value(depth)
            for _ in range(rng.randrange(3))
        }

    records = [random_record(2) for _ in range(rng.randrange(1, 3))]
    indent = rng.choice([None, 1])
    document = rng.choice(
        [
            json.dumps(records, indent=indent),
            json.dumps(records[0], indent=indent),
            "\n".join(map(json.dumps, records)),
        ]
    )
    pos = rng.randrange(len(document) + 1)
    return rng.choice(
        [
            document,
            document[:pos]
            + rng.choice(["", *"\"\\{}[],: \n\t'01e-/#x"])
            + document[pos + rng.randrange(2) :],
        ]
    )


def _random_landing_files(rng: random.Random, count: int) -> dict[str, str]:
    """Generate landing files with random headers, row widths and values to fuzz unanticipated combinations."""
    values = [
        value
        for value in [*ORDER_IDS, *VALID_DATES * 2, *OTHER_DATES, *PRODUCTS]
        if value is not None
    ]
    values += ["-1", "2.50", "1e3", " 4 ", "true", "\0", "a\rb", *map(str, range(40))]
    json_values = [
        *map(json.dumps, values),
        *["null", "-1.50", "7", "true", '{"a": "2025-01-01"}', "[ ]"] * 8,
    ]

    def format_csv_cell(text: str) -> str:
        should_quote = rng.random() < (0.95 if set(text) & set(',"\n') else 0.2)
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    def generate_csv(columns: list[str], num_rows: int) -> str:
        widths = [
            rng.choice([len(columns), len(columns), rng.randint(1, 9)])
            for _ in range(num_rows)
        ]
        records = [columns] * (rng.random() < 0.7) + [
            rng.choices(values, k=width) for width in widths
        ]
        return rng.choice(["\n", "\r\n"]).join(
            ",".join(map(format_csv_cell, row)) for row in records + records[-1:]
        )

    def generate_json(columns: list[str], num_rows: int) -> str:
        key_lists = [
            rng.choice([columns, rng.sample(columns, rng.randrange(len(columns)))])
            for _ in range(num_rows)
        ]
        records = [
            "{" + ",".join(f'"{key}" :{rng.choice(json_values)}' for key in keys) + "}"
            for keys in key_lists
        ]
        return rng.choice([f"[{', '.join(records)}]", "\n".join(records)])

    files = {}
    for index in range(count):
        columns = rng.choices(COLUMN_NAMES, k=rng.randint(1, 8)) + rng.choice(
            [[], ["id", "date"]]
        )
        extension, generate = rng.choice(
            [("csv", generate_csv), ("json", generate_json)]
        )
        files[f"random {index}.{extension}"] = generate(
            rng.sample(columns, len(columns)), rng.randrange(5)
        )
    return files


def _random_lineage(rng: random.Random, row_seq: int) -> tuple:
    loaded_at = rng.choice(
        [datetime(2025, 12, 1), datetime(2025, 11, 16, 5), datetime(2025, 3, 9, 2, 30)]
    )
    file_name = rng.choice(
        ["a.csv", "B.csv", "\uff5e.csv", "\U0001f600.csv", f"{row_seq % 40}.csv"]
    )
    return (
        loaded_at + timedelta(microseconds=rng.choice([-1, 0, 1])),
        file_name,
        row_seq,
    )


def _random_id_and_date(rng: random.Random) -> tuple:
    order_id = rng.choice(
        [rng.choice(ORDER_IDS), str(rng.randrange(300)), str(rng.randrange(300)), "hot"]
    )
    return order_id, rng.choice(VALID_DATES * 3 + OTHER_DATES + OTHER_DATES[:2] * 4)


def _generate_wide_orders(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(700):
        order_id, date = _random_id_and_date(rng)
        customer_id = rng.choice([None, *range(9)])
        quantity = rng.choice([None, 0, -1, 2**62, *range(1, 20)])
        code = rng.choice([None, "", "TEN"])
        rows.append(
            (
                order_id,
                customer_id,
                rng.choice(PRODUCTS),
                rng.choice(AMOUNTS),
                quantity,
                date,
                code,
            )
        )
    return [
        (*row, *_random_lineage(rng, row_seq))
        for row_seq, row in enumerate(rows + rng.choices(rows, k=150))
    ]


def _generate_narrow_orders(rng: random.Random) -> list[tuple]:
    rows = [
        (*_random_id_and_date(rng), rng.choice(PRODUCTS), rng.choice(AMOUNTS))
        for _ in range(300)
    ]
    return [
        (*row, *_random_lineage(rng, row_seq))
        for row_seq, row in enumerate(rows + rng.choices(rows, k=80))
    ]


def _random_task_attempt(rng: random.Random) -> tuple:
    return (
        rng.choice(["daily", "Daily", ""]),
        f"run {rng.randrange(6)}",
        rng.choice(["load", "close"]),
        rng.randint(1, 4),
    )


def _generate_run_events(rng: random.Random) -> list[tuple]:
    rows = []
    for event_id in range(70):
        dag_id, run_id, task_id, try_number = _random_task_attempt(rng)
        status = rng.choice(["RUNNING", "RUNNING", "ERROR", "SUCCESS", "error"])
        exception_text = rng.choice(
            [
                "",
                "no colon",
                "at x:1\nKeyError: a: b\n\n",
                ": nameless",
                "ValueError: x\n ",
            ]
        )
        event_time = datetime(2025, 3, 9, 1, 59, 30) + timedelta(
            seconds=rng.choice([0, 0, 0, 0.25, 0.35, 59.96, 60, 7201.9])
        )
        rows.append(
            (
                event_id,
                status,
                dag_id,
                task_id,
                run_id,
                "note",
                exception_text,
                try_number,
                event_time,
            )
        )
    return rows + rows[::7]


def _generate_task_log_lines(rng: random.Random) -> list[tuple]:
    messages = [
        "",
        "all good",
        "\u00a0 terror 12 of 345\t",
        "Java heap \u0663",
        "ſpark stage 7",
        "failed\n",
        "ok",
    ]
    sizes = {_random_task_attempt(rng): rng.choice([1, 3, 45]) for _ in range(90)}
    rows = [
        (*attempt, 3 * line - 5, rng.choice(messages))
        for attempt, size in sizes.items()
        for line in range(size)
    ]
    rows += [
        ("long", "run", "load", 1, line, "ERROR" if line in (99, 100) else "ok")
        for line in range(600)
    ]
    return rows + rows[::5]


def _generate_commit_files() -> list[tuple]:
    rows = [
        ("shop/bronze", "bronze", f"{version * 4:020}.json", text)
        for version, text in enumerate(COMMITS)
    ]
    return [
        *rows,
        ("shop/bronze", "silver", "_last_checkpoint", "junk"),
        ("shop/bronze", "bronze", "9" * 20 + ".json", "junk"),
        ("shop/bronze", "bronze", "1.json", "junk"),
        ("shop/gold", "Bronze", f"{2**63 - 1:020}.json", COMMITS[0]),
        *(
            (f"broken {index}", "silver", f"{version:020}.json", text)
            for index, malformed_commit in enumerate(
                ['{"add":', "{} x", "[{}]", "{'a': 1}"]
            )
            for version, text in enumerate([COMMITS[0], malformed_commit])
        ),
    ]


def write_tables(folder: Path, with_rows: bool = True) -> str:
    rng = random.Random(11)
    tables = {
        "landing_files": make_landing_rows(
            LANDING_FILES | _random_landing_files(rng, 400), datetime(2025, 3, 8, 3)
        ),
        "wide_orders": _generate_wide_orders(rng),
        "narrow_orders": _generate_narrow_orders(rng),
        "people": [
            (
                rng.choice([None, *range(12)]),
                rng.choice([None, "", " ", "Kim", "KIM"]),
                rng.choice([None, -1, 30, 999]),
            )
            for _ in range(90)
        ],
        "run_events": _generate_run_events(rng),
        "task_log_lines": _generate_task_log_lines(rng),
        "commit_files": _generate_commit_files(),
        "branch_orders": _generate_narrow_orders(rng),
        "partner_orders": [
            (*row[:2], f"partner {row[-1] % 3}", *row[4:])
            for row in _generate_narrow_orders(rng)
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows if with_rows else [], SCHEMAS[name]),
            folder / f"{name}.parquet",
        )
    return str(folder)
