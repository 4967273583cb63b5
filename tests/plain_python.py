"""Plain Python reference implementation of the landing rules, used to compute expected results for the Spark code."""

import json
import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cache

from tests.support import read_table_rows

WHITESPACE = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)
HEADER_KEYWORDS = ["id", "order", "date", "revenue", "product", "amount"]
NARROW_ORDER_COLUMNS = ["order_id", "order_date", "product", "revenue"]
WIDE_ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "product",
    "unit_price",
    "quantity",
    "order_date",
]
BRONZE_COLUMNS = [
    *NARROW_ORDER_COLUMNS[:3],
    "customer_id",
    "unit_price",
    "quantity",
    "revenue",
    "price",
    "discount_code",
]
COLUMN_ALIASES = {
    "order_id": ["id"],
    "order_date": ["date", "event_timestamp"],
    "product": ["product_name", "name"],
}
TOMORROW = datetime(2026, 1, 2)


def parse_float(text):
    if text is None or set(text.strip(" ")) - set("0123456789+-.eE"):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def parse_integer(text):
    return (
        int(text)
        if text
        and re.fullmatch(" *[+-]?[0-9]+ *", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )


def parse_timestamp(
    text, formats=("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%m/%d/%Y")
):
    for fmt in formats:
        if re.sub("[0-9]", "1", text or "") == datetime(
            1111, 11, 11, 11, 11, 11
        ).strftime(fmt):
            try:
                return datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


def tidy(name):
    return (name or "").strip(WHITESPACE).lower()


def parse_csv_records(text):
    records = []
    cells = []
    cell = ""
    in_quotes = False
    at_cell_start = True
    pos = 0
    while pos < len(text):
        char, pair = text[pos], text[pos : pos + 2]
        pos += 1
        if in_quotes:
            if pair == '""':
                cell, pos = cell + '"', pos + 1
            elif char == '"':
                in_quotes = False
            else:
                cell += char
        elif char == '"' and at_cell_start:
            in_quotes, at_cell_start = True, False
        elif char == ",":
            cells = [*cells, cell or None]
            cell = ""
            at_cell_start = True
        elif char == "\n":
            if cells or not at_cell_start:
                records.append([*cells, cell or None])
            cells, cell, at_cell_start = [], "", True
        elif pair != "\r\n":
            cell, at_cell_start = cell + char, False
    return [*records, [*cells, cell or None]] if cells or not at_cell_start else records


def _reject_json_constant(constant):
    raise ValueError(constant)


DECODER = json.JSONDecoder(parse_constant=_reject_json_constant)


def decoded(text):
    try:
        return DECODER.decode(text)
    except ValueError:
        return None


def _raw_json_items(text):
    """Return the raw text of the top-level keys and values of a well-formed JSON array or object."""
    text, pos, items = text.strip(), 1, []
    while text[pos] not in "]}":
        if text[pos] in " \t\r\n,:":
            pos += 1
        else:
            start, pos = pos, DECODER.raw_decode(text, pos)[1]
            items.append(text[start:pos])
    return items


def parse_json_records(text):
    """Return the JSON shape and the records as dicts of raw values, or ``(None, None)`` if parsing fails."""
    document = decoded(text)
    lines = [line for line in text.split("\n") if line.strip(WHITESPACE)]
    if isinstance(document, list) and all(isinstance(item, dict) for item in document):
        shape, objects = "array", _raw_json_items(text)
    elif isinstance(document, dict):
        shape, objects = "object", [text]
    elif lines and all(isinstance(decoded(line), dict) for line in lines):
        shape, objects = "lines", lines
    else:
        return None, None
    return shape, [
        dict(zip(map(decoded, items[::2]), items[1::2], strict=True))
        for items in map(_raw_json_items, objects)
    ]


def parse_json_cell(raw):
    return decoded(raw) if raw[0] in '"n' else raw


@dataclass
class LandedFile:
    """A parsed landing file. ``grid`` holds the CSV records, or the JSON keys followed by the JSON records."""

    name: str
    arrived_at: datetime
    kind: str | None
    grid: list | None = None
    shape: str | None = None
    objects: list | None = None

    @property
    def headerless(self):
        if self.kind != "csv" or not self.grid:
            return False
        return not any(
            keyword in (cell or "").lower()
            for cell in self.grid[0]
            for keyword in HEADER_KEYWORDS
        )

    def table(self, default_columns=None, aliases=False):
        """Return the ordered column names and the data rows as dicts of strings."""
        if not self.grid:
            return [], []
        if default_columns and self.headerless:
            columns, records = default_columns[: max(map(len, self.grid))], self.grid
        else:
            columns, records = [tidy(name) for name in self.grid[0]], self.grid[1:]
        positions = {name: columns.index(name) for name in columns}
        for name, alias_names in COLUMN_ALIASES.items() if aliases else ():
            if alias_positions := [
                positions.pop(alias) for alias in alias_names if alias in positions
            ]:
                positions.setdefault(name, min(alias_positions))
        rows = [
            {
                name: cells[i] if i < len(cells) else None
                for name, i in positions.items()
            }
            for cells in records
        ]
        return sorted(positions, key=positions.get), rows

    def issue(self):
        columns, rows = self.table(NARROW_ORDER_COLUMNS, aliases=True)
        if not self.kind:
            return "N/A", "Unsupported File Format"
        if self.grid is None and self.kind == "json":
            return "CRITICAL", "Corrupted JSON"
        if self.grid is None or (self.headerless and len(self.grid[0]) == 1):
            return "PARSE_ERROR", "Corrupted CSV"
        if not self.grid:
            return "EMPTY", "Corrupted Data"
        return (
            ("SCHEMA_ERROR", "Validation Failed")
            if rows and set(NARROW_ORDER_COLUMNS[:2]) - set(columns)
            else None
        )

    def orders(self):
        rows = self.table(aliases=True)[1]
        return [
            (
                *(row.get(name) for name in NARROW_ORDER_COLUMNS[:3]),
                parse_float(row.get("revenue")),
            )
            for row in rows
        ]

    def verdict(self):
        """Return the disposition, reason, row count, duplicate ratio and null ratio."""
        columns = self.table(aliases=True)[0]
        rows = self.orders()
        if not self.kind:
            return "unsupported", "unsupported_format", None, None, None
        rejection_conditions = {
            "unreadable": self.grid is None,
            "missing_columns": columns and set(NARROW_ORDER_COLUMNS[:2]) - set(columns),
            "empty_file": not rows,
        }
        for reason, applies in rejection_conditions.items():
            if applies:
                return "rejected", reason, None, None, None
        ratios = (len(rows) - len(set(rows))) / len(rows), sum(
            None in row[:2] for row in rows
        ) / len(rows)
        return (
            *(
                ("rejected", "threshold_exceeded")
                if max(ratios) > 0.5
                else ("processed", None)
            ),
            len(rows),
            *ratios,
        )

    def roles(self):
        columns, rows = self.table(WIDE_ORDER_COLUMNS)

        def find_column(*candidates):
            return next((name for name in candidates if name in columns), None)

        id_col = find_column("order_id", "id", "order id", "orderid", *columns)
        named_date_col = find_column(
            "order_date", "date", "event_timestamp", "timestamp"
        )
        inferred_date_cols = [
            name
            for name in columns
            if any(
                re.search(r"\d{4}-\d\d-\d\d", row[name] or "", re.ASCII) for row in rows
            )
        ]
        date_col = find_column(named_date_col, *inferred_date_cols)
        revenue_col = find_column(
            "revenue", "amount", "price", "total", "revenue_value"
        )
        return (
            None if id_col == date_col else id_col,
            date_col,
            revenue_col,
            named_date_col is None and date_col is not None,
        )


def parse_landed_file(name, arrived_at, content):
    file = LandedFile(
        name,
        arrived_at,
        next(
            (kind for kind in ("csv", "json") if name.lower().endswith(f".{kind}")),
            None,
        ),
    )
    try:
        text = content.decode().removeprefix("\ufeff")
    except UnicodeDecodeError:
        return file
    if file.kind == "csv":
        file.grid = parse_csv_records(text)
    elif file.kind == "json":
        file.shape, file.objects = parse_json_records(text)
    if file.shape:
        keys = list(dict.fromkeys(key for record in file.objects for key in record))
        file.grid = [
            keys,
            *(
                [parse_json_cell(record.get(key, "null")) for key in keys]
                for record in file.objects
            ),
        ]
    return file


@cache
def drops(data_dir):
    return sorted(
        (
            parse_landed_file(*row.values())
            for row in read_table_rows(data_dir, "landing_files")
        ),
        key=lambda file: file.name,
    )


@cache
def bronze(data_dir):
    """Return the expected live Bronze rows in arrival order."""
    return [
        {
            "source_file": file.name,
            "row_seq": row_seq,
            **{name: row.get(name) for name in BRONZE_COLUMNS},
        }
        for file in drops(data_dir)
        if not file.issue()
        for row_seq, row in enumerate(
            file.table(NARROW_ORDER_COLUMNS, aliases=True)[1], 1
        )
    ]


def silver(data_dir):
    return list(
        {
            (row["order_id"], row["order_date"]): row
            for row in reversed(bronze(data_dir))
        }.values()
    )


def expected_accepted_orders(data_dir):
    """Return ``source_file``, ``row_seq`` and the four order fields for each row of the processed files."""
    return [
        (file.name, row_seq, *row)
        for file in drops(data_dir)
        if file.verdict()[0] == "processed"
        for row_seq, row in enumerate(file.orders(), 1)
    ]


def gold(data_dir):
    latest_by_id, ids_by_day = {}, defaultdict(list)
    for file in drops(data_dir):
        id_col, date_col = file.roles()[:2]
        for row in file.table(WIDE_ORDER_COLUMNS)[1]:
            if timestamp := parse_timestamp(row.get(date_col)):
                latest_by_id[row.get(id_col)] = max(
                    timestamp, latest_by_id.get(row.get(id_col), timestamp)
                )
    for order_id, timestamp in sorted(
        latest_by_id.items(), key=lambda item: (datetime.max - item[1], item[0] or "")
    ):
        ids_by_day[timestamp.date()].append(order_id)
    return [
        (
            day,
            ", ".join(id_ for id_ in ids if id_ is not None),
            len(ids),
            latest_by_id[ids[0]].isoformat(" "),
        )
        for day, ids in ids_by_day.items()
    ]


def expected_issues(data_dir):
    issues = [
        (file.name, 0, file.issue()[1], "file", None, None, None, 1)
        for file in drops(data_dir)
        if file.issue()
    ]
    id_counts = Counter(
        row["order_id"] for row in bronze(data_dir) if row["order_id"] is not None
    )
    for row in bronze(data_dir):
        row_issues = [
            ("Validation Failed", name, 1)
            for name in NARROW_ORDER_COLUMNS[:2]
            if row[name] in (None, "", "nan")
        ]
        row_issues += [
            ("Quality Alert", name, 1)
            for name in BRONZE_COLUMNS[4:8]
            if (parse_float(row[name]) or 0) < 0
        ]
        if (parse_timestamp(row["order_date"]) or TOMORROW) > TOMORROW:
            row_issues.append(("Temporal Error", "order_date", 1))
        if (count := id_counts.pop(row["order_id"], 0)) > 1:
            row_issues.append(("Duplicate Error", "order_id", count))
        context = row["order_id"], row["product"], row["order_date"]
        issues += [
            (row["source_file"], row["row_seq"], reason, name, *context, count)
            for reason, name, count in row_issues
        ]
    return issues


def expected_live_checks(data_dir):
    def make_check(layer, name, observed, severity):
        return layer, name, severity if observed else "PASS", observed

    reasons = [file.issue()[1] for file in drops(data_dir) if file.issue()]
    checks = [
        make_check(
            "input", "File Formats", reasons.count("Unsupported File Format"), "WARNING"
        ),
        make_check(
            "input",
            "Data Integrity",
            sum("Corrupted" in reason for reason in reasons),
            "CRITICAL",
        ),
    ]
    for layer, rows in (("bronze", bronze(data_dir)), ("silver", silver(data_dir))):
        checks.append((layer, "Row Count", "PASS" if rows else "CRITICAL", len(rows)))
        checks.append(
            make_check(layer, "Required Columns Present", 0 if rows else 2, "CRITICAL")
        )
        if not rows:
            continue
        id_counts, timestamps = Counter(row["order_id"] for row in rows), [
            parse_timestamp(row["order_date"]) for row in rows
        ]
        blank_count = sum(
            not (row[name] or "").strip(WHITESPACE)
            for row in rows
            for name in NARROW_ORDER_COLUMNS[:2]
        )
        negative_count = sum(
            (parse_float(row[name]) or 0) < 0
            for row in rows
            for name in BRONZE_COLUMNS[4:7]
        )
        checks += [
            make_check(
                layer,
                "No Duplicate Order IDs",
                sum(count for count in id_counts.values() if count > 1),
                "WARNING",
            ),
            make_check(layer, "No Null Critical Fields", blank_count, "CRITICAL"),
            make_check(layer, "No Negative Numeric Values", negative_count, "WARNING"),
            make_check(layer, "Valid Date Format", timestamps.count(None), "WARNING"),
            make_check(
                layer,
                "No Future Dates",
                sum(ts > TOMORROW for ts in timestamps if ts),
                "WARNING",
            ),
        ]
        if layer == "silver":
            checks.append(
                (
                    layer,
                    "Deduplication Applied",
                    "PASS",
                    len(bronze(data_dir)) - len(rows),
                )
            )
    return checks


def expected_commits(data_dir):
    commits, corrupt_tables = [], set()

    def get_typed(mapping, key, expected_type):
        return mapping[key] if type(mapping.get(key)) is expected_type else None

    for row in read_table_rows(data_dir, "commit_files"):
        version = parse_integer(row["file_name"][:20])
        if version is None or not re.fullmatch(r"[0-9]{20}\.json", row["file_name"]):
            continue
        actions = [
            decoded(line)
            for line in row["file_text"].split("\n")
            if line.strip(WHITESPACE)
        ]
        if not all(isinstance(action, dict) for action in actions):
            corrupt_tables.add(row["table_path"])
            continue
        info = (
            get_typed(
                next((action for action in actions if "commitInfo" in action), {}),
                "commitInfo",
                dict,
            )
            or {}
        )
        try:
            committed_at = (
                datetime(1970, 1, 1)
                + timedelta(milliseconds=get_typed(info, "timestamp", int))
            ).isoformat(" ", "seconds")
        except (TypeError, OverflowError):
            committed_at = None
        if (params := get_typed(info, "operationParameters", dict)) is not None:
            params = "; ".join(
                f"{key}={params[key]}"
                for key in sorted(params)
                if isinstance(params[key], str)
            )
        operation, user, engine = (
            get_typed(info, key, str) for key in ("operation", "userName", "engineInfo")
        )
        commits.append(
            (
                row["table_path"],
                version,
                committed_at,
                operation,
                params,
                user,
                get_typed(info, "isBlindAppend", bool),
                engine,
            )
        )
    return [commit for commit in commits if commit[0] not in corrupt_tables]
