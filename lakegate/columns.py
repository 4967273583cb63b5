"""Column names shared by the layers."""

# Uniquely identifies an ingested row and defines arrival order.
ARRIVAL_ORDER_COLUMNS = ("source_file", "row_seq")

# Identifies one delivery of a file. Source systems reuse file names, so the name alone is not unique.
FILE_METADATA_COLUMNS = ("file_name", "arrived_at", "size_bytes")

# An order is unusable without these.
REQUIRED_COLUMNS = ("order_id", "order_date")

# The two order schemas: source systems report either revenue, or unit price and quantity.
NARROW_COLUMNS = ("order_id", "order_date", "product", "revenue")
WIDE_COLUMNS = (
    "order_id",
    "customer_id",
    "product",
    "unit_price",
    "quantity",
    "order_date",
    "discount_code",
)

# Maps source column names to canonical names.
COLUMN_ALIASES = {
    "id": "order_id",
    "date": "order_date",
    "event_timestamp": "order_date",
    "product_name": "product",
    "name": "product",
}

# Candidate source columns for each canonical column when counting orders, in priority order.
COLUMN_CANDIDATES = {
    "order_id": ("order_id", "id", "order id", "orderid"),
    "revenue": ("revenue", "amount", "price", "total", "revenue_value"),
    "order_date": ("order_date", "date", "event_timestamp", "timestamp"),
}

# Searched for in values to infer the date column when no column name matches.
DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Composite keys for a scheduled run and for a single task attempt.
RUN_KEYS = ("dag_id", "run_id")
ATTEMPT_KEYS = ("dag_id", "run_id", "task_id", "try_number")


def quoted(name: str) -> str:
    """Quote a column name taken from data, so that its dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"
