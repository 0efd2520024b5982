"""Row factories with default values, so tests only specify the fields they care about.

All names and values are synthetic.
"""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast.sources.schemas import SCHEMAS

BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)

LOOKUPS = {
    "geographies": [(1, "North"), (2, "South"), (3, "East")],
    "gender": [(1, "Male"), (2, "Female")],
    "exitcustomer": [(0, "Retained"), (1, "Exited")],
    "creditcard": [(0, "No card"), (1, "Card holder")],
    "activecustomer": [("0", "Inactive"), ("1", "Active"), ("", "")],
}


def day(day_offset: float, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp `day_offset` days after 2024-01-01 UTC, plus any extra offset."""
    return BASE_TIMESTAMP + timedelta(days=day_offset, **timedelta_kwargs)


def customer(customer_id: int | None, **changes) -> dict:
    return {
        "customer_id": customer_id,
        "surname": "Okafor",
        "age": 35,
        "gender_id": 1,
        "estimated_salary": 50_000,
        "geography_id": 1,
        "bank_doj": "5/3/2019",
        **changes,
    }


def account(customer_id: int | None, **changes) -> dict:
    return {
        "customer_id": customer_id,
        "credit_score": 700,
        "tenure": 4,
        "balance": 1_000,
        "num_of_products": 1,
        "has_cr_card": 1,
        "is_active_member": 1,
        "exited": 0,
        **changes,
    }


def account_update(
    update_id: int, customer_id: int | None, timestamp: datetime, **changes
) -> dict:
    return account(customer_id) | _update_metadata(update_id, timestamp) | changes


def customer_update(
    update_id: int, customer_id: int | None, timestamp: datetime, **changes
) -> dict:
    return customer(customer_id) | _update_metadata(update_id, timestamp) | changes


def _update_metadata(update_id: int, timestamp: datetime) -> dict:
    return {
        "update_id": update_id,
        "changed_at": timestamp,
        "sent_at": timestamp,
        "is_delete": False,
    }


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all ten tables. Omitted tables get their default lookup rows, or are left empty."""
    for name in SCHEMAS:
        add_file(folder, name, tables.get(name, LOOKUPS.get(name, [])))
    return str(folder)


def add_file(folder: Path | str, table_name: str, rows: Iterable[dict | tuple]) -> None:
    """Append rows to a table as a new Parquet part file."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    records = [
        dict(row if isinstance(row, dict) else zip(schema.names, row)) for row in rows
    ]
    for record in records:
        for decimal_column in ("balance", "estimated_salary"):
            if record.get(decimal_column) is not None:
                record[decimal_column] = Decimal(str(record[decimal_column]))
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    # Spark ignores hidden files, so writing then renaming keeps streams from reading a partial file.
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / ".arriving")
    (table_dir / ".arriving").rename(table_dir / f"part-{part_number}.parquet")
