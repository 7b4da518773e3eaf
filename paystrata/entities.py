"""Schemas of the four source entities, in source column order, and their expected values."""

from dataclasses import dataclass

# Lineage columns added to every row at ingestion.
LINEAGE_FIELDS = {"source_file": "string", "ingested_at": "timestamp"}

# Expected values of the categorical columns.
TRANSACTION_TYPES = ("purchase", "withdrawal", "transfer", "deposit")
TRANSACTION_STATUSES = ("approved", "declined", "reversed")
ACCOUNT_STATUSES = ("active", "closed", "frozen")
ACCOUNT_TYPES = ("checking", "savings", "credit")
CHANNELS = ("in_person", "web", "mobile", "atm")


def to_ddl(fields: dict[str, str]) -> str:
    """Render column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


@dataclass(frozen=True)
class Entity:
    """A source entity and its schema. The first field is the id, and all fields are nullable."""

    name: str
    fields: dict[str, str]

    @property
    def key(self) -> str:
        """The name of the id column."""
        return next(iter(self.fields))


CUSTOMERS = Entity(
    "customers",
    {
        "customer_id": "string",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "phone": "string",
        "signup_date": "date",
        "risk_segment": "string",
    },
)
ACCOUNTS = Entity(
    "accounts",
    {
        "account_id": "string",
        "customer_id": "string",
        "account_type": "string",
        "status": "string",
        "open_date": "date",
        "close_date": "date",
    },
)
MERCHANTS = Entity(
    "merchants",
    {
        "merchant_id": "string",
        "category": "string",
        "mcc_code": "int",
        "risk_score": "double",
        "is_foreign": "boolean",
    },
)
TRANSACTIONS = Entity(
    "transactions",
    {
        "transaction_id": "string",
        "account_id": "string",
        "merchant_id": "string",
        "type": "string",
        "amount": "double",
        "channel": "string",
        "timestamp": "timestamp",
        "status": "string",
        "is_fraud": "boolean",
    },
)

# These three arrive as full snapshots; transactions arrive incrementally as new files.
SNAPSHOT_ENTITIES = (CUSTOMERS, ACCOUNTS, MERCHANTS)
ENTITIES = (*SNAPSHOT_ENTITIES, TRANSACTIONS)

ACCOUNT_HISTORY_FIELDS = {
    **ACCOUNTS.fields,
    **LINEAGE_FIELDS,
    "status_flag": "string",
    "effective_start_date": "date",
    "effective_end_date": "date",
    "is_current": "boolean",
}
