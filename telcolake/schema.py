"""Declared layout of the operator's twelve core tables and their rules, as data.

Every job reads tables through these schemas, so a file whose physical types drift
fails at read time instead of silently changing results. Keys, references, value
domains and length limits drive the integrity jobs and the cascades.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
MONEY1 = DecimalType(10, 1)
MONEY2 = DecimalType(10, 2)


def _struct(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


# Column order is the order of the stored files.
SCHEMAS: dict[str, StructType] = {
    "customer_profile": _struct(
        ("national_id", BIGINT), ("first_name", TEXT), ("last_name", TEXT),
        ("email", TEXT), ("address", TEXT), ("date_of_birth", DATE),
    ),
    "customer_account": _struct(
        ("mobile_no", TEXT), ("pass", TEXT), ("balance", MONEY1), ("account_type", TEXT),
        ("start_date", DATE), ("status", TEXT), ("point", INT), ("national_id", BIGINT),
    ),
    "service_plan": _struct(
        ("plan_id", BIGINT), ("sms_offered", INT), ("minutes_offered", INT),
        ("data_offered", INT), ("name", TEXT), ("price", INT), ("description", TEXT),
    ),
    "subscription": _struct(
        ("mobile_no", TEXT), ("plan_id", BIGINT), ("subscription_date", DATE), ("status", TEXT),
    ),
    "plan_usage": _struct(
        ("usage_id", BIGINT), ("start_date", DATE), ("end_date", DATE),
        ("data_consumption", INT), ("minutes_used", INT), ("sms_sent", INT),
        ("mobile_no", TEXT), ("plan_id", BIGINT),
    ),
    "payment": _struct(
        ("payment_id", BIGINT), ("amount", MONEY1), ("date_of_payment", DATE),
        ("payment_method", TEXT), ("status", TEXT), ("mobile_no", TEXT),
    ),
    "process_payment": _struct(("payment_id", BIGINT), ("plan_id", BIGINT)),
    "wallet": _struct(
        ("wallet_id", BIGINT), ("current_balance", MONEY2), ("currency", TEXT),
        ("last_modified_date", DATE), ("national_id", BIGINT), ("mobile_no", TEXT),
    ),
    "transfer_money": _struct(
        ("wallet_id1", BIGINT), ("wallet_id2", BIGINT), ("transfer_id", BIGINT),
        ("amount", MONEY2), ("transfer_date", DATE),
    ),
    "benefits": _struct(
        ("benefit_id", BIGINT), ("description", TEXT), ("validity_date", DATE),
        ("status", TEXT), ("mobile_no", TEXT),
    ),
    "cashback": _struct(
        ("cashback_id", BIGINT), ("benefit_id", BIGINT), ("wallet_id", BIGINT),
        ("amount", INT), ("credit_date", DATE),
    ),
    "voucher": _struct(
        ("voucher_id", BIGINT), ("value", INT), ("expiry_date", DATE), ("points", INT),
        ("mobile_no", TEXT), ("shop_id", BIGINT), ("redeem_date", DATE),
    ),
}

# Feeds beside the snapshot's own tables.
FEED_SCHEMAS: dict[str, StructType] = {
    "usage_location": _struct(("usage_id", BIGINT), ("country", TEXT), ("cell_id", BIGINT)),
}

# Satellite tables of the same data model. They are not part of the raw feed every
# deployment receives, so jobs that need them take them as explicit DataFrames.
SATELLITE_SCHEMAS: dict[str, StructType] = {
    "points_group": _struct(
        ("point_id", BIGINT), ("benefit_id", BIGINT), ("points_amount", INT),
        ("payment_id", BIGINT),
    ),
    "exclusive_offer": _struct(
        ("offer_id", BIGINT), ("benefit_id", BIGINT), ("internet_offered", INT),
        ("sms_offered", INT), ("minutes_offered", INT),
    ),
    "plan_provides_benefits": _struct(("benefit_id", BIGINT), ("plan_id", BIGINT)),
    "shop": _struct(("shop_id", BIGINT), ("name", TEXT), ("category", TEXT)),
    "physical_shop": _struct(("shop_id", BIGINT), ("address", TEXT), ("working_hours", TEXT)),
    "e_shop": _struct(("shop_id", BIGINT), ("url", TEXT), ("rating", INT)),
    "technical_support_ticket": _struct(
        ("ticket_id", BIGINT), ("mobile_no", TEXT), ("issue_description", TEXT),
        ("priority_level", INT), ("status", TEXT),
    ),
}

CORE_TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Primary keys, in the order their values are printed in audit keys.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "customer_profile": ("national_id",),
    "customer_account": ("mobile_no",),
    "service_plan": ("plan_id",),
    "subscription": ("mobile_no", "plan_id"),
    "plan_usage": ("usage_id",),
    "payment": ("payment_id",),
    "process_payment": ("payment_id",),
    "wallet": ("wallet_id",),
    "transfer_money": ("wallet_id1", "wallet_id2", "transfer_id"),
    "benefits": ("benefit_id",),
    "cashback": ("cashback_id", "benefit_id"),
    "voucher": ("voucher_id",),
}

# Columns that hold a mobile number; they compare without trailing spaces.
MOBILE_COLUMNS: frozenset[tuple[str, str]] = frozenset({
    ("customer_account", "mobile_no"), ("subscription", "mobile_no"),
    ("plan_usage", "mobile_no"), ("payment", "mobile_no"), ("wallet", "mobile_no"),
    ("benefits", "mobile_no"), ("voucher", "mobile_no"),
})


@dataclass(frozen=True)
class Reference:
    """A child column that must name an existing parent key."""

    child: str
    column: str
    parent: str
    parent_column: str
    blocks_delete: bool = False


# Declared references between the core tables. The transfer and cashback wallet
# references block a delete instead of cascading.
REFERENCES: tuple[Reference, ...] = (
    Reference("customer_account", "national_id", "customer_profile", "national_id"),
    Reference("wallet", "national_id", "customer_profile", "national_id"),
    Reference("subscription", "mobile_no", "customer_account", "mobile_no"),
    Reference("plan_usage", "mobile_no", "customer_account", "mobile_no"),
    Reference("payment", "mobile_no", "customer_account", "mobile_no"),
    Reference("benefits", "mobile_no", "customer_account", "mobile_no"),
    Reference("voucher", "mobile_no", "customer_account", "mobile_no"),
    Reference("subscription", "plan_id", "service_plan", "plan_id"),
    Reference("plan_usage", "plan_id", "service_plan", "plan_id"),
    Reference("process_payment", "plan_id", "service_plan", "plan_id"),
    Reference("process_payment", "payment_id", "payment", "payment_id"),
    Reference("transfer_money", "wallet_id1", "wallet", "wallet_id", blocks_delete=True),
    Reference("transfer_money", "wallet_id2", "wallet", "wallet_id", blocks_delete=True),
    Reference("cashback", "wallet_id", "wallet", "wallet_id", blocks_delete=True),
    Reference("cashback", "benefit_id", "benefits", "benefit_id"),
)

# Value domains of the enumerated columns, in their canonical spelling.
ACCOUNT_STATUSES = ("active", "onhold")
ACCOUNT_TYPES = ("Post Paid", "Prepaid", "Pay_as_you_go")
SUBSCRIPTION_STATUSES = ("active", "onhold")
PAYMENT_METHODS = ("cash", "credit")
PAYMENT_STATUSES = ("successful", "pending", "rejected")
BENEFIT_STATUSES = ("active", "expired")
TICKET_STATUSES = ("Open", "In Progress", "Resolved")

DOMAINS: dict[tuple[str, str], tuple[str, ...]] = {
    ("customer_account", "status"): ACCOUNT_STATUSES,
    ("customer_account", "account_type"): ACCOUNT_TYPES,
    ("subscription", "status"): SUBSCRIPTION_STATUSES,
    ("payment", "payment_method"): PAYMENT_METHODS,
    ("payment", "status"): PAYMENT_STATUSES,
    ("benefits", "status"): BENEFIT_STATUSES,
}

# Columns that must never be null beyond the keys.
NOT_NULL: tuple[tuple[str, str], ...] = (
    ("plan_usage", "start_date"),
    ("plan_usage", "end_date"),
)

# Values a column takes when the raw input has no such column at all. An explicit null
# in the input stays null.
DEFAULTS: dict[tuple[str, str], object] = {
    ("customer_account", "balance"): 0,
    ("customer_account", "point"): 0,
    ("plan_usage", "data_consumption"): 0,
    ("plan_usage", "minutes_used"): 0,
    ("plan_usage", "sms_sent"): 0,
    ("wallet", "current_balance"): 0,
}

MOBILE_LENGTH = 11
TEXT_LENGTH = 50


def text_columns(table: str) -> list[str]:
    """String columns of a core table, each subject to a length limit."""
    return [f.name for f in SCHEMAS[table].fields if isinstance(f.dataType, StringType)]


def length_limit(table: str, column: str) -> int:
    return MOBILE_LENGTH if column == "mobile_no" else TEXT_LENGTH
