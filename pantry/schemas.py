"""Declared schemas, keys, references and form domains of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S = T.LongType(), T.IntegerType(), T.StringType()
_D, _TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PROVIDERS = _schema(
    ("provider_id", _L), ("name", _S), ("type", _S), ("address", _S), ("city", _S), ("contact", _S)
)
RECEIVERS = _schema(("receiver_id", _L), ("name", _S), ("type", _S), ("city", _S), ("contact", _S))
FOOD_LISTINGS = _schema(
    ("food_id", _L), ("food_name", _S), ("quantity", _I), ("expiry_date", _D), ("provider_id", _L),
    ("provider_type", _S), ("location", _S), ("food_type", _S), ("meal_type", _S),
)
CLAIMS = _schema(("claim_id", _L), ("food_id", _L), ("receiver_id", _L), ("status", _S), ("timestamp", _TS))

# Raw uploads: every value is text as the CSV gives it.
LISTING_UPLOAD = _schema(
    ("upload_line", _L), ("food_id", _S), ("food_name", _S), ("quantity", _S), ("expiry_date", _S),
    ("provider_id", _S), ("provider_type", _S), ("location", _S), ("food_type", _S), ("meal_type", _S),
)
CLAIM_UPLOAD = _schema(
    ("upload_line", _L), ("claim_id", _S), ("food_id", _S), ("receiver_id", _S), ("status", _S),
    ("timestamp", _S),
)
PROVIDER_UPLOAD = _schema(
    ("upload_line", _L), ("provider_id", _S), ("name", _S), ("type", _S), ("address", _S), ("city", _S), ("contact", _S)
)
RECEIVER_UPLOAD = _schema(
    ("upload_line", _L), ("receiver_id", _S), ("name", _S), ("type", _S), ("city", _S), ("contact", _S)
)

# Whole CSV files as text, one row each.
CSV_FILES = _schema(("file_id", _L), ("table_name", _S), ("content", _S))

# Form change requests: text values plus the list of columns an update sets.
LISTING_CHANGES = _schema(
    ("op_seq", _L), ("action", _S), ("food_id", _S), ("food_name", _S), ("quantity", _S),
    ("expiry_date", _S), ("provider_id", _S), ("provider_type", _S), ("location", _S),
    ("food_type", _S), ("meal_type", _S), ("set_columns", T.ArrayType(_S)),
)
CLAIM_CHANGES = _schema(
    ("op_seq", _L), ("action", _S), ("claim_id", _S), ("food_id", _S), ("receiver_id", _S),
    ("status", _S), ("timestamp", _S), ("set_columns", T.ArrayType(_S)),
)

SCHEMAS: dict[str, T.StructType] = {
    "providers": PROVIDERS,
    "receivers": RECEIVERS,
    "food_listings": FOOD_LISTINGS,
    "claims": CLAIMS,
    "listing_upload": LISTING_UPLOAD,
    "claim_upload": CLAIM_UPLOAD,
    "provider_upload": PROVIDER_UPLOAD,
    "receiver_upload": RECEIVER_UPLOAD,
    "csv_files": CSV_FILES,
    "listing_changes": LISTING_CHANGES,
    "claim_changes": CLAIM_CHANGES,
}

# The four keyed tables, parents before children.
STORED_TABLES = ("providers", "receivers", "food_listings", "claims")

# Primary key of each stored table (always its first column).
PRIMARY_KEYS = {
    "providers": "provider_id",
    "receivers": "receiver_id",
    "food_listings": "food_id",
    "claims": "claim_id",
}

# Declared references: (child table, child column, parent table, parent key).
FOREIGN_KEYS = (
    ("food_listings", "provider_id", "providers", "provider_id"),
    ("claims", "food_id", "food_listings", "food_id"),
    ("claims", "receiver_id", "receivers", "receiver_id"),
)

# Values the entry forms allow (exact text and case).
PROVIDER_TYPES = ("Catering Service", "Grocery Store", "Restaurant", "Supermarket")
RECEIVER_TYPES = ("Charity", "Individual", "NGO", "Shelter")
FOOD_TYPES = ("Vegan", "Vegetarian", "Non-Vegetarian")
MEAL_TYPES = ("Breakfast", "Lunch", "Snacks", "Dinner")
CLAIM_STATUSES = ("Pending", "Completed", "Cancelled")
MAX_QUANTITY = 50  # the quantity form's upper limit; there is no lower limit

# (table, column) -> allowed values, for the text columns the forms restrict.
DOMAINS = {
    ("providers", "type"): PROVIDER_TYPES,
    ("receivers", "type"): RECEIVER_TYPES,
    ("food_listings", "provider_type"): PROVIDER_TYPES,
    ("food_listings", "food_type"): FOOD_TYPES,
    ("food_listings", "meal_type"): MEAL_TYPES,
    ("claims", "status"): CLAIM_STATUSES,
}

COMPLETED, PENDING, CANCELLED = "Completed", "Pending", "Cancelled"


def type_name(dtype: T.DataType) -> str:
    """Short SQL type name: bigint, int, string, date, timestamp_ntz, ..."""
    return dtype.simpleString()
