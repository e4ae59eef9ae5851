"""Declared schemas of every stored table and of the derived outputs.

Tables are always read with these schemas instead of inferring them, so a
malformed file fails loudly and column pruning reaches the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DecimalType, DoubleType,
                               IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

MONEY = DecimalType(18, 2)
SHARE = DecimalType(5, 3)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LEDGER = _struct(("id", LongType()), ("user_id", LongType()), ("type", StringType()),
                 ("category", StringType()), ("subcategory", StringType()),
                 ("note", StringType()), ("amount", MONEY), ("mode", StringType()),
                 ("date", TimestampNTZType()))

LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

APP_USERS = _struct(("id", LongType()), ("username", StringType()), ("email", StringType()))

CSV_UPLOADS = _struct(("file_id", LongType()), ("user_id", LongType()),
                      ("file_name", StringType()), ("uploaded_at", TimestampNTZType()),
                      ("content", StringType()))

MANUAL_ENTRIES = _struct(("seq", LongType()), ("user_id", LongType()),
                         ("submitted_at", TimestampNTZType()), ("type", StringType()),
                         ("amount", StringType()), ("category", StringType()),
                         ("subcategory", StringType()), ("note", StringType()),
                         ("mode", StringType()))

SIGNUPS = _struct(("seq", LongType()), ("username", StringType()), ("email", StringType()),
                  ("submitted_at", TimestampNTZType()))

DELETE_REQUESTS = _struct(("user_id", LongType()), ("id", LongType()),
                          ("requested_at", TimestampNTZType()))

CATEGORY_THRESHOLDS = _struct(("id", LongType()), ("user_id", LongType()),
                              ("category", StringType()), ("base_threshold", DoubleType()),
                              ("dynamic_threshold", DoubleType()),
                              ("last_updated", TimestampNTZType()),
                              ("avg_monthly_spend", DoubleType()),
                              ("std_monthly_spend", DoubleType()))

ALLOCATION_POLICY = _struct(("profile", StringType()), ("category", StringType()),
                            ("allocation", SHARE))

CATEGORY_POLICY = _struct(("category", StringType()), ("limit_amount", MONEY),
                          ("warning_pct", IntegerType()), ("critical_pct", IntegerType()),
                          ("tips", ArrayType(StringType())),
                          ("critical_tips", ArrayType(StringType())))

CLASSIFY_REQUESTS = _struct(("request_id", LongType()), ("user_id", LongType()),
                            ("submitted_at", TimestampNTZType()), ("note", StringType()),
                            ("subcategory", StringType()), ("mode", StringType()),
                            ("amount", StringType()))

ESTIMATE_REQUESTS = _struct(("request_id", LongType()), ("user_id", LongType()),
                            ("category", StringType()), ("month", IntegerType()),
                            ("day_of_week", IntegerType()), ("hour_of_day", IntegerType()))

EDIT_REQUESTS = _struct(("seq", LongType()), ("user_id", LongType()), ("id", LongType()),
                        ("requested_at", TimestampNTZType()), ("type", StringType()),
                        ("category", StringType()), ("subcategory", StringType()),
                        ("note", StringType()), ("amount", StringType()), ("mode", StringType()))

TABLES = {
    "ledger": LEDGER,
    "app_users": APP_USERS,
    "csv_uploads": CSV_UPLOADS,
    "manual_entries": MANUAL_ENTRIES,
    "signups": SIGNUPS,
    "delete_requests": DELETE_REQUESTS,
    "category_thresholds": CATEGORY_THRESHOLDS,
    "allocation_policy": ALLOCATION_POLICY,
    "category_policy": CATEGORY_POLICY,
    "classify_requests": CLASSIFY_REQUESTS,
    "estimate_requests": ESTIMATE_REQUESTS,
    "edit_requests": EDIT_REQUESTS,
    "ledger_bills": LEDGER,
}

# Stored threshold rows as the refresh job writes them (the surrogate id is dropped).
THRESHOLD_ROWS = _struct(("user_id", LongType()), ("category", StringType()),
                         ("base_threshold", DoubleType()), ("dynamic_threshold", DoubleType()),
                         ("avg_monthly_spend", DoubleType()), ("std_monthly_spend", DoubleType()),
                         ("last_updated", TimestampNTZType()))

BOOLEAN = BooleanType()
