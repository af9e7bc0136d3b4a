"""Declared schemas of every input and output table.

Inputs are always read with one of these; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()
TS_NTZ, DATE, BOOL = T.TimestampNTZType(), T.DateType(), T.BooleanType()


_TYPES = {
    "string": S, "bigint": L, "double": D, "int": I, "timestamp_ntz": TS_NTZ,
    "date": DATE, "boolean": BOOL, "binary": T.BinaryType(),
    "decimal": T.DecimalType(38, 10), "array<string>": T.ArrayType(S), "array<double>": T.ArrayType(D),
}


def struct(spec: str) -> T.StructType:
    """A nullable StructType from "name type, name type, ..." with the types above."""
    fields = []
    for item in spec.split(", "):
        name, type_name = item.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip()], True))
    return T.StructType(fields)


def with_fields(base: T.StructType, spec: str) -> T.StructType:
    """A new StructType: base's fields followed by those of spec."""
    return T.StructType(list(base.fields) + list(struct(spec).fields))


# The eight columns every invoice sheet must provide, in this order.
REQUIRED_COLUMNS = [
    "InvoiceNo", "StockCode", "Description", "Quantity",
    "InvoiceDate", "UnitPrice", "CustomerID", "Country",
]

# Header renames applied after trimming white space.
HEADER_RENAMES = {
    "Invoice": "InvoiceNo",
    "Price": "UnitPrice",
    "Customer ID": "CustomerID",
    "Customer_ID": "CustomerID",
}

# Raw layout of the current export (one row per line, with its arrival time).
CURRENT_SHEET = struct(
    "InvoiceNo string, StockCode string, Description string, Quantity bigint, "
    "InvoiceDate timestamp_ntz, UnitPrice double, CustomerID string, Country string, "
    "LoadedAt timestamp_ntz"
)

# Raw layout of the legacy export: other headers, text dates, double quantities.
LEGACY_SHEET = struct(
    "Invoice string, InvoiceDate string, StockCode string, Description string, "
    "Price double, Quantity double, Customer_ID string, Country string"
)

# Standard invoice lines after header normalisation and union.
LINES = struct(
    "InvoiceNo string, StockCode string, Description string, Quantity bigint, "
    "InvoiceDate timestamp_ntz, UnitPrice double, CustomerID string, Country string, "
    "LoadedAt timestamp_ntz"
)

CLEAN_LINES_COLUMNS = [f.name for f in LINES.fields] + ["date"]

DAILY_COLUMNS = [
    "StockCode", "Country_top", "date", "qty", "price", "dow", "month", "is_weekend",
    "rolling_qty_7", "rolling_price_7", "rolling_price_change_7", "log_qty", "log_price",
]

DAILY = struct(
    "StockCode string, Country_top string, date date, qty bigint, price double, "
    "dow int, month int, is_weekend int, rolling_qty_7 double, rolling_price_7 double, "
    "rolling_price_change_7 double, log_qty double, log_price double"
)

SKU_STATS = struct(
    "StockCode string, hist_min_price double, hist_max_price double, median_price double"
)

PRICE_HISTORY = struct(
    "StockCode string, date date, n_rows bigint, hist_min_price double, hist_max_price double, "
    "median_price double"
)

PRICE_PROPOSALS = struct(
    "proposal_id bigint, StockCode string, Country_top string, recommended_price double, "
    "proposed_by string, proposed_at timestamp_ntz"
)

# Recommendations as read back from CSV: keys stay text so "02460" survives.
RECOMMENDATIONS = struct(
    "StockCode string, Country_top string, recommended_price double, predicted_qty double, "
    "predicted_profit double, unit_cost_assumed double, hist_min_price double, "
    "hist_max_price double, median_price double"
)

WORKBOOK_UPLOADS = struct(
    "upload_id bigint, file_name string, uploaded_at timestamp_ntz, content binary"
)

WORKBOOK_LINES = struct(
    "upload_id bigint, sheet_name string, row_number int, InvoiceNo string, "
    "StockCode string, Description string, Quantity bigint, InvoiceDate timestamp_ntz, "
    "UnitPrice double, CustomerID string, Country string"
)

WORKBOOK_REPORT = struct(
    "upload_id bigint, file_name string, readable boolean, n_sheets int, n_rows bigint, "
    "missing_columns array<string>, accepted boolean"
)

WORKBOOK_QUARANTINE = struct(
    "upload_id bigint, file_name string, reason string, missing_columns array<string>")

MODEL_METADATA = struct(
    "countries array<string>, features array<string>, target string, "
    "mae_log_qty_holdout double, cutoff_date string"
)

BACKTEST_ROWS = struct(
    "date date, StockCode string, Country_top string, price double, baseline_price double, "
    "recommended_price double, pred_qty_baseline double, pred_qty_reco double, "
    "base_profit double, reco_profit double"
)

BACKTEST_SUMMARY = struct(
    "holdout_days bigint, rows bigint, baseline_profit_total double, "
    "recommended_profit_total double, profit_uplift double, uplift_pct_vs_baseline double"
)

# Numeric model features in their fixed order; the country bucket follows.
NUMERIC_FEATURES = [
    "log_price", "rolling_qty_7", "rolling_price_7", "rolling_price_change_7",
    "dow", "month", "is_weekend",
]
MODEL_FEATURES = NUMERIC_FEATURES + ["Country_top"]
TARGET = "log_qty"

SERIES_KEY = ["StockCode", "Country_top"]
DAILY_KEY = ["StockCode", "Country_top", "date"]
