"""Sheet headers are normalised before matching; a column missing everywhere fails early."""

import os

import pytest

from tillwise import schemas
from tillwise.sources.sheets import Sheet, check_required_columns, union_sheets


def _write(spark, path, columns, rows):
    spark.createDataFrame(rows, columns).write.mode("overwrite").parquet(path)


def test_headers_are_trimmed_and_renamed(spark, scratch_dir):
    # Invented lines under variant headers.
    a = os.path.join(scratch_dir, "a.parquet")
    _write(spark, a, "` Invoice ` string, StockCode string, Description string, Quantity double, "
                     "InvoiceDate string, ` Price` double, `Customer ID` string, Country string",
           [("9", "85123", "MUG", 2.0, "2024-01-05 10:00:00", 1.5, "77", "UK")])
    b = os.path.join(scratch_dir, "b.parquet")
    _write(spark, b, "InvoiceNo string, StockCode string, Description string, Quantity bigint, "
                     "InvoiceDate timestamp_ntz, UnitPrice double, CustomerID string, Country string, "
                     "LoadedAt timestamp_ntz", [])
    sheets = [Sheet("b", b, schemas.CURRENT_SHEET), Sheet("a", a, schemas.LEGACY_SHEET)]
    rows = union_sheets(spark, sheets).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["InvoiceNo"], r["UnitPrice"], r["CustomerID"], r["Quantity"]) == ("9", 1.5, "77", 2)
    assert str(r["InvoiceDate"]) == "2024-01-05 10:00:00" and r["LoadedAt"] is None
    present = {(t, c): p for t, c, p in check_required_columns(spark, sheets).collect()}
    assert len(present) == 16 and all(present.values())


def test_a_column_missing_from_every_sheet_fails_before_reading(spark, scratch_dir):
    a = os.path.join(scratch_dir, "a.parquet")
    _write(spark, a, "Invoice string, StockCode string, Description string, Quantity double, "
                     "InvoiceDate string, Price double, Customer_ID string",
           [("9", "1", "X", 1.0, "2024-01-05 10:00:00", 1.0, "7")])
    sheets = [Sheet("a", a, schemas.LEGACY_SHEET)]
    with pytest.raises(ValueError) as err:
        union_sheets(spark, sheets)
    assert "Country" in str(err.value) and "InvoiceNo" in str(err.value)
