"""Exact round trips: generated workbooks through the decoder, recommendations through CSV."""

import os

import pandas as pd
from hypothesis import HealthCheck, given, settings as hsettings
from hypothesis import strategies as st

from test_workbooks import make_workbook
from tillwise import schemas
from tillwise.sources import files
from tillwise.sources import workbooks as W

HEADER = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
          "CustomerID", "Country"]

TEXT = st.text(alphabet="ABCXYZ0123456789 -.'é", min_size=1, max_size=12).filter(
    lambda s: s.strip() == s and s != "")
# Generated sheet rows: text or absent cells, whole or fractional numbers.
ROW = st.tuples(
    st.one_of(st.none(), TEXT),
    st.one_of(st.none(), TEXT, st.integers(min_value=1, max_value=999999)),
    st.one_of(st.none(), TEXT),
    st.one_of(st.none(), st.integers(min_value=-50, max_value=500)),
    st.one_of(st.none(), st.sampled_from(["2024-01-05 10:00:00", "2023-12-31 23:59:59"])),
    st.one_of(st.none(), st.floats(min_value=-5, max_value=500, allow_nan=False).map(
        lambda x: round(x, 2))),
    st.one_of(st.none(), st.integers(min_value=1000000, max_value=1999999).map(float)),
    st.one_of(st.none(), TEXT),
)


def _expected(value, column):
    if value is None:
        return None
    if column in ("Quantity", "UnitPrice"):
        return float(value)
    if isinstance(value, (int, float)):
        return str(int(value)) if float(value).is_integer() else repr(float(value))
    return value


@hsettings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(ROW, min_size=0, max_size=15))
def test_decoder_round_trips_generated_sheets(rows):
    content = make_workbook({"Sales": [HEADER] + [list(r) for r in rows]})
    file_rec, records = W.decode_upload(7, "gen.xlsx", content)
    lines = list(records)
    assert file_rec["readable"] and file_rec["accepted"] and file_rec["n_sheets"] == 1
    kept = [r for r in rows if any(v is not None for v in r)]
    assert file_rec["n_rows"] == len(kept) == len(lines)
    for rec, row in zip(lines, kept):
        for column, value in zip(HEADER, row):
            assert rec[column] == _expected(value, column), (column, value, rec[column])


def test_long_sheets_come_in_batches_and_impossible_days_as_text():
    """A made-up sheet longer than one batch."""
    row = ["1", "A", "x", 1, 1e9, 1.0, None, "Norvale"]
    content = make_workbook({"Sales": [HEADER] + [row] * (W.LINES_PER_BATCH + 5)})
    uploads = pd.DataFrame({"upload_id": [1], "file_name": ["a.xlsx"], "content": [content]})
    sizes, batches = zip(*((len(b), b) for b in W._decode_batches(iter([uploads]))))
    assert sizes == (W.LINES_PER_BATCH, 6)
    assert batches[1]["row_number"].iloc[-1] == W.LINES_PER_BATCH + 6
    assert set(batches[1]["InvoiceDate"]) == {"1000000000.0"}


def test_recommendation_keys_survive_a_csv_round_trip(spark, scratch_dir):
    # Invented recommendations with leading-zero and numeric-looking codes.
    rows = [("02460", "Norvale", 3.5, 1.0, 2.0, 1.2, 1.0, 4.0, 2.0),
            ("001", "Other", 1.25, 0.0, -0.0, 0.6, 0.5, 1.5, 1.0),
            ("85123A", "Côte d'Argenne", 9.0, 2.5, 10.0, 3.0, 4.0, 6.0, 5.0)]
    df = spark.createDataFrame(rows, schemas.RECOMMENDATIONS)
    path = os.path.join(scratch_dir, "recos")
    files.write_csv(df, path)
    back = sorted(tuple(r) for r in files.read_recommendations(spark, path).collect())
    assert back == sorted(rows)
    assert files.read_recommendations(spark, os.path.join(scratch_dir, "absent")).count() == 0
