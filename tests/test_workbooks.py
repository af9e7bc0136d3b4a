"""Workbook decoding on small invented .xlsx files built by the test."""

import io
import zipfile

from tillwise import schemas
from tillwise.plans import workbooks as WB
from tillwise.sources import workbooks as W


def _cell(ref, value):
    if value is None:
        return ""
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'


def make_workbook(sheets):
    """An .xlsx with inline strings; sheets maps a name to rows of cells."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                          for i, n in enumerate(sheets))
        z.writestr("xl/workbook.xml",
                   '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   f"<sheets>{entries}</sheets></workbook>")
        rels = "".join('<Relationship Id="rId%d" Type="worksheet" Target="worksheets/sheet%d.xml"/>'
                       % (i + 1, i + 1) for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   f'relationships">{rels}</Relationships>')
        for i, rows in enumerate(sheets.values()):
            body = ""
            for r, row in enumerate(rows, start=1):
                cells = "".join(_cell(f"{chr(65 + c)}{r}", v) for c, v in enumerate(row))
                body += f'<row r="{r}">{cells}</row>'
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml",
                       '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                       f"<sheetData>{body}</sheetData></worksheet>")
    return buf.getvalue()


HEAD_A = [" Invoice ", "StockCode", "Description", "Quantity", "InvoiceDate ", "Price",
          "Customer ID", "Country"]
HEAD_B = ["Country", "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
          "UnitPrice", "CustomerID"]

# Invented sales lines.
GOOD = make_workbook({
    "Sales": [HEAD_A,
              ["5001", 85123, "MUG", 6, "2024-01-05 10:00:00", 2.5, 1000123.0, "UK"],
              ["5001", "85123A", "MUG", 6, "2024-01-05 10:00:00", 2.5, None, "UK"]],
    "More": [HEAD_B,
             ["FR", "5002", "0100048", "CUP", 2, "2024-01-06 11:30:00", 1.25, "1000456"],
             [],
             ["FR", "5002", "0100048", "CUP", 2, "2024-01-06 11:30:00", 1.25, "1000456"]],
})
NO_COUNTRY = make_workbook({"Sales": [HEAD_A[:-1], ["5003", 1, "X", 1, "2024-01-01 00:00:00", 1.0, 1]]})


def test_sheets_align_by_normalised_header(spark):
    uploads = spark.createDataFrame(
        [(1, "a.xlsx", None, GOOD), (2, "b.xlsx", None, NO_COUNTRY), (3, "c.xlsx", None, b""),
         (4, "d.xlsx", None, GOOD[: len(GOOD) // 2]), (5, "e.xlsx", None, GOOD)],
        schemas.WORKBOOK_UPLOADS)
    decoded = W.decode_uploads(uploads).cache()
    report = {r["upload_id"]: r for r in W.validation_report(decoded).collect()}
    assert (report[1]["readable"], report[1]["n_sheets"], report[1]["n_rows"],
            report[1]["accepted"]) == (True, 2, 4, True)
    assert report[2]["missing_columns"] == ["Country"] and not report[2]["accepted"]
    assert not report[3]["readable"] and report[3]["n_rows"] == 0
    assert not report[4]["readable"]
    lines = W.decoded_lines(decoded).collect()
    assert len(lines) == 8
    first = [r for r in lines if r["upload_id"] == 1]
    assert sorted(r["StockCode"] for r in first) == ["0100048", "0100048", "85123", "85123A"]
    row = [r for r in first if r["StockCode"] == "85123"][0]
    assert (row["InvoiceNo"], row["CustomerID"], row["Quantity"], row["UnitPrice"],
            row["row_number"], row["sheet_name"]) == ("5001", "1000123", 6, 2.5, 2, "Sales")
    assert str(row["InvoiceDate"]) == "2024-01-05 10:00:00"
    more = sorted(r["row_number"] for r in first if r["sheet_name"] == "More")
    assert more == [2, 4]
    quarantined = {r["upload_id"]: r["reason"] for r in W.quarantine_records(decoded).collect()}
    assert quarantined == {2: "missing_columns", 3: "empty", 4: "unreadable: BadZipFile"}


def test_values_beyond_their_column_and_rows_of_empty_cells(spark):
    huge = make_workbook({"S": [HEAD_B, ["UK", "1", "A", "x", 1e30, "2024-01-05 10:00:00", 2.5, 7],
                                ["UK", "2", "A", "x", 3, "2024-01-05 10:00:00", 2.5, 7], ["", "", ""]]})
    uploads = spark.createDataFrame([(i, f"{i}.xlsx", None, c) for i, c in enumerate([huge, GOOD, make_workbook({"S": [HEAD_B]})])],
                                    schemas.WORKBOOK_UPLOADS)
    decoded = W.decode_uploads(uploads)
    lines = W.decoded_lines(decoded)
    assert [r["Quantity"] for r in lines.filter("upload_id = 0").orderBy("row_number").collect()] == [None, 3, None]
    assert lines.filter("upload_id = 1").count() == 4
    assert {r["upload_id"]: r["n_rows"] for r in W.validation_report(decoded).collect()} == {0: 3, 1: 4, 2: 0}
    assert [tuple(r)[::2] for r in W.quarantine_records(decoded).collect()] == [(0, "quantities too large: 1")]


def test_uploads_are_decoded_by_many_tasks(spark):
    from pyspark.sql import functions as F
    uploads = spark.createDataFrame([(i, "a", None, GOOD) for i in range(40)], schemas.WORKBOOK_UPLOADS)
    report = W.validation_report(W.decode_uploads(uploads))
    assert report.select(F.spark_partition_id()).distinct().count() > 20


def test_ingesting_again_changes_nothing(spark, scratch_dir, monkeypatch):
    uploads = spark.createDataFrame([(1, "a", None, GOOD), (2, "b", None, b"")], schemas.WORKBOOK_UPLOADS)

    def stop(decoded):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken:
        broken.setattr(W, "validation_report", stop)
        try:
            WB.ingest_uploads(spark, uploads, scratch_dir)
        except KeyboardInterrupt:
            pass
    assert WB.read_workbook_lines(spark, scratch_dir).count() == 0
    for batch in (uploads.filter("upload_id = 1"), uploads, uploads):
        WB.ingest_uploads(spark, batch, scratch_dir)
        assert WB.read_workbook_lines(spark, scratch_dir).count() == 4
    assert [r["reason"] for r in WB.read_quarantine(spark, scratch_dir).collect()] == ["empty"]
