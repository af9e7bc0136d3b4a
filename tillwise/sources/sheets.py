"""Invoice sheets: declared-schema scans, header normalisation and union.

Each sheet is a Parquet table read with its declared raw schema. Headers are
trimmed and renamed to the eight standard names, types are coerced to the
standard line schema, and the sheets are unioned by name. Rows are never
touched by the header checks: they use only file footers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise import schemas


@dataclass(frozen=True)
class Sheet:
    """One invoice table: a name, a Parquet path and its declared raw schema."""

    name: str
    path: str
    schema: T.StructType


def invoice_sheets(source_dir: str) -> list[Sheet]:
    """The two invoice exports found in a source folder."""
    base = source_dir.rstrip("/")
    return [
        Sheet("retail_lines", f"{base}/retail_lines.parquet", schemas.CURRENT_SHEET),
        Sheet("retail_lines_legacy", f"{base}/retail_lines_legacy.parquet", schemas.LEGACY_SHEET),
    ]


def normalise_header(name: str) -> str:
    """Trim surrounding white space, then apply the standard renames."""
    trimmed = name.strip()
    return schemas.HEADER_RENAMES.get(trimmed, trimmed)


def physical_headers(spark: SparkSession, sheet: Sheet) -> list[str]:
    """Headers stored in the sheet's file footer (no row is read)."""
    return spark.read.parquet(sheet.path).columns


def declared_types(sheet: Sheet) -> dict[str, T.DataType]:
    """Standard name -> declared type of the sheet's columns."""
    return {normalise_header(f.name): f.dataType for f in sheet.schema.fields}


def sheet_header_map(spark: SparkSession, sheet: Sheet) -> dict[str, str]:
    """Standard name -> stored header, for stored headers that normalise to a declared column.

    Headers are matched after trimming and renaming, so " Invoice " or
    "Customer ID" in a file resolve like "Invoice"; the first stored header
    that normalises to a name wins.
    """
    declared = declared_types(sheet)
    mapping: dict[str, str] = {}
    for raw in physical_headers(spark, sheet):
        std = normalise_header(raw)
        if std in declared:
            mapping.setdefault(std, raw)
    return mapping


def required_column_presence(spark: SparkSession, sheets: list[Sheet]) -> list[tuple[str, str, bool]]:
    """(table, required column, present) for every sheet and required name."""
    out = []
    for sheet in sheets:
        names = set(sheet_header_map(spark, sheet))
        out.extend((sheet.name, c, c in names) for c in schemas.REQUIRED_COLUMNS)
    return out


def check_required_columns(spark: SparkSession, sheets: list[Sheet]) -> DataFrame:
    """One row per (sheet, required column) saying whether the sheet provides it."""
    rows = required_column_presence(spark, sheets)
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")


def assert_required_columns(spark: SparkSession, sheets: list[Sheet]) -> None:
    """Fail before any row is read when a required column is in no sheet, naming all headers found."""
    found: list[str] = []
    for sheet in sheets:
        for name in map(normalise_header, physical_headers(spark, sheet)):
            if name not in found:
                found.append(name)
    missing = [c for c in schemas.REQUIRED_COLUMNS if c not in found]
    if missing:
        raise ValueError(f"Missing required columns: {missing}. Found: {found}")


def _standard_column(df: DataFrame, raw: str | None, target: T.StructField) -> F.Column:
    if raw is None:
        return F.lit(None).cast(target.dataType).alias(target.name)
    src = F.col(f"`{raw}`")
    # Text times ("YYYY-MM-DD HH:MM:SS") are read as that wall-clock time by a
    # plain cast, which parses several times faster than a pattern; under ANSI
    # mode malformed text is an error, as with a pattern.
    value = src.cast(target.dataType)
    return value.alias(target.name)


def read_sheet(spark: SparkSession, sheet: Sheet) -> DataFrame:
    """One sheet as standard lines (nine columns; absent ones are null).

    The file is read with its declared types, under the headers it stores.
    """
    mapping = sheet_header_map(spark, sheet)
    declared = declared_types(sheet)
    read_schema = T.StructType([T.StructField(raw, declared[std], True)
                                for std, raw in mapping.items()])
    df = spark.read.schema(read_schema).parquet(sheet.path)
    return df.select(*[_standard_column(df, mapping.get(f.name), f) for f in schemas.LINES.fields])


def union_sheets(spark: SparkSession, sheets: list[Sheet], with_source: bool = False) -> DataFrame:
    """All rows of all sheets in the standard line schema; duplicates are kept.

    With ``with_source`` a ``sheet`` column names the table each row came from.
    """
    assert_required_columns(spark, sheets)
    frames = []
    for sheet in sheets:
        df = read_sheet(spark, sheet)
        if with_source:
            df = df.withColumn("sheet", F.lit(sheet.name))
        frames.append(df)
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def standardise_frame(df: DataFrame) -> DataFrame:
    """Any DataFrame of invoice lines (e.g. decoded workbooks) in the standard schema."""
    mapping: dict[str, str] = {}
    for name in df.columns:
        mapping.setdefault(normalise_header(name), name)
    return df.select(*[_standard_column(df, mapping.get(f.name), f) for f in schemas.LINES.fields])


# Oracle SQL (DuckDB, tables registered as views under their names) stating
# what union_sheets returns; tests compare the Spark job against it.
LINES_SQL_CTE = """lines AS (
    SELECT InvoiceNo, StockCode, Description, CAST(Quantity AS BIGINT) AS Quantity,
           CAST(InvoiceDate AS TIMESTAMP) AS InvoiceDate, UnitPrice, CustomerID, Country,
           CAST(LoadedAt AS TIMESTAMP) AS LoadedAt
    FROM retail_lines
    UNION ALL
    SELECT Invoice, StockCode, Description, CAST(Quantity AS BIGINT),
           strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S'), Price, Customer_ID, Country,
           CAST(NULL AS TIMESTAMP)
    FROM retail_lines_legacy
)"""

UNION_SHEETS_SQL = f"WITH {LINES_SQL_CTE} SELECT * FROM lines"

CHECK_REQUIRED_COLUMNS_SQL = """
WITH headers AS (
    SELECT table_name,
           CASE trim(column_name)
               WHEN 'Invoice' THEN 'InvoiceNo' WHEN 'Price' THEN 'UnitPrice'
               WHEN 'Customer ID' THEN 'CustomerID' WHEN 'Customer_ID' THEN 'CustomerID'
               ELSE trim(column_name) END AS column_name
    FROM information_schema.columns
    WHERE table_name IN ('retail_lines', 'retail_lines_legacy')
),
required AS (
    SELECT * FROM (VALUES ('InvoiceNo'), ('StockCode'), ('Description'), ('Quantity'),
                          ('InvoiceDate'), ('UnitPrice'), ('CustomerID'), ('Country')) t(column_name)
),
tables AS (SELECT * FROM (VALUES ('retail_lines'), ('retail_lines_legacy')) t(table_name))
SELECT t.table_name, r.column_name,
       EXISTS (SELECT 1 FROM headers h
               WHERE h.table_name = t.table_name AND h.column_name = r.column_name) AS present
FROM tables t, required r
"""
