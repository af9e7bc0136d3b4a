import datetime as dt

from tillwise import schemas


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def lines_frame(spark, rows):
    """Standard invoice lines from (InvoiceNo, StockCode, Quantity, InvoiceDate, UnitPrice, Country)."""
    full = [(inv, sku, "item", qty, ts(when) if when else None, price, None, country, None)
            for inv, sku, qty, when, price, country in rows]
    return spark.createDataFrame(full, schemas.LINES)


def daily_frame(spark, rows):
    """Daily rows (StockCode, Country_top, date, qty, price) with features added."""
    from tillwise.operators import daily as D
    schema = schemas.struct("StockCode string, Country_top string, date date, qty bigint, price double")
    df = spark.createDataFrame([(s, c, d(x), q, p) for s, c, x, q, p in rows], schema)
    return D.add_rolling_features(D.add_calendar_log_features(df)).select(*schemas.DAILY_COLUMNS)
