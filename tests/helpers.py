"""Builders of small made-up inputs for the tests."""

import datetime as dt

from clearwatch import schemas

BASE = {
    "uid": "AL000000000001",
    "state": "PA",
    "main_class": "desmatamento",
    "sub_class": "mineração",
    "image_date": "2022-08-16",
    "area_km": 1.0,
    "satellite": "CBERS-4",
    "sensor": "WFI",
    "path_row": "170/110",
    "observacao": None,
    "file_name": "alertas_2022-W34_000.dbf",
    "batch_id": "2022-W34",
    "delivered_at": dt.datetime(2022, 8, 20, 12, 0, 0),
}


def alert(**overrides):
    row = dict(BASE)
    row.update(overrides)
    return tuple(row[c] for c in schemas.ALERT_COLUMNS)


def alerts_df(spark, rows):
    return spark.createDataFrame(rows, schemas.ALERT_RECORDS)


def rates_df(spark, rows):
    return spark.createDataFrame(rows, schemas.ANNUAL_RATES)


def sorted_rows(df, *cols):
    return [tuple(r) for r in df.orderBy(*cols).collect()] if cols else sorted(tuple(r) for r in df.collect())
