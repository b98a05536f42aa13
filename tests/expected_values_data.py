"""A small made-up data folder whose results can be worked out by hand."""

import datetime as dt

from clearwatch import schemas
from tests.helpers import alert, alerts_df, rates_df

NAN = float("nan")


def at(month, day, year=2022):
    return dt.datetime(year, month, day, 12)


ALERTS = [
    # PA: 1 + 3 in August 2022, once repeated; AC: 4 in August and 2 in January.
    dict(uid="A", state="PA", area_km=1.0, delivered_at=at(8, 20)),
    dict(uid="A", state="PA", area_km=1.0, delivered_at=at(8, 20)),
    dict(uid="B", state="PA", area_km=2.0, sub_class="corte", image_date="20220817", delivered_at=at(12, 1), batch_id="2022-W48", file_name="b.dbf"),
    dict(uid="C", state="AC", area_km=4.0, sub_class="corte", delivered_at=at(8, 21)),
    dict(uid="D", state="AC", area_km=2.0, image_date="2023-01-02", delivered_at=at(1, 10, 2023), batch_id="2022-W48", file_name="c.dbf"),
    # Corrections of one time: the largest area counts.
    dict(uid="E", state="MT", area_km=0.5, delivered_at=at(8, 20)),
    dict(uid="E", state="MT", area_km=0.25, delivered_at=at(8, 22)),
    dict(uid="E", state="MT", area_km=0.75, delivered_at=at(8, 22)),
    # Not in Silver: a year code, a full name, no state, no area, no date.
    dict(uid="F", state="PA", area_km=10.0, sub_class="d2020"),
    dict(uid="G", state="Acre", area_km=5.0),
    dict(uid="H", state=None, area_km=5.0),
    dict(uid="I", state="PA", area_km=NAN),
    dict(uid="J", state=" pa", area_km=None, image_date="2023-02-30"),
]
RATES = [(2021, "100,00", "Pará"), (2022, "1.100,50", "Pará"), (2022, "1.100,50", "Acre"), (2022, "0,00", "Amapá"), (2022, None, "Roraima"), (2023, "121,00", "Pará"), (2021, "50,00", "Acre")]
FACTS = [(1, 1, 1, "x", 1.0, "W1", 2022), (2, 1, 9, "x", 0.0, "W1", 2021), (3, 9, 1, "y", 2.5, "W2", 2023)]


def write_tables(spark, folder):
    months = lambda *v: tuple(map(float, v)) + (None,) * (12 - len(v))
    fires = [("2021", *months(1, 2), 3.0), ("2022", *months(5), 5.0), ("Média*", *months(3), 4.0)]
    tables = {
        "alert_records": alerts_df(spark, [alert(**a) for a in ALERTS]),
        "annual_rates": rates_df(spark, RATES),
        "fire_months": spark.createDataFrame(fires, schemas.FIRE_MONTHS),
        "wh_dim_time": spark.createDataFrame([(1, dt.date(2022, 8, 16), 2022, 8, 16, "2022-08", 2)], schemas.DIM_TIME),
        "wh_dim_location": spark.createDataFrame([], schemas.DIM_LOCATION),
        "wh_fact_alerts": spark.createDataFrame(FACTS, schemas.FACT_ALERTS),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder
