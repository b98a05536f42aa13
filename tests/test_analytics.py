import datetime as dt

from pyspark.sql import functions as F

from clearwatch import schemas
from clearwatch.operators import alerts, annual, fires
from tests.helpers import rates_df


def silver_frame(spark, rows):
    """Made-up Silver rows: (estado, tipo, date, area)."""
    full = []
    for estado, tipo, d, area in rows:
        full.append((estado, tipo, d, area, d.year, d.month, d.day, d.strftime("%Y-%m"), 1 if d.month <= 6 else 2))
    return spark.createDataFrame(full, schemas.SILVER)


def test_describe_quartiles_interpolate(spark):
    s = silver_frame(spark, [("PA", "x", dt.date(2022, 1, 1), v) for v in (1.0, 2.0, 3.0, 10.0)])
    r = alerts.describe_area(s).first()
    assert (r.n, r.min, r.max) == (4, 1.0, 10.0)
    assert (r.q25, r.q50, r.q75) == (1.75, 2.5, 4.75)
    one = alerts.describe_area(silver_frame(spark, [("PA", "x", dt.date(2022, 1, 1), 5.0)])).first()
    assert one.std is None and one.q50 == 5.0
    empty = alerts.describe_area(spark.createDataFrame([], schemas.SILVER)).first()
    assert empty.n == 0 and empty.mean is None


def test_null_keys_dropped_and_null_areas_sum_to_zero(spark):
    df = spark.createDataFrame(
        [(2020, None), (2020, None), (None, 5.0), (2021, 1.0)], "ano int, area_km double"
    )
    got = sorted(tuple(r) for r in alerts.area_by_year(df).collect())
    assert got == [(2020, 0.0), (2021, 1.0)]


def test_shares_sum_to_100(spark):
    s = silver_frame(spark, [("PA", "mineração", dt.date(2022, 1, 1), 3.0), ("PA", "x", dt.date(2022, 1, 2), 1.0),
                            ("MT", "y", dt.date(2022, 1, 3), 2.0)])
    mix = alerts.type_mix_by_state(s)
    totals = {r.estado: r.t for r in mix.groupBy("estado").agg(F.sum("pct_of_state").alias("t")).collect()}
    assert all(abs(v - 100.0) < 1e-9 for v in totals.values())


def test_labels_merge_into_outros(spark):
    s = silver_frame(spark, [("PA", "MINERAÇÃO", dt.date(2022, 1, 1), 1.0), ("PA", "x", dt.date(2022, 1, 2), 1.0)])
    rows = alerts.type_mix_by_state(s).collect()
    assert [(r.label, r.alerts) for r in rows] == [("Outros", 2)]


def test_peak_month_tie_goes_to_earliest(spark):
    s = silver_frame(spark, [("PA", "x", dt.date(2022, 3, 1), 2.0), ("PA", "x", dt.date(2022, 1, 1), 2.0),
                            ("PA", "x", dt.date(2022, 2, 1), 1.0)])
    r = alerts.peak_month_by_state_year(s).first()
    assert (r.months, r.peak_month, r.peak_area_km, r.year_area_km) == (3, "2022-01", 2.0, 5.0)


def test_rolling_window_is_calendar_based(spark):
    s = silver_frame(spark, [("PA", "x", dt.date(2021, 1, 1), 1.0), ("PA", "x", dt.date(2021, 12, 1), 2.0),
                            ("PA", "x", dt.date(2022, 1, 1), 4.0)])
    got = {r.ano_mes: r.area_12m for r in alerts.rolling_12m_area_by_state(s).collect()}
    assert got == {"2021-01": 1.0, "2021-12": 3.0, "2022-01": 6.0}


def test_top_n_uses_partial_group_limit(spark):
    s = silver_frame(spark, [("PA", "x", dt.date(2022, 1, d), float(d)) for d in range(1, 20)])
    top = alerts.largest_alerts_per_state(s, 10)
    assert [r.area_km for r in top.orderBy("position").collect()] == [float(v) for v in range(19, 9, -1)]
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_state_month_yoy_needs_the_previous_year(spark):
    s = silver_frame(spark, [("PA", "x", dt.date(2020, 1, 1), 2.0), ("PA", "x", dt.date(2021, 1, 1), 3.0),
                            ("PA", "x", dt.date(2023, 1, 1), 6.0)])
    got = {r.ano: r.yoy_pct for r in alerts.state_month_yoy(s).collect()}
    assert got[2020] is None and abs(got[2021] - 50.0) < 1e-9 and got[2023] is None


def test_annual_yoy_and_cagr_edges(spark):
    rates = annual.parse_annual_rates(rates_df(spark, [(2000, "10,00", "Acre"), (2001, "0,00", "Acre"), (2002, "5,00", "Acre")]))
    got = [r.yoy for r in annual.annual_total(rates).orderBy("ano").collect()]
    assert got[0] is None and got[1] == -100.0 and got[2] is None
    one = annual.parse_annual_rates(rates_df(spark, [(2000, "10,00", "Acre")]))
    assert annual.cagr(one).first().cagr is None
    zero_start = annual.parse_annual_rates(rates_df(spark, [(2000, "0,00", "Acre"), (2010, "5,00", "Acre")]))
    assert annual.cagr(zero_start).first().cagr is None
    grow = annual.parse_annual_rates(rates_df(spark, [(2000, "100,00", "Acre"), (2002, "121,00", "Acre")]))
    assert abs(annual.cagr(grow).first().cagr - 0.1) < 1e-12


def test_annual_stats_median_and_deviation(spark):
    rates = annual.parse_annual_rates(rates_df(spark, [(2000, v, "s") for v in ("1,00", "2,00", "3,00", "10,00")] + [(2001, None, "s")]))
    got = {r.ano: r for r in annual.annual_stats(rates).collect()}
    assert got[2000].mediana == 2.5 and got[2000].media == 4.0
    assert got[2001].media is None and got[2001].desvio_padrao is None


def test_boundary_rows_of_a_single_year_appear_twice(spark):
    rates = annual.parse_annual_rates(rates_df(spark, [(2000, "1,00", "Acre"), (2000, "2,00", "Pará")]))
    got = sorted((r.boundary, r.estado) for r in annual.boundary_year_rows(rates).collect())
    assert got == [("first", "Acre"), ("first", "Pará"), ("last", "Acre"), ("last", "Pará")]


def test_trend_and_forecast(spark):
    rows = [(y, f"{100 + 10 * (y - 2000)},00", "Acre") for y in range(2000, 2015)] + [(2020, "7,00", "Amapá")]
    rates = annual.parse_annual_rates(rates_df(spark, rows))
    t = {r.estado: r for r in annual.annual_trend_slope_by_state(rates).collect()}
    assert abs(t["Acre"].slope_km2_per_year - 10.0) < 1e-9 and t["Amapá"].slope_km2_per_year is None
    f = {r.estado: r for r in annual.forecast_annual_area(rates).collect()}
    assert f["Acre"].forecast_year == 2015 and abs(f["Acre"].forecast_km2 - 250.0) < 1e-6
    assert f["Amapá"].forecast_km2 is None


def fire_matrix(spark, rows):
    return spark.createDataFrame(rows, schemas.FIRE_MONTHS)


def _months(*vals):
    vals = list(vals) + [None] * (12 - len(vals))
    return vals


def test_fire_metrics_edges(spark):
    rows = [
        ("2000", *_months(1.0, 5.0, 5.0), 10.0),
        ("2001", *_months(), 0.0),
        ("2002", *_months(2.0), 5.0),
        ("Máximo*", *_months(9.0), 9.0),
    ]
    years = fires.fire_years(fire_matrix(spark, rows))
    assert years.count() == 3
    m = {r.ano: r for r in fires.fire_year_metrics(years).collect()}
    assert m[2000].mes_pico == "Fevereiro" and abs(m[2000].media_mensal - 11.0 / 3) < 1e-12
    assert m[2001].mes_pico is None and m[2001].media_mensal is None
    assert (m[2000].yoy_total, m[2001].yoy_total, m[2002].yoy_total) == (None, -100.0, None)
    assert (m[2000].rolling3_total, m[2001].rolling3_total, m[2002].rolling3_total) == (None, None, 5.0)
    long = fires.fire_months_long(years)
    assert long.count() == 4
    clim = {r.mes: r for r in fires.fire_monthly_climatology(years).collect()}
    assert clim[1].years == 2 and clim[1].mean_focos == 1.5 and clim[12].years == 0


def test_preview_rows_are_the_first_by_order(spark):
    s = silver_frame(spark, [("PA", "x", dt.date(2022, 1, d), float(d)) for d in range(1, 9)])
    got = [r.area_km for r in alerts.preview_rows(s, ["area_km"]).collect()]
    assert got == [1.0, 2.0, 3.0, 4.0, 5.0]


def test_original_text_formats(spark, scratch):
    import os

    from clearwatch.operators.annual import parse_annual_rates
    from clearwatch.sources.csv_files import read_annual_rates_csv, read_fire_matrix_csv

    os.makedirs(scratch, exist_ok=True)
    # Made-up lines in the layout of the delivered files.
    with open(f"{scratch}/rates.csv", "w", encoding="utf-8") as f:
        f.write("year;area km²;uf\n2031;1.234,50;Pará\n2031; 67,00 ;Acre\n2030;;Amapá")
    rates = parse_annual_rates(read_annual_rates_csv(spark, f"{scratch}/rates.csv"))
    assert sorted(tuple(r) for r in rates.collect()) == [(2030, None, "Amapá"), (2031, 67.0, "Acre"), (2031, 1234.5, "Pará")]
    header = ",Janeiro,Fevereiro,Março,Abril,Maio,Junho,Julho,Agosto,Setembro,Outubro,Novembro,Dezembro,Total\n"
    with open(f"{scratch}/fires.csv", "w", encoding="utf-8") as f:
        f.write(header + "2030,,,,,,10.0,20.0,50.0,40.0,30.0,20.0,10.0,180.0\n"
                "Máximo*,1.0,1.0,1.0,1.0,1.0,1.0,1.0,1.0,1.0,1.0,1.0,1.0,12.0\n")
    years = fires.fire_years(read_fire_matrix_csv(spark, f"{scratch}/fires.csv"))
    row = years.first()
    assert years.count() == 1 and row.ano == 2030 and row.janeiro is None and row.total == 180.0
    m = fires.fire_year_metrics(years).first()
    assert m.mes_pico == "Agosto" and abs(m.media_mensal - 180.0 / 7) < 1e-9
