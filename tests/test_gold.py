import datetime as dt

import pytest

from clearwatch import schemas
from clearwatch.plans import gold


def star(spark, facts):
    t = spark.createDataFrame([(1, dt.date(2022, 8, 16), 2022, 8, 16, "2022-08", 2)], schemas.DIM_TIME)
    loc = spark.createDataFrame([(1, "PA", "Norte")], schemas.DIM_LOCATION)
    f = spark.createDataFrame(facts, schemas.FACT_ALERTS)
    return f, t, loc


def test_gold_rounds_after_summing_and_merges_other_types(spark):
    f, t, loc = star(spark, [(1, 1, 1, "MINERAÇÃO", 1.004, "b", 2022), (2, 1, 1, "x", 0.001, "b", 2022),
                             (3, 1, 1, "mineração", 2.0, "b", 2022), (4, 9, 1, "mineração", 5.0, "b", 2022)])
    got = {r.tipo_desmatamento: (r.qtd_ocorrencias, r.total_area_desmatada_km) for r in gold.gold_aggregate(f, t, loc).collect()}
    assert got == {"Outros": (2, 1.01), "Mineração": (1, 2.0)}


def test_export_text_format(spark, scratch):
    rows = [(2022, "2022-08", "PA", "Norte", "Outros", 3, 12.5), (2022, "2022-09", "PA", "Norte", "Outros", 1, 12345678.9),
            (2022, "2022-10", "PA", "Norte", "Outros", 1, -3.1)]
    g = spark.createDataFrame(rows, schemas.GOLD)
    path = scratch + "/gold_csv"
    gold.export_gold_csv(g, path, single_file=True)
    lines = spark.read.text(path).collect()
    assert lines[0].value == "ano;safra_ocorrido;estado;regiao;tipo_desmatamento;qtd_ocorrencias;total_area_desmatada_km"
    back = sorted(r.total_area_desmatada_km for r in gold.read_gold_export(spark, path).collect())
    assert back == ["-3,10", "12,50", "12345678,90"]
    assert len(spark.sparkContext.wholeTextFiles(path).collect()) == 1


def test_views_and_validation(spark, scratch, small_dir):
    from clearwatch.sources import tables

    paths = tuple(tables.table_path(small_dir, n) for n in ("wh_fact_alerts", "wh_dim_time", "wh_dim_location"))
    gold.publish_gold_views(spark, *paths)
    gold.publish_gold_views(spark, *paths)
    a = spark.table("vw_desmatamento_agregado")
    b = spark.table("vw_desmatamento_por_ano_estado")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    direct = gold.gold_aggregate(tables.fact_alerts(spark, small_dir), tables.dim_time(spark, small_dir), tables.dim_location(spark, small_dir))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, direct.collect()))
    missing = gold.validate_gold(spark, scratch + "/no-export")
    checks = {r.check_name: r for r in missing.collect()}
    assert checks["export_exists"].observed == 0 and checks["overall"].observed == 2
    with pytest.raises(gold.GoldValidationError):
        gold.assert_gold(missing)
    header_only = scratch + "/header-only"
    gold.export_gold_csv(a.limit(0), header_only, single_file=True)
    checks = {r.check_name: r for r in gold.validate_gold(spark, header_only).collect()}
    assert checks["export_has_rows"].passed is False
    spark.sql("DROP VIEW vw_desmatamento_agregado")
    checks = {r.check_name: r for r in gold.validate_gold(spark, header_only).collect()}
    assert checks["view_exists"].observed == 0


def test_regional_figures_add_up_to_gold(spark, small_dir):
    from collections import defaultdict

    from clearwatch.jobs import gold

    totals = defaultdict(lambda: [0, 0.0])
    for r in gold.gold_aggregate(spark, small_dir).collect():
        own = totals[r.ano, r.safra_ocorrido, r.regiao]
        own[0] += r.qtd_ocorrencias
        own[1] += r.total_area_desmatada_km
    got = {(r.ano, r.safra_ocorrido, r.regiao): (r.qtd_ocorrencias, r.total_area_desmatada_km) for r in gold.gold_by_region_month(spark, small_dir).collect()}
    assert got.keys() == totals.keys()
    assert all(got[k][0] == n and abs(got[k][1] - area) < 0.011 for k, (n, area) in totals.items())


def test_export_keeps_exact_text(spark, scratch):
    from clearwatch import schemas

    texts = ["P ", " P", "a;b", 'say "x"', "two\nlines"]
    rows = spark.createDataFrame([(2022, "2022-08", t, "Norte", t, 1, 12.5) for t in texts], schemas.GOLD)
    gold.export_gold_csv(rows, scratch + "/gold")
    back = gold.read_gold_export(spark, scratch + "/gold").collect()
    assert sorted(r.estado for r in back) == sorted(texts) and {r.total_area_desmatada_km for r in back} == {"12,50"}
