"""Declared schemas of every table the jobs read or write."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, I, L, T, DT = StringType(), DoubleType(), IntegerType(), LongType(), TimestampType(), DateType()

# Delivered alert records, one per polygon, as read from the attribute files.
ALERT_RECORDS = _struct(
    ("uid", S), ("state", S), ("main_class", S), ("sub_class", S), ("image_date", S),
    ("area_km", D), ("satellite", S), ("sensor", S), ("path_row", S), ("observacao", S),
    ("file_name", S), ("batch_id", S), ("delivered_at", T),
)
ALERT_COLUMNS = [f.name for f in ALERT_RECORDS.fields]

# Bronze: validated alerts with parsed date parts.
BRONZE = _struct(
    ("estado", S), ("tipo_degradacao", S), ("data_imagem", DT), ("area_km", D),
    ("ano", I), ("mes", I), ("dia", I), ("ano_mes", S),
)
BRONZE_COLUMNS = [f.name for f in BRONZE.fields]

# Silver: Bronze plus the semester.
SILVER = StructType(BRONZE.fields + [StructField("semestre", I, True)])
SILVER_COLUMNS = [f.name for f in SILVER.fields]

# Yearly clearing-rate file as delivered (area in Brazilian number format).
ANNUAL_RATES = _struct(("year", I), ("area_km2", S), ("uf", S))
ANNUAL_RATES_PARSED = _struct(("ano", I), ("area_km2", D), ("estado", S))

# Monthly fire-count matrix: a label column, twelve months and a total.
MONTH_COLUMNS = [
    "janeiro", "fevereiro", "marco", "abril", "maio", "junho",
    "julho", "agosto", "setembro", "outubro", "novembro", "dezembro",
]
FIRE_MONTHS = _struct(("rotulo", S), *[(m, D) for m in MONTH_COLUMNS], ("total", D))
FIRE_YEARS = _struct(("ano", I), *[(m, D) for m in MONTH_COLUMNS], ("total", D))

# Star schema.
DIM_TIME = _struct(
    ("id_tempo", L), ("data_completa", DT), ("ano", I), ("mes", I), ("dia", I),
    ("ano_mes", S), ("semestre", I),
)
DIM_LOCATION = _struct(("id_localidade", L), ("estado", S), ("regiao", S))
DIM_TYPE = _struct(("id_tipo", L), ("tipo_degradacao", S))
FACT_ALERTS = _struct(
    ("id_fato", L), ("id_tempo", L), ("id_localidade", L), ("tipo_degradacao", S),
    ("area_km", D), ("batch_id", S), ("ano", I),
)
FACT_COLUMNS = [f.name for f in FACT_ALERTS.fields]
# Facts with the load that wrote them.
FACT_LOADED = StructType(FACT_ALERTS.fields + [StructField("load_id", LongType(), True)])

# The load log. ``loaded``, ``replaced`` and ``rejected`` count rows of this
# delivery; ``stored`` counts its facts after the load. ``since`` is the load its
# facts begin with, null where the load changed nothing.
LOAD_LOG = _struct(
    ("load_id", L), ("batch_id", S), ("delivery_seq", L), ("received", L), ("loaded", L), ("replaced", L),
    ("rejected", L), ("stored", L), ("since", L), ("last_id_fato", L), ("source", S),
)

GOLD = _struct(
    ("ano", I), ("safra_ocorrido", S), ("estado", S), ("regiao", S),
    ("tipo_desmatamento", S), ("qtd_ocorrencias", L), ("total_area_desmatada_km", D),
)
GOLD_COLUMNS = [f.name for f in GOLD.fields]

CHECK_REPORT = _struct(("check_name", S), ("severity", S), ("observed", L), ("passed", BooleanType()))

# Facts that also refer to the degradation-type dimension.
FACT_TYPED = _struct(
    ("id_fato", L), ("id_tempo", L), ("id_localidade", L), ("id_tipo", L), ("area_km", D), ("batch_id", S),
)
