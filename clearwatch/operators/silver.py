"""Raw alert records to the typed, validated Silver alert table.

The steps, in order:

1. ``parse_alerts``: rename the four used columns, parse the image date
   (bad dates become null), derive the calendar parts and turn NaN areas into
   null. No row is removed.
2. ``drop_year_coded_types``: remove rows whose type is a year code such as
   ``d2020`` (exact, case-sensitive); null types are kept.
3. The column contract (``clearwatch.operators.contract``) splits the rest
   into Silver rows and quarantined rows.

Repeated rows are never removed: equal alerts are real repeated deliveries
and are only counted (see ``duplicate_count``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwatch import schemas
from clearwatch.functions import date_parts, nan_to_null, parse_image_date
from clearwatch.operators.contract import passes_contract

# Whole-string match: \z, unlike $, does not also match before a final newline.
YEAR_CODE_PATTERN = r"^d[0-9]{4}\z"

# Record-level columns carried next to the Silver columns so that loads can
# replace a delivery batch and streams can order by arrival.
LINEAGE_COLUMNS = ["uid", "batch_id", "file_name", "delivered_at"]


def is_year_code(tipo: Column | str) -> Column:
    """True when the whole type text is ``d`` plus four digits; false for null."""
    c = F.col(tipo) if isinstance(tipo, str) else tipo
    return F.coalesce(c.rlike(YEAR_CODE_PATTERN), F.lit(False))


def drop_year_coded_types(df: DataFrame, column: str = "tipo_degradacao") -> DataFrame:
    """Rows whose type is not a year code; every column unchanged."""
    return df.filter(~is_year_code(column))


def parse_alerts(raw: DataFrame, lineage: bool = True, keep_record: bool = False, keep: list[str] = ()) -> DataFrame:
    """Typed alert rows with date parts; one output row per input row.

    ``lineage`` keeps the record columns of delivered alerts, ``keep`` others.
    With ``keep_record`` the untouched raw record rides along as a struct
    column ``record`` (used by the quarantine, which keeps raw values).
    """
    date = parse_image_date("image_date")
    cols = {
        "estado": F.col("state"),
        "tipo_degradacao": F.col("sub_class"),
        "data_imagem": date,
        "area_km": nan_to_null("area_km"),
    }
    extra = [*(LINEAGE_COLUMNS if lineage else []), *keep]
    record = [F.struct(*schemas.ALERT_COLUMNS).alias("record")] if keep_record else []
    out = raw.select(*[c.alias(n) for n, c in cols.items()], *extra, *record)
    out = out.withColumns(date_parts("data_imagem"))
    ordered = schemas.SILVER_COLUMNS + extra + (["record"] if keep_record else [])
    return out.select(*ordered)


def candidate_rows(raw: DataFrame, lineage: bool = True, keep_record: bool = False, keep: list[str] = ()) -> DataFrame:
    """Parsed rows after the year-code drop: the input of the contract."""
    return drop_year_coded_types(parse_alerts(raw, lineage=lineage, keep_record=keep_record, keep=keep))


def silver_rows(raw: DataFrame, lineage: bool = False) -> DataFrame:
    """Silver rows: parsed, year codes dropped, contract passed.

    With ``lineage`` the record columns uid, batch_id, file_name and
    delivered_at are kept after the nine Silver columns.
    """
    return candidate_rows(raw, lineage=lineage).filter(passes_contract())


def silver_with_batch(raw: DataFrame) -> DataFrame:
    """Silver rows keeping the delivery batch they came from."""
    return silver_rows(raw, lineage=True).select(*schemas.SILVER_COLUMNS, "batch_id")
