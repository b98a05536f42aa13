"""Number parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN as null, so that ``NaN >= 0`` (true in Spark) never passes a check."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def parse_brazilian_number(text: Column | str, strict: bool = True) -> Column:
    """Brazilian number text (``2.098,00``) to a double.

    Blanks at either end are removed, every ``.`` thousands mark is removed
    and the ``,`` decimal mark becomes ``.``. Null and blank text give null.
    Other text that is then more than a sign, digits and one decimal mark raises an error when
    ``strict`` (the default), else gives null.
    """
    t = F.trim(_col(text))
    cleaned = F.translate(F.regexp_replace(t, r"\.", ""), ",", ".")
    value = F.when(cleaned.rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"), cleaned.try_cast("double"))
    if not strict:
        return value
    return F.when(
        t.isNotNull() & (t != F.lit("")) & value.isNull(),
        F.raise_error(F.concat(F.lit("unparseable Brazilian number: '"), t, F.lit("'"))),
    ).otherwise(value)


def plain_decimal_text(c: Column | str) -> Column:
    """A double as plain decimal text: no exponent, no trailing zeros.

    ``-0.5`` gives ``-0.5``, ``-2.0`` gives ``-2`` and ``-3e-05`` gives
    ``-0.00003``. Digits come from the shortest representation of the double.
    """
    x = _col(c)
    parts = F.split(F.regexp_replace(x.cast("string"), "^-", ""), "E")
    mantissa = parts[0]
    digits = F.replace(mantissa, F.lit("."), F.lit(""))
    # The decimal point stands behind this many digits once the exponent is applied.
    point = F.instr(mantissa, ".") - 1 + F.coalesce(F.get(parts, F.lit(1)).cast("int"), F.lit(0))
    text = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= F.length(digits), F.rpad(digits, point, F.lit("0")))
        .otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1)))
    )
    trimmed = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    special = F.isnan(x) | x.isin(float("inf"), float("-inf"))
    return F.when(special, x.cast("string")).when(x.isNotNull(), F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), trimmed))
