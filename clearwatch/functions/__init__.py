"""Column builders: every function returns a Spark ``Column`` expression.

They run inside whole-stage code generation; none of them is a Python UDF.
"""

from clearwatch.functions.dates import (
    date_parts,
    parse_image_date,
    semester,
    utc_date,
    year_month,
)
from clearwatch.functions.lookups import (
    label_degradation_type,
    state_name_to_code,
    state_to_region,
)
from clearwatch.functions.numeric import nan_to_null, parse_brazilian_number, plain_decimal_text

__all__ = [
    "date_parts",
    "label_degradation_type",
    "nan_to_null",
    "parse_brazilian_number",
    "parse_image_date",
    "plain_decimal_text",
    "semester",
    "state_name_to_code",
    "state_to_region",
    "utc_date",
    "year_month",
]
