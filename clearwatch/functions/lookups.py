"""Fixed lookups: state regions, state names and degradation-type labels."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_REGION = "Não Identificado"

# Brazilian states by geographic region (IBGE regions), two-letter codes.
REGION_STATES = {
    "Norte": ["AC", "AM", "AP", "PA", "RO", "RR", "TO"],
    "Nordeste": ["AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"],
    "Centro-Oeste": ["DF", "GO", "MS", "MT"],
    "Sudeste": ["ES", "MG", "RJ", "SP"],
    "Sul": ["PR", "RS", "SC"],
}
STATE_REGION = {code: region for region, codes in REGION_STATES.items() for code in codes}
VALID_STATE_CODES = sorted(STATE_REGION)

# Full names of the nine Legal Amazon states, as written in the clearing-rate
# file, with their two-letter codes.
AMAZON_STATE_NAMES = {
    "Acre": "AC",
    "Amapá": "AP",
    "Amazonas": "AM",
    "Maranhão": "MA",
    "Mato Grosso": "MT",
    "Pará": "PA",
    "Rondônia": "RO",
    "Roraima": "RR",
    "Tocantins": "TO",
}

# Degradation types as delivered, with the display label used in Gold.
# Any other value, including case, blank or Unicode-form variants, is "Outros".
TYPE_LABELS = {
    "corte raso com solo exposto": "Corte Raso com Solo Exposto",
    "corte raso com vegetação": "Corte Raso com Vegetação",
    "desmatamento por degradação progressiva": "Desmatamento por Degradação Progressiva",
    "mineração": "Mineração",
    "floresta inundada": "Floresta Inundada",
}
OTHER_TYPE_LABEL = "Outros"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def state_to_region(state: Column | str) -> Column:
    """Region of an exact two-letter state code, else ``Não Identificado``."""
    return F.coalesce(F.try_element_at(_literal_map(STATE_REGION), _col(state)), F.lit(UNKNOWN_REGION))


def state_name_to_code(name: Column | str) -> Column:
    """Code of an exact full state name from the clearing-rate file, else null."""
    return F.try_element_at(_literal_map(AMAZON_STATE_NAMES), _col(name))


def suggested_state_code(state: Column | str) -> Column:
    """The valid code that a state text stands for: a code but for case and blanks at its ends, or a full name; else null."""
    code = F.upper(F.trim(_col(state)))
    return F.coalesce(F.when(code.isin(*VALID_STATE_CODES), code), state_name_to_code(state))


def label_degradation_type(tipo: Column | str) -> Column:
    """Display label of a degradation type by exact match, else ``Outros``."""
    return F.coalesce(F.try_element_at(_literal_map(TYPE_LABELS), _col(tipo)), F.lit(OTHER_TYPE_LABEL))
