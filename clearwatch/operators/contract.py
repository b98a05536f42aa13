"""The column contract of the alert table, as named boolean rules.

Each rule is a ``Column`` that is true when a row breaks it. A null value
breaks only its column's ``not_null`` rule. The same rules drive the Silver
filter, the quarantine, the per-rule counts and the failure-case listing, so
they can never disagree.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwatch.functions import plain_decimal_text


@dataclass(frozen=True)
class Rule:
    column: str
    check: str
    broken: Column
    value_text: Column


def _outside(c: Column, lo: int, hi: int) -> Column:
    return c.isNotNull() & ~c.between(lo, hi)


def rules() -> list[Rule]:
    """The 14 rules, in report order."""
    e, t, a = F.col("estado"), F.col("tipo_degradacao"), F.col("area_km")
    y, m, d, ym = F.col("ano"), F.col("mes"), F.col("dia"), F.col("ano_mes")
    return [
        Rule("estado", "not_null", e.isNull(), e),
        Rule("estado", "length_2", e.isNotNull() & (F.char_length(e) != 2), e),
        Rule("tipo_degradacao", "not_null", t.isNull(), t),
        Rule("tipo_degradacao", "min_length_1", t.isNotNull() & (F.char_length(t) < 1), t),
        Rule("area_km", "not_null", a.isNull(), plain_decimal_text(a)),
        Rule("area_km", "ge_0", a.isNotNull() & (a < 0), plain_decimal_text(a)),
        Rule("ano", "not_null", y.isNull(), y.cast("string")),
        Rule("ano", "range_1980_2030", _outside(y, 1980, 2030), y.cast("string")),
        Rule("mes", "not_null", m.isNull(), m.cast("string")),
        Rule("mes", "range_1_12", _outside(m, 1, 12), m.cast("string")),
        Rule("dia", "not_null", d.isNull(), d.cast("string")),
        Rule("dia", "range_1_31", _outside(d, 1, 31), d.cast("string")),
        Rule("ano_mes", "not_null", ym.isNull(), ym),
        Rule("ano_mes", "pattern", ym.isNotNull() & ~ym.rlike(r"^[0-9]{4}-[0-9]{2}\z"), ym),
    ]


def breaks_no_rule() -> Column:
    """True when a row breaks none of the 14 rules (the literal definition)."""
    return ~reduce(lambda x, y: x | y, [r.broken for r in rules()])


def passes_contract() -> Column:
    """True when a row breaks no rule; the form used to filter rows.

    Equivalent to ``breaks_no_rule`` but it names the parsed date once:
    a real date whose year is in 1980-2030 always has a month in 1-12, a
    day in 1-31 and a ``yyyy-MM`` year-month, and ``IN`` is null (so false)
    for a null date. Catalyst inlines the date parse into the filter at each
    reference, so one reference instead of a dozen keeps the filter cheap.
    """
    e, t, a = F.col("estado"), F.col("tipo_degradacao"), F.col("area_km")
    ok = (
        (F.char_length(e) == 2)
        & (F.char_length(t) >= 1)
        & (a >= 0)
        & F.year("data_imagem").isin(*range(1980, 2031))
    )
    return F.coalesce(ok, F.lit(False))


def failed_checks() -> Column:
    """Array of ``column:check`` names a row breaks; empty when it passes."""
    return F.array_compact(
        F.array(*[F.when(r.broken, F.lit(f"{r.column}:{r.check}")) for r in rules()])
    )


def rule_failure_counts(candidates: DataFrame) -> DataFrame:
    """One row per rule with its failure count and whether it passed.

    A single aggregation pass computes every count (partial aggregation on
    each task, one tiny shuffle); the one-row result is then unpivoted.
    """
    rs = rules()
    counts = candidates.agg(*[F.count_if(r.broken).alias(f"c{i}") for i, r in enumerate(rs)])
    stacked = F.stack(
        F.lit(len(rs)),
        *[x for i, r in enumerate(rs) for x in (F.lit(r.column), F.lit(r.check), F.col(f"c{i}"))],
    ).alias("column_name", "check_name", "failures")
    return counts.select(stacked).withColumn("passed", F.col("failures") == 0)


def failure_cases(candidates: DataFrame) -> DataFrame:
    """One row per (input row, broken rule) with the failing value as text.

    Each failing row builds a small array of (rule, value, broken) structs,
    keeps the broken ones and unnests them; nothing is shuffled.
    """
    cases = F.array(
        *[
            F.struct(
                F.lit(r.column).alias("column_name"),
                F.lit(r.check).alias("check_name"),
                r.value_text.alias("failure_case"),
                r.broken.alias("broken"),
            )
            for r in rules()
        ]
    )
    # Only rows breaking some rule can yield cases; the cheap filter form of
    # the contract selects them before the per-rule array is built.
    failing = candidates.filter(~passes_contract())
    exploded = failing.select(F.inline(F.filter(cases, lambda x: x["broken"])))
    return exploded.select("column_name", "check_name", "failure_case")


class ContractViolation(ValueError):
    """Raised by strict validation when any rule has failures."""


def assert_contract(counts: DataFrame) -> None:
    """Raise ``ContractViolation`` listing the rules with failures."""
    failing = counts.filter(F.col("failures") > 0).collect()
    if failing:
        detail = ", ".join(f"{r.column_name}.{r.check_name}={r.failures}" for r in failing)
        raise ContractViolation(f"alert contract broken: {detail}")
