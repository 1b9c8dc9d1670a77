"""Fragments for the DuckDB reference SQL kept beside each job as its test.

DuckDB divides decimals in floating point, so ratios in reference SQL are
rounded with exact integer arithmetic on cents instead.
"""

from __future__ import annotations


def sql_pct(num: str, den: str, out: str = "DECIMAL(10,2)") -> str:
    """SQL for round(100 * num / den, 2), half away from zero, 0 when den is 0.

    ``num`` and ``den`` must have at most two decimals."""
    n = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    q = f"(sign({n}) * sign({d}) * ((20000 * abs({n}) + abs({d})) // (2 * abs({d}))))"
    return (
        f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN CAST(0 AS {out}) "
        f"ELSE CAST(CAST({q} AS DECIMAL(38,0)) * 0.01 AS {out}) END)"
    )


def sql_round2(value: str, den: str = "1", out: str = "DECIMAL(18,2)") -> str:
    """SQL for round(value / den, 2) half away from zero, ``value`` with two decimals
    and ``den`` a positive integer."""
    n = f"CAST(({value}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    q = f"(sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})))"
    return f"CAST(CAST({q} AS DECIMAL(38,0)) * 0.01 AS {out})"
