"""DuckDB spellings of the shared column rules, used to write the reference SQL constants.

Each function returns SQL text for one expression, so every reference query is a single,
self-contained SELECT over views named like the source tables.
"""

from __future__ import annotations


def whole(x: str) -> str:
    """Text to BIGINT after trimming: blank 0, NULL NULL, other text NULL."""
    t = f"trim({x})"
    return (
        f"(CASE WHEN {t} = '' THEN 0::BIGINT WHEN regexp_full_match({t}, '[+-]?[0-9]+') "
        f"THEN TRY_CAST({t} AS BIGINT) ELSE NULL::BIGINT END)"
    )


def is_whole(x: str) -> str:
    t = f"trim({x})"
    return f"({t} IS NULL OR {t} = '' OR regexp_full_match({t}, '[+-]?[0-9]+'))"


def pct(a: str, b: str) -> str:
    return f"(CASE WHEN ({b}) IS NULL OR ({b}) = 0 THEN NULL ELSE ({a})::DOUBLE / ({b})::DOUBLE * 100 END)"


def tkey(x: str) -> str:
    return f"lower(rtrim({x}))"


def ends(x: str, suffix: str) -> str:
    return f"ends_with(lower({x}), '{suffix}')"


def before_tax(q: str, p: str) -> str:
    return f"(CAST({q} AS DECIMAL(18,0)) * CAST({p} AS DECIMAL(18,2)))::DECIMAL(18,2)"


def after_tax(q: str, p: str, t: str) -> str:
    """Scaled integers: amount*100 at 5 decimals, rounded half away to 4, then to 0 decimals."""
    x = f"(CAST({q} AS HUGEINT) * CAST(CAST({p} AS DECIMAL(18,2)) * 100 AS HUGEINT) * (100000 + CAST(CAST({t} AS DECIMAL(18,3)) * 1000 AS HUGEINT)))"
    y = f"(sign({x}) * ((abs({x}) + 5) // 10))"
    z = f"(sign({y}) * ((abs({y}) + 5000) // 10000))"
    return f"(CAST({z} AS DECIMAL(18,0)) * 0.01)::DECIMAL(18,2)"
