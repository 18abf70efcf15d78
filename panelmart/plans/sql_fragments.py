"""DuckDB SQL fragments shared by the expected-result SQL of the jobs.

The expected-result SQL states, in plain SQL over the same tables, what each
job returns; tests run it in DuckDB and compare. These helpers spell out the
shared rules (white-space trimming, month headers, number parsing) once.
"""

from __future__ import annotations

from panelmart.constants import CENTURY_PREFIX, MONTH_ABBREVIATIONS


def strip_sql(x: str) -> str:
    """Remove leading and trailing Unicode white space."""
    return rf"regexp_replace({x}, '^[\s\pZ\x{{85}}]+|[\s\pZ\x{{85}}]+$', '', 'g')"


def normalized_label_sql(x: str) -> str:
    """Normalised month header text (see panelmart.functions.labels)."""
    cleaned = strip_sql(f"replace(lower({x}), '.', '')")
    parts = f"string_split({cleaned}, '/')"
    first = strip_sql(f"{parts}[1]")
    months = ", ".join(f"'{a}'" for a in MONTH_ABBREVIATIONS)
    number = f"lpad(CAST(list_position([{months}], {first}) AS VARCHAR), 2, '0')"
    return (
        f"CASE WHEN len({parts}) = 2 AND list_position([{months}], {first}) IS NOT NULL "
        f"THEN '{CENTURY_PREFIX}' || {strip_sql(f'{parts}[2]')} || '-' || {number} ELSE {x} END"
    )


def label_month_sql(x: str) -> str:
    """First day of the month a raw header denotes, else NULL."""
    n = normalized_label_sql(x)
    return (
        f"CASE WHEN regexp_full_match({n}, '[0-9]{{4}}-(0[1-9]|1[0-2])') "
        f"THEN CAST(try_strptime({n} || '-01', '%Y-%m-%d') AS DATE) END"
    )


def number_sql(x: str) -> str:
    """The number a text denotes, else NULL."""
    s = strip_sql(x)
    return (
        rf"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({s} AS DOUBLE) END"
    )


def stored_sql(x: str) -> str:
    """Four-decimal stored form, NULL when it overflows decimal(10,4)."""
    return f"TRY_CAST({x} AS DECIMAL(10,4))"
