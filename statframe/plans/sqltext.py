"""Builders for the reference SQL (DuckDB dialect) that states what some jobs return.

The SQL constants live next to each job in its study module; these helpers
only spell out repetitive column lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from statframe.functions.scalar import MISSING_TOKENS


def quote_list(values: Sequence[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def missing_profile_sql(table: str, text_cols: Sequence[str], other_cols: Sequence[str]) -> str:
    """Missing count and percentage per column, tokens counting as missing in text columns."""
    tokens = quote_list(MISSING_TOKENS)
    parts = [f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE \"{c}\" IS NULL OR \"{c}\" IN ({tokens})) AS m "
             f"FROM {table}" for c in text_cols]
    parts += [f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE \"{c}\" IS NULL) AS m FROM {table}"
              for c in other_cols]
    return (f"WITH c AS ({' UNION ALL '.join(parts)}), n AS (SELECT count(*) AS rows FROM {table}) "
            "SELECT \"column\", m::BIGINT AS missing, round_even(100.0 * m / rows, 2) AS missing_pct, "
            "(row_number() OVER (ORDER BY m DESC, \"column\"))::INT AS rank FROM c, n WHERE m > 0")


def describe_sql(table: str, cols: Sequence[str]) -> str:
    """Count, mean, sample std, min, interpolated quartiles and max per column."""
    parts = [f"SELECT '{c}' AS \"column\", \"{c}\"::DOUBLE AS v FROM {table}" for c in cols]
    return (f"WITH l AS ({' UNION ALL '.join(parts)}) SELECT \"column\", count(v)::BIGINT AS count, avg(v) AS mean, "
            "stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, "
            "quantile_cont(v, 0.75) AS q75, max(v) AS max FROM l GROUP BY \"column\"")


def correlation_sql(table: str, cols: Sequence[str]) -> str:
    """Pearson correlation of every ordered pair over pairwise-complete rows."""
    parts = [f"SELECT rid, '{c}' AS col, \"{c}\"::DOUBLE AS v FROM t WHERE \"{c}\" IS NOT NULL" for c in cols]
    return (f"WITH t AS (SELECT row_number() OVER () AS rid, * FROM {table}), l AS ({' UNION ALL '.join(parts)}) "
            "SELECT a.col AS col_a, b.col AS col_b, CASE WHEN count(*) >= 2 AND var_samp(a.v) > 0 AND var_samp(b.v) > 0 "
            "THEN CASE WHEN a.col = b.col THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(a.v, b.v))) END END AS corr "
            "FROM l a JOIN l b USING (rid) GROUP BY a.col, b.col")


def totals_sql(table: str, cols: Sequence[str]) -> str:
    parts = [f"SELECT '{c}' AS \"column\", coalesce(sum(\"{c}\"), 0)::BIGINT AS total FROM {table}" for c in cols]
    return " UNION ALL ".join(parts)
