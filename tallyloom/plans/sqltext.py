"""Pieces of reference SQL (DuckDB dialect) shared by the jobs' SQL constants."""


def n_sql(x: str) -> str:
    """SQL for the grouped-integer reading of text ``x`` (NULL when not a clean number)."""
    s = f"replace(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), '.', '')"
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END)"


def wide_sql(source: str, groups: str) -> str:
    """SQL widening census lines to ambos_sexos, hombres, mujeres per group."""
    n = n_sql("total")
    return (
        f"SELECT {groups}, "
        f"MAX(CASE WHEN sexo = 'Ambos sexos' THEN {n} END) AS ambos_sexos, "
        f"MAX(CASE WHEN sexo = 'Hombres' THEN {n} END) AS hombres, "
        f"MAX(CASE WHEN sexo = 'Mujeres' THEN {n} END) AS mujeres "
        f"FROM {source} GROUP BY {groups}"
    )


# Violation predicate: a value missing, or the total not the exact 128-bit sum of parts
# (sums beyond 64 bits cannot equal a 64-bit total, matching an overflow-checked add).
VIOLATES_SQL = (
    "(ambos_sexos IS NULL OR hombres IS NULL OR mujeres IS NULL "
    "OR CAST(ambos_sexos AS HUGEINT) <> CAST(hombres AS HUGEINT) + CAST(mujeres AS HUGEINT) "
    "OR CAST(hombres AS HUGEINT) + CAST(mujeres AS HUGEINT) > 9223372036854775807 "
    "OR CAST(hombres AS HUGEINT) + CAST(mujeres AS HUGEINT) < -9223372036854775808)"
)


def diff_sql(old: str, new: str, cols: list[str], keys: list[str]) -> str:
    """Reference SQL of the keyed snapshot diff (all pairings, NULL keys never pair)."""
    on = " AND ".join(f"o.{k} = n.{k}" for k in keys)
    changed = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in cols if c not in keys) or "false"
    o_cols = ", ".join(f"o.{c} AS old_{c}" for c in cols)
    n_cols = ", ".join(f"n.{c} AS new_{c}" for c in cols)
    o_null = ", ".join(f"CAST(NULL AS VARCHAR) AS old_{c}" for c in cols)
    n_null = ", ".join(f"CAST(NULL AS VARCHAR) AS new_{c}" for c in cols)
    return (
        f"WITH o AS ({old}), n AS ({new}) "
        f"SELECT {o_cols}, {n_cols}, 'MODIFICADO' AS TIPO_CAMBIO FROM o JOIN n ON {on} WHERE {changed} "
        f"UNION ALL SELECT {o_cols}, {n_null}, 'ELIMINADO' FROM o WHERE NOT EXISTS (SELECT 1 FROM n WHERE {on}) "
        f"UNION ALL SELECT {o_null}, {n_cols}, 'NUEVO' FROM n WHERE NOT EXISTS (SELECT 1 FROM o WHERE {on})"
    )
