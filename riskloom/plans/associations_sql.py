"""DuckDB reference queries for ``associations``.

P-values are computed by series expansion, with an absolute error of about 1e-12.
"""

from collections.abc import Iterable

from riskloom.plans.feature_tables_sql import CANDIDATE_TABLE
from riskloom.plans.history_sql import unpivot_features
from riskloom.plans.roles import CATEGORY

APPLICATIONS_WITHOUT_PLACEHOLDER = """
SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed) FROM applications
"""


def kendall_with_target_sql(source_sql: str) -> str:
    """Build SQL for ``tau`` per ``name`` from ``name, x, target`` rows, using mid-ranks of ``x``."""
    return f"""
    SELECT name,
        sum(target * (2 * place + ties - 2 - n))
            / nullif(sqrt(sum(n - ties) / 2 * sum(target) * sum(1 - target)), 0) AS tau
    FROM (
        SELECT *, rank() OVER (PARTITION BY name ORDER BY x) AS place,
            count(*) OVER (PARTITION BY name, x) AS ties, count(*) OVER (PARTITION BY name) AS n
        FROM ({source_sql}) WHERE x IS NOT NULL)
    GROUP BY name
    """


def chi_square_tests_sql(columns_a: Iterable[str], columns_b: Iterable[str]) -> str:
    """Build SQL for chi-square tests of each application column in one list against the other."""

    def unpivot_sql(columns: Iterable[str], side: str) -> str:
        varchar_casts = ", ".join(f"{name}::VARCHAR AS {name}" for name in columns)
        return f"""
        SELECT * FROM (SELECT sk_id_curr, {varchar_casts} FROM applications)
        UNPIVOT INCLUDE NULLS ({side} FOR column_{side} IN ({", ".join(columns)}))
        """

    return f"""
    WITH crossed AS (
        FROM ({unpivot_sql(columns_a, "a")}) JOIN ({unpivot_sql(columns_b, "b")}) USING (sk_id_curr)),
    known AS (SELECT * FROM crossed WHERE a IS NOT NULL AND b IS NOT NULL),
    sizes AS (
        SELECT column_a, column_b, count(a || b) AS row_count,
            count(DISTINCT a) FILTER (WHERE b IS NOT NULL) AS r,
            count(DISTINCT b) FILTER (WHERE a IS NOT NULL) AS c
        FROM crossed GROUP BY ALL),
    grid AS (
        SELECT column_a, column_b, coalesce(n, 0) AS observed, n_a * n_b / row_count AS expected
        FROM (SELECT column_a, column_b, a, count(*) AS n_a FROM known GROUP BY ALL)
        JOIN (SELECT column_a, column_b, b, count(*) AS n_b FROM known GROUP BY ALL)
            USING (column_a, column_b)
        JOIN sizes USING (column_a, column_b)
        LEFT JOIN (SELECT column_a, column_b, a, b, count(*) AS n FROM known GROUP BY ALL)
            USING (column_a, column_b, a, b)),
    statistics AS (
        SELECT column_a, column_b, row_count, least(r, c) - 1 AS smaller_side,
            coalesce(sum((observed - expected) ** 2 / expected), 0) AS chi_square,
            greatest(r - 1, 0) * greatest(c - 1, 0) AS degrees_of_freedom
        FROM sizes LEFT JOIN grid USING (column_a, column_b) GROUP BY ALL)
    SELECT column_a, column_b, row_count, chi_square, degrees_of_freedom, p_value,
        CASE WHEN p_value < 0.05 THEN sqrt(chi_square / row_count / smaller_side) END AS cramers_v
    FROM (
        SELECT *, CASE WHEN chi_square = 0 THEN 1 ELSE greatest(0, 1 - list_sum([
            exp((degrees_of_freedom / 2 + k) * ln(chi_square / 2) - chi_square / 2
                - lgamma(degrees_of_freedom / 2 + k + 1))
            FOR k IN range(chi_square::BIGINT + 200)])) END AS p_value
        FROM statistics)
    """


CHI_SQUARE_VS_TARGET = f"""
SELECT column_a AS column_name, * EXCLUDE (column_a, column_b)
FROM ({chi_square_tests_sql(CATEGORY, ["target"])})
"""

CRAMERS_V_MATRIX = f"""
SELECT * EXCLUDE (degrees_of_freedom, p_value) FROM ({chi_square_tests_sql(CATEGORY, CATEGORY)})
"""

CORRELATED_CATEGORY_PAIRS = f"""
SELECT column_a, column_b, cramers_v,
    CASE WHEN cramers_v IS NULL THEN 'undefined' ELSE 'high' END AS finding
FROM ({CRAMERS_V_MATRIX}) WHERE column_a < column_b AND coalesce(cramers_v >= 0.5, true)
"""

WIDE_FEATURE_TARGET_RANKING = f"""
WITH listed AS ({unpivot_features(CANDIDATE_TABLE, "sk_id_curr, target")})
SELECT feature, nonzero_count, tau,
    row_number() OVER (ORDER BY round(abs(tau), 9) DESC NULLS LAST, feature)::INT AS strength_rank
FROM (
    SELECT feature, count(*) FILTER (WHERE abs(feature_value) > 1e-9) AS nonzero_count
    FROM listed GROUP BY feature)
JOIN ({kendall_with_target_sql("SELECT *, feature AS name, feature_value::FLOAT AS x FROM listed")})
    ON name = feature
"""
