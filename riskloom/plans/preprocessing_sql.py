"""DuckDB SQL reference queries for the ``preprocessing`` results that do not depend on PCA."""

from collections.abc import Callable, Iterable
from itertools import combinations

from riskloom.plans.cleaning_sql import APPLICATIONS_IN_YEARS
from riskloom.plans.feature_tables_sql import APPLICANT_FEATURES, RATIO_COLUMNS
from riskloom.plans.history_sql import unpivot_features
from riskloom.plans.recipes import feature_names
from riskloom.plans.roles import CATEGORY, HOUSING, NUMERIC

_ALL_APPLICATIONS = """(
SELECT 'applications' AS source_table, * FROM applications
UNION ALL BY NAME SELECT 'new_applications' AS source_table, * FROM new_applications)
"""
_TRAINING_FILTER = "FILTER (WHERE source_table = 'applications')"
_KEYS = "source_table, sk_id_curr"


def _select_transformed(
    table: str, columns: Iterable[str], build_expr: Callable[[str], str]
) -> str:
    return f"SELECT {_KEYS}, {', '.join(f'{build_expr(c)} AS {c}' for c in columns)} FROM {table} AS t"


def _median_fill_expr(column: str) -> str:
    return (
        f"coalesce(t.{column}, median(t.{column}::DOUBLE) {_TRAINING_FILTER} OVER ())"
    )


def _mode_fill_expr(column: str) -> str:
    return f"""coalesce(t.{column}, (
        SELECT a.{column} FROM applications a WHERE a.{column} IS NOT NULL
        GROUP BY a.{column} ORDER BY count(*) DESC, a.{column} LIMIT 1))"""


def _standardise_expr(column: str) -> str:
    minimum, maximum, mean, stddev = (
        f"{function}(t.{column}) {_TRAINING_FILTER} OVER ()"
        for function in ("min", "max", "avg", "stddev_pop")
    )
    return f"""CASE WHEN {minimum} IS NULL THEN 0 WHEN {minimum} = {maximum} THEN t.{column} - {minimum}
        ELSE (t.{column} - {mean}) / {stddev} END"""


def _ordinal_encode_expr(column: str) -> str:
    levels_sql = (
        f"SELECT list_sort(list_distinct(list(a.{column}))) FROM applications a"
    )
    return f"(coalesce(list_position(({levels_sql}), t.{column}), 0) - 1)::INT"


def _target_encode_expr(column: str) -> str:
    level_window = f"OVER (PARTITION BY t.{column})"
    scaled_variance = f"count(target) {level_window} * var_pop(target) OVER ()"
    weight = f"{scaled_variance} / nullif({scaled_variance} + var_pop(target) {level_window}, 0)"
    global_mean = "avg(target) OVER ()"
    return f"coalesce({weight} * avg(target) {level_window} + (1 - {weight}) * {global_mean}, {global_mean})"


_IMPUTED_NUMERIC_VALUES = _select_transformed(
    f"({APPLICATIONS_IN_YEARS.format(table=_ALL_APPLICATIONS)})",
    NUMERIC + HOUSING,
    _median_fill_expr,
)

MEDIAN_FILLED_VALUES = f"""
SELECT {_KEYS}, feature AS column_name, feature_value AS filled_value
FROM ({unpivot_features(_IMPUTED_NUMERIC_VALUES, _KEYS)})
"""

MODE_FILLED_CATEGORIES = _select_transformed(
    _ALL_APPLICATIONS, CATEGORY, _mode_fill_expr
)

STANDARDISED_HOUSING = _select_transformed(
    f"({_IMPUTED_NUMERIC_VALUES})", HOUSING, _standardise_expr
)

ORDINAL_CODES = _select_transformed(
    f"({MODE_FILLED_CATEGORIES})", CATEGORY, _ordinal_encode_expr
)

TARGET_CODES = _select_transformed(_ALL_APPLICATIONS, CATEGORY, _target_encode_expr)

_POLYNOMIAL_INPUTS = """ext_source_1 ext_source_2 ext_source_3
    credit_income_ratio annuity_income_ratio credit_annuity_ratio""".split()
_POLYNOMIAL_TERMS = ", ".join(
    [f"{a} * {a} AS {a}_pow2" for a in _POLYNOMIAL_INPUTS]
    + [f"{a} * {b} AS {a}_{b}" for a, b in combinations(_POLYNOMIAL_INPUTS, 2)]
)

POLYNOMIAL_FEATURES = f"""
SELECT *, {_POLYNOMIAL_TERMS}
FROM (
    SELECT sk_id_curr, ext_source_1, ext_source_2, ext_source_3,
        amt_credit / nullif(amt_income_total + 1e-4, 0) AS credit_income_ratio,
        amt_annuity / nullif(amt_income_total + 1e-4, 0) AS annuity_income_ratio,
        amt_credit / nullif(amt_annuity + 1e-4, 0) AS credit_annuity_ratio
    FROM applications)
"""

_DOCUMENT_FLAGS = [f"flag_document_{number}" for number in (3, 5, 6, 8, 16, 18)]
_UNFITTED_INPUTS = f"""
SELECT {_KEYS}, target, {", ".join(f"{name}::DOUBLE AS {name}" for name in _DOCUMENT_FLAGS)},
    {", ".join(f"coalesce({name}, 0) AS {name}" for name in feature_names("final"))}
FROM {_ALL_APPLICATIONS} LEFT JOIN ({APPLICANT_FEATURES}) USING (sk_id_curr)
"""

MODEL_INPUTS_WITHOUT_HOUSING = unpivot_features(
    f"""
    SELECT *, {_POLYNOMIAL_TERMS} FROM (
        SELECT * EXCLUDE ({", ".join(HOUSING)}), {RATIO_COLUMNS}
        FROM ({_UNFITTED_INPUTS})
        JOIN ({_IMPUTED_NUMERIC_VALUES}) USING ({_KEYS}) JOIN ({TARGET_CODES}) USING ({_KEYS}))
    """,
    f"{_KEYS}, target",
)
