"""DuckDB SQL equivalent of the screening report in ``exploration``."""

from riskloom.plans.associations_sql import (
    APPLICATIONS_WITHOUT_PLACEHOLDER,
    chi_square_tests_sql,
    kendall_with_target_sql,
)
from riskloom.plans.profiles_sql import CATEGORY_ENTROPY, SOURCE_COLUMNS, union_all

_COLUMN_KINDS = {
    column: "category" if dtype == "string" or column.startswith("flag_") else "numeric"
    for table, column, dtype in SOURCE_COLUMNS
    if table == "applications" and column not in ("sk_id_curr", "target")
}
_CATEGORICAL_COLUMNS = [
    column for column, kind in _COLUMN_KINDS.items() if kind == "category"
]
_COLUMN_STATS = union_all(f"""
    SELECT '{column}' AS column_name, '{kind}' AS kind,
        100 * (count(*) - count({column})) / nullif(count(*), 0) AS missing_percent,
        count(DISTINCT {column}) AS distinct_count
    FROM screened
    """ for column, kind in _COLUMN_KINDS.items())
_NUMERIC_VALUES = union_all(
    f"SELECT '{column}' AS name, {column}::DOUBLE AS x, target FROM screened"
    for column, kind in _COLUMN_KINDS.items()
    if kind == "numeric"
)

APPLICATION_SCREENING = f"""
WITH screened AS ({APPLICATIONS_WITHOUT_PLACEHOLDER})
SELECT column_name, kind, missing_percent, distinct_count, entropy,
    coalesce(tau, cramers_v) AS association
FROM ({_COLUMN_STATS})
LEFT JOIN (FROM ({CATEGORY_ENTROPY}) WHERE table_name = 'applications') USING (column_name)
LEFT JOIN ({chi_square_tests_sql(_CATEGORICAL_COLUMNS, ["target"])}) ON column_a = column_name
LEFT JOIN ({kendall_with_target_sql(_NUMERIC_VALUES)}) ON name = column_name
"""
