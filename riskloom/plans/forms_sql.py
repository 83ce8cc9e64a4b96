"""DuckDB SQL equivalents of the queries in ``forms`` that do not require a model."""

from riskloom.plans.feature_tables_sql import APPLICANT_FEATURES
from riskloom.plans.recipes import feature_names

_REQUIRED_FIELDS = (
    "sk_id_curr amt_income_total amt_credit amt_annuity days_birth".split()
)
_NUMERIC_FIELDS = (
    """amt_income_total amt_credit amt_annuity days_birth amt_goods_price cnt_children
    days_employed ext_source_1 ext_source_2 ext_source_3""".split()
)
_PARSED_NUMERIC_FIELDS = ", ".join(
    rf"""CASE WHEN regexp_full_match(trim({name}, ' '), '[+-]?[0-9]{{1,15}}(\.[0-9]+)?')
    THEN try_cast(trim({name}, ' ') AS DOUBLE) END AS {name}"""
    for name in _NUMERIC_FIELDS
)
_MISSING_FIELD_CHECKS = ", ".join(
    f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in _REQUIRED_FIELDS
)

VALIDATED_REQUESTS = f"""
SELECT *, concat_ws(',', {_MISSING_FIELD_CHECKS}) = '' AS is_valid,
    nullif(concat_ws(',', {_MISSING_FIELD_CHECKS}), '') AS bad_fields
FROM (SELECT DISTINCT * REPLACE ({_PARSED_NUMERIC_FIELDS}) FROM form_requests)
"""

REQUEST_FEATURES = f"""
SELECT request_id, submitted_at, sk_id_curr,
    {", ".join(f"coalesce({name}, 0) AS {name}" for name in feature_names("final"))}
FROM ({VALIDATED_REQUESTS}) LEFT JOIN ({APPLICANT_FEATURES}) USING (sk_id_curr)
WHERE is_valid
"""
