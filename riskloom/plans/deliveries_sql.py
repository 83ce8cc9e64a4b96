"""DuckDB reference queries for ``deliveries``."""

from riskloom.plans.history_sql import BUREAU_FEATURES_FINAL
from riskloom.sources.schemas import BUREAU

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_BUREAU_COLUMNS = ", ".join(BUREAU.names)


def _parse_field_sql(field_expr: str, dtype: str) -> str:
    if dtype == "string":
        return field_expr
    pattern = (
        r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
        if dtype == "double"
        else "[+-]?[0-9]+"
    )
    cast_expr = f"try_cast({field_expr} AS {dtype})"
    return f"CASE WHEN regexp_full_match({field_expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


_DATA_LINES = rf"""
SELECT line_id, file_name, regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{16}}') AS is_whole,
    [
        nullif(CASE WHEN part[1] = '"' THEN replace(part[2:-2], '""', '"') ELSE part END, '')
        FOR part IN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)
    ] AS fields
FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS line FROM bureau_csv_lines)
WHERE line_no <> 1 AND line <> ''
"""

_PARSED_COLUMNS = ", ".join(
    f"{_parse_field_sql(f'fields[{position}]', field.dataType.simpleString())} AS {field.name}"
    for position, field in enumerate(BUREAU, start=1)
)
_PARSE_ERROR_CONDITION = " OR ".join(
    f"fields[{position}] IS NOT NULL AND {name} IS NULL"
    for position, name in enumerate(BUREAU.names, start=1)
)

PARSED_LINES = f"""
SELECT line_id, problem,
    {", ".join(f"CASE WHEN problem IS NULL THEN {name} END AS {name}" for name in BUREAU.names)}
FROM (
    SELECT *, CASE WHEN NOT is_whole THEN 'shape' WHEN {_PARSE_ERROR_CONDITION} THEN 'number'
        WHEN sk_id_bureau IS NULL OR sk_id_curr IS NULL THEN 'key' END AS problem
    FROM (SELECT *, {_PARSED_COLUMNS} FROM ({_DATA_LINES})))
"""

FIELD_TYPES = f"""
SELECT file_name, field_position,
    CASE WHEN count({_parse_field_sql("part", "bigint")}) = count(*) THEN 'bigint'
        WHEN count({_parse_field_sql("part", "double")}) = count(part) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(part) AS value_count, count(*) - count(part) AS missing_count
FROM (
    SELECT file_name, unnest(fields) AS part, unnest(range(1, 18))::INT AS field_position
    FROM ({_DATA_LINES}) WHERE is_whole)
GROUP BY file_name, field_position
"""

_LATEST_RECORDS = f"""
SELECT * FROM ({PARSED_LINES}) WHERE problem IS NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY sk_id_bureau)
"""

MERGED_LOANS = f"""
WITH winners AS ({_LATEST_RECORDS})
SELECT {_BUREAU_COLUMNS}, 'kept' AS change_type, NULL::BIGINT AS source_line_id
FROM bureau ANTI JOIN winners USING (sk_id_bureau)
UNION ALL SELECT {_BUREAU_COLUMNS}, 'updated', line_id FROM winners SEMI JOIN bureau USING (sk_id_bureau)
UNION ALL SELECT {_BUREAU_COLUMNS}, 'inserted', line_id FROM winners ANTI JOIN bureau USING (sk_id_bureau)
"""

REFRESHED_FEATURES = f"""
WITH merged AS ({MERGED_LOANS}),
delivered AS (SELECT * FROM merged WHERE change_type <> 'kept'),
owners AS (
    SELECT sk_id_curr FROM delivered
    UNION SELECT sk_id_curr FROM bureau SEMI JOIN delivered USING (sk_id_bureau))
SELECT *, sk_id_curr IN (SELECT sk_id_curr FROM owners) AS touched
FROM ({BUREAU_FEATURES_FINAL.replace("FROM bureau", "FROM merged")})
"""
