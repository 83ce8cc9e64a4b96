"""DuckDB SQL reference queries for the ``ingest`` results that involve no random sampling."""

from riskloom.plans.profiles_sql import SOURCE_COLUMNS, union_all
from riskloom.sources.schemas import LOAN_FOREIGN_KEYS, OWNERSHIP_FOREIGN_KEYS

_NARROW_INTEGER_EXPR = """
CASE WHEN count(*) FILTER (WHERE x NOT BETWEEN -128 AND 127) = 0 THEN 'tinyint'
    WHEN bool_and(x BETWEEN -32768 AND 32767) THEN 'smallint'
    WHEN bool_and(x BETWEEN -2147483648 AND 2147483647) THEN 'int' ELSE 'bigint' END
"""
_NARROW_TYPE_EXPRS = {
    "int": _NARROW_INTEGER_EXPR,
    "bigint": _NARROW_INTEGER_EXPR,
    "double": """CASE WHEN bool_or(abs(coalesce(try_cast(x AS FLOAT), 0)::DOUBLE - x) > 5e-4)
        THEN 'double' ELSE 'float' END""",
    "string": """CASE WHEN count(x) > 0 AND 5 * count(DISTINCT x) >= count(*)
        THEN 'string' ELSE 'category' END""",
}

NARROW_TYPES = union_all(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{dtype}' AS source_type,
        {_NARROW_TYPE_EXPRS[dtype]} AS narrow_type
    FROM (SELECT {column} AS x FROM {table})
    """ for table, column, dtype in SOURCE_COLUMNS)

CLASS_WEIGHTS_AND_BASELINE = """
SELECT sk_id_curr, target,
    count(*) OVER () / (count(DISTINCT target) OVER () * count(*) OVER own) AS balanced_weight,
    CASE WHEN target = 0 THEN 1 ELSE sum(1 - target) OVER () / count(*) OVER own END
        AS ratio_weight,
    (avg(target) OVER () > 0.5)::INT AS baseline_class
FROM applications WINDOW own AS (PARTITION BY target)
"""

HISTORY_COVERAGE = union_all(f"""
    SELECT '{child}' AS child_table, '{parent}' AS parent_table,
        (SELECT count(*) FROM {child}) AS child_rows,
        count(*) AS orphan_rows, count(DISTINCT {key}) AS orphan_keys,
        (SELECT count(*) FROM {parent} SEMI JOIN {child} USING ({key})) AS parents_with_rows,
        (SELECT count(*) FROM {parent} ANTI JOIN {child} USING ({key})) AS parents_without_rows,
        (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM {child} GROUP BY {key}))
            AS max_rows_per_key
    FROM {child} ANTI JOIN {parent} USING ({key})
    """ for child, parent, key in OWNERSHIP_FOREIGN_KEYS + LOAN_FOREIGN_KEYS)
