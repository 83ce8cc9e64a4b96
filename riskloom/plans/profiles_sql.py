"""DuckDB SQL equivalents of the reports in ``profiles``."""

from collections.abc import Iterable

from riskloom.sources.schemas import APPLICANT_HISTORY_TABLES, SCHEMAS, SOURCE_TABLES

# Every source column as (table, column, type).
SOURCE_COLUMNS = [
    (table, field.name, field.dataType.simpleString())
    for table in SOURCE_TABLES
    for field in SCHEMAS[table]
]


def union_all(queries: Iterable[str]) -> str:
    """Combine queries with ``UNION ALL``."""
    return " UNION ALL ".join(f"({query})" for query in queries)


def _histograms_sql(values_sql: str, group_keys: str, num_bins: int) -> str:
    return f"""
    WITH known AS (SELECT * FROM ({values_sql}) WHERE x IS NOT NULL),
    ranges AS (
        SELECT {group_keys}, count(*) AS n,
            min(x) - CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS lo,
            max(x) + CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS hi
        FROM known GROUP BY ALL),
    counts AS (
        SELECT {group_keys}, least(floor((x - lo) * {num_bins} / (hi - lo)), {num_bins - 1}) AS bin_index,
            count(*) AS hits
        FROM known JOIN ranges USING ({group_keys}) GROUP BY ALL)
    SELECT {group_keys}, bin_index,
        lo + bin_index * (hi - lo) / {num_bins} AS bin_lower,
        lo + (bin_index + 1) * (hi - lo) / {num_bins} AS bin_upper,
        coalesce(hits, 0) AS row_count, coalesce(hits, 0) / (n * (hi - lo) / {num_bins}) AS density
    FROM (SELECT *, unnest(range({num_bins}))::INT AS bin_index FROM ranges)
    LEFT JOIN counts USING ({group_keys}, bin_index)
    """


COLUMN_PROFILE = union_all(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{dtype}' AS data_type,
        count(*) AS row_count, count({column}) AS non_null_count,
        count(DISTINCT {column}) AS distinct_count,
        min({"NULL" if dtype == "string" else column})::DOUBLE AS min_value,
        max({"NULL" if dtype == "string" else column})::DOUBLE AS max_value
    FROM {table}
    """ for table, column, dtype in SOURCE_COLUMNS)

_MISSING_COUNTS = union_all(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
        count(*) - count({column}) AS missing_count,
        100 * missing_count / nullif(count(*), 0) AS missing_percent
    FROM {table}
    """ for table, column, _ in SOURCE_COLUMNS)

MISSING_REPORT = f"""
SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY missing_count DESC, column_name)::INT
    AS missing_rank
FROM ({_MISSING_COUNTS})
"""

_ANOMALY_CHECKS = [
    ("applications", "days_employed", "placeholder", "= 365243"),
    ("previous_application", "days_first_drawing", "placeholder", "= 365243"),
    ("previous_application", "days_first_due", "placeholder", "= 365243"),
    ("previous_application", "days_last_due_1st_version", "placeholder", "= 365243"),
    ("previous_application", "days_last_due", "placeholder", "= 365243"),
    ("previous_application", "days_termination", "placeholder", "= 365243"),
    ("previous_application", "sellerplace_area", "out_of_bounds", "> 3000000"),
    ("bureau", "days_credit_enddate", "out_of_bounds", "NOT BETWEEN -15000 AND 15000"),
    ("bureau", "days_enddate_fact", "out_of_bounds", "NOT BETWEEN -15000 AND 15000"),
    ("bureau", "days_credit_update", "out_of_bounds", "NOT BETWEEN -15000 AND 15000"),
    ("bureau", "amt_credit_max_overdue", "out_of_bounds", "NOT BETWEEN -1e8 AND 1e8"),
    ("bureau", "amt_credit_sum", "out_of_bounds", "NOT BETWEEN -1e8 AND 1e8"),
    ("bureau", "amt_credit_sum_debt", "out_of_bounds", "NOT BETWEEN -5e7 AND 5e7"),
    *(
        (table, column, "hidden_missing", "IN ('XNA', 'XAP')")
        for table, column, dtype in SOURCE_COLUMNS
        if dtype == "string" and table in ("applications", "previous_application")
    ),
]

ANOMALY_REPORT = union_all(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{anomaly}' AS anomaly,
        count(*) FILTER (WHERE {column} {predicate}) AS hit_count,
        100 * hit_count / nullif(count(*), 0) AS hit_percent
    FROM {table}
    """ for table, column, anomaly, predicate in _ANOMALY_CHECKS)

VALUE_FREQUENCIES = union_all(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS level_value,
        count(*) AS row_count,
        100 * count(*) / (SELECT count({column}) FROM {table}) AS percent_of_known,
        100 * count(*) / (SELECT count(*) FROM {table}) AS percent_of_all
    FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}
    """
    for table, column, dtype in SOURCE_COLUMNS
    if dtype == "string" or column.startswith("nflag_")
)

CATEGORY_ENTROPY = union_all(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS level_count,
        coalesce(sum(-p * ln(p)), 0) AS entropy,
        coalesce(sum(-p * ln(p)), 0) / CASE WHEN count(*) > 1 THEN ln(count(*)) ELSE 1 END
            AS normalized_entropy
    FROM (
        SELECT count(*) / (SELECT count(*) FROM {table}) AS p
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column})
    """
    for table, column, dtype in SOURCE_COLUMNS
    if table in ("applications", "previous_application", "bureau")
    and (dtype == "string" or column.startswith(("flag_", "nflag_")))
)

_TOP_VALUE_SHARES = union_all(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
        100 * max(copies) / sum(copies) AS top_value_percent
    FROM (SELECT count(*) AS copies FROM {table} WHERE {column} IS NOT NULL GROUP BY {column})
    """
    for table, column, _ in SOURCE_COLUMNS
    if table in ("applications", "previous_application", "bureau")
)

COLUMNS_TO_DROP = f"""
SELECT table_name, column_name,
    CASE WHEN missing_percent > 99 THEN 'mostly_missing' ELSE 'nearly_constant' END AS reason,
    missing_percent, top_value_percent
FROM ({MISSING_REPORT}) JOIN ({_TOP_VALUE_SHARES}) USING (table_name, column_name)
WHERE missing_percent > 99 OR top_value_percent > 99.7
"""

SNAPSHOTS_WITHOUT_TERM = "SELECT * FROM pos_cash_balance WHERE cnt_instalment IS NULL"

_PAYMENT_DIFFS = """
SELECT 'amount' AS gap_kind, amt_instalment - amt_payment AS x FROM installments_payments
UNION ALL SELECT 'days', days_instalment - days_entry_payment FROM installments_payments
"""

PAYMENT_GAP_FREQUENCIES = f"""
SELECT gap_kind, x AS gap_value, count(*) AS row_count,
    100 * count(*) / (SELECT count(*) FROM installments_payments) AS percent_of_all
FROM ({_PAYMENT_DIFFS}) WHERE x IS NOT NULL GROUP BY gap_kind, x
"""

PAYMENT_GAP_HISTOGRAMS = _histograms_sql(_PAYMENT_DIFFS, "gap_kind", 25)

MISSING_TERM_BY_STATUS = """
SELECT name_contract_status, count(*) AS missing_rows FROM pos_cash_balance
WHERE cnt_instalment IS NULL AND name_contract_status IS NOT NULL GROUP BY name_contract_status
"""

HISTORY_HISTOGRAMS = _histograms_sql(
    union_all(
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, {name}::DOUBLE AS x FROM {table}"
        for table, name, dtype in SOURCE_COLUMNS
        if table in APPLICANT_HISTORY_TABLES
        and dtype != "string"
        and not name.startswith(("sk_id", "nflag"))
    ),
    "table_name, column_name",
    50,
)

_APPLICATION_NUMERIC_VALUES = union_all(
    f"SELECT '{column}' AS column_name, target, {column}::DOUBLE AS x FROM applications"
    for table, column, dtype in SOURCE_COLUMNS
    if table == "applications"
    and dtype != "string"
    and column not in ("sk_id_curr", "target")
)

_CLASSIFIED_VALUES = f"""
SELECT *, count(x) OVER whole AS known,
    count(DISTINCT x) OVER whole > 30 OR max(x) OVER whole - min(x) OVER whole > 30 AS is_continuous
FROM ({_APPLICATION_NUMERIC_VALUES}) WHERE x IS NOT NULL WINDOW whole AS (PARTITION BY column_name)
"""

_CONTINUOUS_VALUES = f"SELECT * FROM ({_CLASSIFIED_VALUES}) WHERE is_continuous"

HISTOGRAM_BY_TARGET = f"""
SELECT * EXCLUDE density FROM ({_histograms_sql(_CONTINUOUS_VALUES, "column_name, target", 10)})
"""

TARGET_RATE_BY_VALUE = f"""
SELECT column_name, x AS column_value, count(*) AS row_count,
    100 * count(*) / max(known) AS share_percent, 100 * avg(target) AS default_percent,
    (SELECT 100 * avg(target) FROM applications) AS overall_percent
FROM ({_CLASSIFIED_VALUES}) WHERE NOT is_continuous GROUP BY column_name, x
"""

LARGEST_BUREAU_AMOUNTS = union_all(
    f"""
    SELECT '{column}' AS column_name,
        row_number() OVER (ORDER BY {column} DESC, sk_id_bureau)::INT AS amount_rank,
        sk_id_bureau, sk_id_curr, {column} AS amount
    FROM bureau WHERE {column} IS NOT NULL QUALIFY amount_rank <= 20
    """
    for column in ("amt_credit_max_overdue", "amt_credit_sum", "amt_credit_sum_debt")
)
