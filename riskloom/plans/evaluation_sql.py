"""DuckDB reference queries for ``evaluation``."""

_SCORE_NAMES = (
    "SELECT unnest(['ext_source_1', 'ext_source_2', 'ext_source_3']) AS score_name"
)
_RISK_SCORES = """
SELECT score_name, 1 - score AS risk, target
FROM applications UNPIVOT (score FOR score_name IN (ext_source_1, ext_source_2, ext_source_3))
"""

ROC_AUC = f"""
WITH risks AS ({_RISK_SCORES} UNION ALL SELECT 'no_skill', 0, target FROM applications),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY score_name ORDER BY risk)
        + (count(*) OVER (PARTITION BY score_name, risk) - 1) / 2 AS mid_rank
    FROM risks)
SELECT score_name, count(*) FILTER (WHERE target = 1) AS positives,
    count(*) FILTER (WHERE target = 0) AS negatives,
    (sum(mid_rank * target) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
        AS auc
FROM ({_SCORE_NAMES} UNION ALL SELECT 'no_skill') LEFT JOIN ranked USING (score_name)
GROUP BY score_name
"""

ROC_CURVE = f"""
WITH steps AS (
    SELECT score_name, risk AS threshold, sum(target) AS hits, sum(1 - target) AS false_alarms
    FROM ({_RISK_SCORES}) GROUP BY score_name, risk
    UNION ALL SELECT score_name, NULL, 0, 0 FROM ({_SCORE_NAMES}))
SELECT score_name, row_number() OVER falling - 1 AS point_no, threshold,
    (sum(hits) OVER falling)::BIGINT AS true_positives,
    (sum(false_alarms) OVER falling)::BIGINT AS false_positives,
    true_positives / nullif(sum(hits) OVER whole, 0) AS tpr,
    false_positives / nullif(sum(false_alarms) OVER whole, 0) AS fpr
FROM steps
WINDOW whole AS (PARTITION BY score_name),
    falling AS (PARTITION BY score_name ORDER BY threshold DESC NULLS FIRST)
"""

CONFUSION_MATRIX = f"""
SELECT *, (
    SELECT count(*) FROM ({_RISK_SCORES}) r
    WHERE r.score_name = outcome.score_name AND target = true_class
        AND (risk > 0.5)::INT = predicted_class) AS row_count
FROM (
    SELECT score_name, unnest([0, 0, 1, 1]) AS true_class, unnest([0, 1, 0, 1]) AS predicted_class
    FROM ({_SCORE_NAMES})) outcome
"""

PROFIT_CURVE = """
WITH loans AS (
    SELECT 1 - ext_source_2 AS risk, (amt_credit * CASE
        WHEN name_contract_type = 'Cash loans' THEN CASE target WHEN 0 THEN 0.12 ELSE -0.5 END
        WHEN name_contract_type = 'Revolving loans' THEN CASE target WHEN 0 THEN 0.2 ELSE -0.05 END
        ELSE -target END)::DECIMAL(38, 8) AS gain
    FROM applications WHERE ext_source_2 IS NOT NULL AND amt_credit IS NOT NULL),
curve AS (
    SELECT *,
        (SELECT count(*) FROM loans WHERE risk <= threshold) AS approved_count,
        (SELECT coalesce(sum(gain), 0)::DOUBLE FROM loans WHERE risk <= threshold) AS approved_gain,
        (SELECT coalesce(sum(gain), 0)::DOUBLE FROM loans WHERE risk > threshold) AS rejected_gain
    FROM (SELECT range::INT AS step_no, range * 1e-2 AS threshold FROM range(100)))
SELECT *, row_number() OVER (ORDER BY approved_gain DESC, step_no) = 1 AS is_best FROM curve
"""
