"""Feature definitions for each history table, expressed as recipes for the rollup operator.

Each table has three feature sets: *wide* candidates for feature selection, *final* features
used by the deployed model, and a medium-sized *exploratory* set for correlation analysis.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from riskloom.functions.naming import level_name
from riskloom.operators.cleaning import fill_constant
from riskloom.operators.columns import with_expressions
from riskloom.operators.rollup import (
    Recipe,
    AggregateSpec,
    build_aggregates,
    normalize_level_expr,
    latest_value_expr,
    build_level_aggregates,
)
from riskloom.plans import rules
from riskloom.sources.schemas import APPLICANT_ID, LOAN_ID

# Lookback windows. ``last_year`` overlaps ``last_3_months`` in the month-based windows, but
# not in the day-based ones.
MONTH_WINDOWS = {
    "ever": None,
    "last_year": "months_balance BETWEEN -12 AND -1",
    "last_3_months": "months_balance > -3",
}


def build_day_windows(column: str) -> dict[str, str | None]:
    """Return the lookback window predicates for a day-offset column."""
    return {
        "ever": None,
        "last_year": f"{column} BETWEEN -365 AND -92",
        "last_3_months": f"{column} > -92",
    }


# Default category levels, which determine the feature columns. Unlisted values match no level.
# ``history_levels`` infers the levels from the data instead.
CARD_STATUSES = (
    "active",
    "repaid",
    "signed",
    "approved",
    "called_in",
    "offer_sent",
    "declined",
)
POS_STATUSES = (
    "active",
    "repaid",
    "signed",
    "approved",
    "called_in",
    "goods_returned",
    "written_off",
    "withdrawn",
    "xna",
)
CREDIT_TYPES = tuple(
    map(level_name, (*rules.COMMON_CREDIT_TYPES, rules.OTHER_CREDIT_TYPE))
)
PREVIOUS_LEVELS = {
    "name_payment_type": ("bank_counter", "direct_debit", "payroll", "xna"),
    "product_combination": (
        "shop_home_standard",
        "shop_home_promo",
        "shop_phone_standard",
        "shop_phone_promo",
        "shop_trade_standard",
        "shop_trade_promo",
        "shop_other",
        "shop_vehicle",
        "money_repeat_bronze",
        "money_repeat_silver",
        "money_repeat_gold",
        "money_first_bronze",
        "money_first_silver",
        "money_first_gold",
        "money_plain",
        "plastic_repeat",
        "plastic_first",
    ),
    "name_portfolio": ("shop", "money", "plastic", "vehicle", "xna"),
    "code_reject_reason": (
        "policy",
        "exposure",
        "low_score",
        "outside_score",
        "documents",
        "technical",
        "client_left",
        "xap",
        "xna",
    ),
}

_LAST_STATUS = normalize_level_expr(
    latest_value_expr("name_contract_status", by="months_balance")
)


# Credit cards

_CARD_TOTALS = (
    "total_drawing_sum",
    "tot_cnt_drawing",
    "amt_balance",
    "amt_payment_total_current",
    "amt_total_receivable",
)
_CARD_REPAYMENT = ("payment_receivable_ratio", "amt_interest_receivable")
_ARREARS = ("sk_dpd", "sk_dpd_def", "ratio_dpd_def_dpd")


def build_card_recipe(
    per_card: AggregateSpec,
    over_cards: Sequence[str],
    over_statuses: Sequence[str],
    statuses: Sequence[str] = CARD_STATUSES,
) -> Recipe:
    """Build a recipe that rolls up each card's windowed aggregates and status per applicant."""
    window_aggs = build_aggregates(per_card, MONTH_WINDOWS, fill=0)
    return Recipe(
        table="credit_card_balance",
        key=APPLICANT_ID,
        prefix="cre_bal",
        prepare=rules.add_card_measures,
        unit=LOAN_ID,
        per_unit=window_aggs | {"last_status_cre": _LAST_STATUS},
        features=build_aggregates(dict.fromkeys(window_aggs, over_cards))
        | build_level_aggregates("last_status_cre", statuses, over_statuses),
    )


CARD_WIDE = build_card_recipe(
    per_card=dict.fromkeys(_CARD_TOTALS + _CARD_REPAYMENT, ["sum", "mean"])
    | dict.fromkeys([*_ARREARS, "balance_limit_ratio"], ["max", "mean"]),
    over_cards=["mean", "sum", "max"],
    over_statuses=["sum", "mean"],
)

CARD_EXPLORATORY = replace(
    build_card_recipe(
        per_card=dict.fromkeys(_CARD_TOTALS, ["sum"])
        | dict.fromkeys(_ARREARS, ["max"])
        | dict.fromkeys(["balance_limit_ratio", *_CARD_REPAYMENT], ["mean"]),
        over_cards=["mean"],
        over_statuses=["sum"],
    ),
    prepare=lambda cards: rules.add_card_measures(fill_constant(cards, 0)),
)

# A sum of per-card sums equals the overall sum, so no intermediate group-by is needed.
CARD_FINAL = Recipe(
    table="credit_card_balance",
    key=APPLICANT_ID,
    prefix="credit_balance",
    prepare=lambda cards: rules.add_card_measures(
        cards.filter(MONTH_WINDOWS["last_year"])
    ),
    features={
        "payment_receivable_ratio_last_year_sum_sum": "coalesce(sum(payment_receivable_ratio), 0)"
    },
)


# Previous applications


def previous_level_expr(column: str) -> str:
    """Return SQL that strips colons from a previous-application category and normalises it."""
    return normalize_level_expr(f"replace({column}, ':', '')")


def build_previous_recipe(
    spec: AggregateSpec, levels: Mapping[str, Sequence[str]]
) -> Recipe:
    """Build a recipe that aggregates cleaned previous applications and counts them per level."""

    def prepare(previous: DataFrame) -> DataFrame:
        enriched_df = rules.add_previous_measures(rules.clean_previous_rows(previous))
        level_exprs = {f"pre_{name}": previous_level_expr(name) for name in levels}
        return with_expressions(enriched_df, level_exprs)

    features = build_aggregates(spec)
    for column, values in levels.items():
        features |= build_level_aggregates(f"pre_{column}", values, ["sum"])
    return Recipe("previous_application", APPLICANT_ID, "previous", features, prepare)


PREVIOUS_WIDE = build_previous_recipe(
    {
        "amt_credit": ["sum", "mean", "max"],
        "amt_annuity": ["sum", "mean", "max"],
        "amt_credit_goods_diff": ["sum", "mean", "max"],
        "diff_credit_down_payment": ["sum", "mean", "max"],
        "amt_interest_loan": ["sum", "mean", "max"],
        "amt_missing_credit": ["sum", "mean"],
        "days_first_due": ["mean", "min"],
        "days_decision": ["mean", "min"],
        "days_termination": ["mean", "max"],
        "loans_duration": ["mean", "min", "max"],
    },
    PREVIOUS_LEVELS,
)

PREVIOUS_EXPLORATORY = build_previous_recipe(
    {
        "amt_annuity": ["sum", "mean", "max"],
        "amt_missing_credit": ["sum", "mean"],
        "amt_credit_goods_diff": ["sum", "mean"],
        "diff_credit_down_payment": ["sum", "mean"],
        "amt_interest_loan": ["sum", "mean"],
        "days_decision": ["mean", "min"],
        "days_termination": ["mean", "max"],
        "loans_duration": ["mean", "max"],
    },
    PREVIOUS_LEVELS,
)

PREVIOUS_FINAL = build_previous_recipe(
    {
        "amt_annuity": ["sum"],
        "amt_missing_credit": ["mean"],
        "amt_credit_goods_diff": ["sum", "max"],
        "diff_credit_down_payment": ["sum", "mean"],
        "amt_interest_loan": ["mean"],
        "days_termination": ["mean"],
        "loans_duration": ["max", "min"],
    },
    levels={},
)


# Credit bureau loans (from other lenders)

BUREAU_SEGMENTS = {
    "active": "credit_active = 'Active'",
    "closed": "credit_active = 'Closed'",
}

_BUREAU_DURATIONS = ("credit_duration", "effective_credit_duration")
_BUREAU_RATIOS = (
    "ratio_annuity_amt_credit",
    "ratio_current_debt_credit",
    "ratio_cnt_prolonged_duration",
    "ratio_amt_credit_limit",
    "ration_sum_overdue_credit",
)


def build_bureau_recipe(
    spec: AggregateSpec,
    over_credit_types: Sequence[str],
    segments: Mapping[str, str] = BUREAU_SEGMENTS,
) -> Recipe:
    """Build a recipe that aggregates cleaned loans per segment, filtering out unmatched loans."""

    def prepare(bureau: DataFrame) -> DataFrame:
        loans_df = rules.clean_bureau_rows(
            bureau.filter(" OR ".join(segments.values()))
        )
        normalized_df = with_expressions(
            loans_df, {"credit_type": normalize_level_expr("credit_type")}
        )
        return rules.add_bureau_measures(normalized_df)

    measure_aggs = build_aggregates(spec, segments=segments, fill=0)
    credit_type_aggs = build_level_aggregates(
        "credit_type", CREDIT_TYPES, over_credit_types, segments, fill=0
    )
    return Recipe(
        "bureau", APPLICANT_ID, "bureau", measure_aggs | credit_type_aggs, prepare
    )


_BUREAU_CANDIDATES = {
    **dict.fromkeys(["days_credit", *_BUREAU_DURATIONS], ["min", "max", "mean"]),
    "amt_credit_sum": ["sum", "max", "std"],
    "amt_credit_sum_debt": ["sum", "max"],
    **dict.fromkeys(_BUREAU_RATIOS, ["mean", "max"]),
}

BUREAU_WIDE = build_bureau_recipe(
    _BUREAU_CANDIDATES, over_credit_types=["sum", "mean", "max"]
)

# The wide features with all loans in both segments, for models trained without the status filter.
BUREAU_WIDE_ANY_STATUS = build_bureau_recipe(
    _BUREAU_CANDIDATES,
    over_credit_types=["sum", "mean", "max"],
    segments=dict.fromkeys(BUREAU_SEGMENTS, "true"),
)

BUREAU_EXPLORATORY = build_bureau_recipe(
    {
        "days_credit": ["min", "max"],
        "amt_credit_sum": ["sum", "max"],
        "amt_credit_sum_debt": ["sum", "max"],
        **dict.fromkeys(_BUREAU_DURATIONS, ["mean", "min", "max"]),
        **dict.fromkeys(_BUREAU_RATIOS, ["mean"]),
    },
    over_credit_types=["sum"],
)

BUREAU_FINAL = build_bureau_recipe(
    {
        "days_credit": ["min", "max"],
        "amt_credit_sum": ["max", "sum"],
        "effective_credit_duration": ["mean", "min", "max"],
        "ratio_current_debt_credit": ["mean", "max"],
        "ratio_amt_credit_limit": ["mean", "max"],
    },
    over_credit_types=[],
    segments={"active": BUREAU_SEGMENTS["active"]},
)


# Instalment payments

_PAYMENT_DIFF_SUMS = {
    "diff_amt_instalment_payment": ["sum"],
    "diff_days_instalment_payment": ["sum"],
}
_WINDOW_SUMS = tuple(
    build_aggregates(_PAYMENT_DIFF_SUMS, build_day_windows("days_entry_payment"))
)


def build_installment_recipe(
    over_loans: AggregateSpec, window_column: str = "days_entry_payment"
) -> Recipe:
    """Build a recipe that aggregates imputed payments per loan, then per applicant.

    Only the per-loan aggregates referenced in ``over_loans`` are computed.
    """
    lifetime_spec = {
        "num_instalment_version": ["nunique"],
        "num_instalment_number": ["max"],
        "days_entry_payment": ["min", "max"],
        "amt_payment": ["mean", "max"],
    }
    loan_aggs = build_aggregates(lifetime_spec, fill=0)
    loan_aggs |= build_aggregates(
        _PAYMENT_DIFF_SUMS, build_day_windows(window_column), fill=0
    )
    return Recipe(
        table="installments_payments",
        key=APPLICANT_ID,
        prefix="instal",
        prepare=lambda payments: rules.add_payment_diffs(
            rules.fill_missing_payments(payments)
        ),
        unit=LOAN_ID,
        per_unit={name: agg for name, agg in loan_aggs.items() if name in over_loans},
        features=build_aggregates(over_loans),
    )


INSTALLMENT_WIDE = build_installment_recipe(
    {
        **dict.fromkeys(_WINDOW_SUMS, ["mean", "sum", "max"]),
        "num_instalment_version_nunique": ["mean", "sum", "max"],
        "num_instalment_number_max": ["mean", "sum", "max"],
        "days_entry_payment_max": ["mean", "max", "min", "std"],
        "days_entry_payment_min": ["mean", "max", "min", "std"],
        "amt_payment_mean": ["mean", "max", "std"],
    }
)

INSTALLMENT_EXPLORATORY = build_installment_recipe(
    {
        **dict.fromkeys(_WINDOW_SUMS, ["mean", "sum"]),
        "num_instalment_version_nunique": ["mean", "sum"],
        "num_instalment_number_max": ["mean", "sum", "max"],
        "days_entry_payment_max": ["mean", "max", "min"],
        "days_entry_payment_min": ["mean", "max", "min"],
        "amt_payment_mean": ["mean", "max"],
        "amt_payment_max": ["mean", "max"],
    }
)

_RECENT_LATENESS = {
    "diff_days_instalment_payment_last_year_sum": ["mean"],
    "diff_days_instalment_payment_last_3_months_sum": ["mean"],
}

INSTALLMENT_FINAL = build_installment_recipe(
    {
        "diff_days_instalment_payment_ever_sum": ["mean", "sum", "max"],
        **_RECENT_LATENESS,
        "num_instalment_number_max": ["mean"],
        "days_entry_payment_max": ["max"],
        "days_entry_payment_min": ["std"],
        "amt_payment_mean": ["mean", "max"],
    }
)

# The two windowed features, with windows defined on payment delay instead of payment date.
INSTALLMENT_LATENESS_BANDS = build_installment_recipe(
    _RECENT_LATENESS, window_column="diff_days_instalment_payment"
)


# Point-of-sale and cash loans


def build_pos_recipe(
    arrears: AggregateSpec,
    over_arrears: Sequence[str],
    over_terms: Sequence[str],
    statuses: Sequence[str] = POS_STATUSES,
) -> Recipe:
    """Build a recipe that rolls up each loan's latest status, arrears and non-null terms."""
    window_aggs = build_aggregates(arrears, MONTH_WINDOWS, fill=0)
    term_aggs = build_aggregates(
        {"cnt_instalment_future": ["min"], "cnt_instalment": ["max"]}
    )
    return Recipe(
        table="pos_cash_balance",
        key=APPLICANT_ID,
        prefix="pos_cash",
        prepare=rules.add_arrears_ratio,
        unit=LOAN_ID,
        per_unit={"last_status_pos": _LAST_STATUS} | window_aggs | term_aggs,
        features=build_level_aggregates("last_status_pos", statuses, ["sum"])
        | build_aggregates(
            dict.fromkeys(window_aggs, over_arrears)
            | dict.fromkeys(term_aggs, over_terms)
        ),
    )


POS_WIDE = build_pos_recipe(
    arrears={
        "sk_dpd": ["max"],
        "sk_dpd_def": ["max"],
        "ratio_dpd_def_dpd": ["max", "mean"],
    },
    over_arrears=["sum", "mean"],
    over_terms=["mean", "sum", "max"],
)

POS_EXPLORATORY = build_pos_recipe(
    arrears=dict.fromkeys(_ARREARS, ["max"]),
    over_arrears=["mean"],
    over_terms=["mean", "sum"],
)

# Unlike the other POS recipes, this one treats a null term as 0.
POS_FINAL = Recipe(
    table="pos_cash_balance",
    key=APPLICANT_ID,
    prefix="pos_cash",
    unit=LOAN_ID,
    per_unit=build_aggregates({"cnt_instalment": ["max"]}, fill=0),
    features=build_aggregates({"cnt_instalment_max": ["mean", "sum"]}),
)


FEATURE_SETS = {
    "application_only": (),
    "final": (CARD_FINAL, PREVIOUS_FINAL, BUREAU_FINAL, INSTALLMENT_FINAL, POS_FINAL),
    "wide": (CARD_WIDE, PREVIOUS_WIDE, BUREAU_WIDE, INSTALLMENT_WIDE, POS_WIDE),
}


def get_recipes(
    feature_set: str, features: Collection[str] | None = None
) -> list[Recipe]:
    """Return a feature set's recipes, optionally pruned to the given ``features``."""
    recipes = FEATURE_SETS[feature_set]
    pruned_recipes = (
        recipe if features is None else recipe.only(features) for recipe in recipes
    )
    return [recipe for recipe in pruned_recipes if recipe.features]


def feature_names(feature_set: str) -> list[str]:
    """Return the history feature names for one of the ``FEATURE_SETS``."""
    return [
        name for recipe in FEATURE_SETS[feature_set] for name in recipe.feature_names
    ]
