"""Check features and reports on small synthetic datasets against hand-computed values."""

import pytest

from riskloom.plans import feature_tables, history, history_levels, profiles, recipes
from riskloom.sources.schemas import SOURCE_TABLES
from riskloom.sources.tables import read_table
from tests.support import make_table_df, write_rows


@pytest.fixture
def folder_with(tmp_path):
    """Return a function that writes the given tables to a data directory, leaving the rest empty."""

    def write_tables(**rows_by_table):
        for name in (*SOURCE_TABLES, "new_applications"):
            write_rows(tmp_path, name, rows_by_table.get(name, []))
        return str(tmp_path)

    return write_tables


def make_records(header, *rows):
    return [dict(zip(header.split(), row, strict=True)) for row in rows]


def assert_features(row, prefix, **expected):
    for name, value in expected.items():
        assert row[prefix + name] == (value and pytest.approx(value, rel=1e-4)), name


def test_card_features(spark):
    monthly_balances = make_records(
        "sk_id_curr sk_id_prev months_balance name_contract_status amt_balance"
        " amt_credit_limit_actual amt_total_receivable amt_payment_total_current sk_dpd",
        (1, 10, -20, "Active", 100.0, 1000.0, 900.0, 100.0, 30),
        (1, 10, -12, "Active", 500.0, 1000.0, 400.0, 200.0, 4),
        (1, 10, -2, "Called in", 300.0, 1000.0, 300.0, 100.0, 0),
        (1, 11, -3, "Active", 80.0, 100.0, 50.0, None, 10),
    )
    cards_df = make_table_df(spark, "credit_card_balance", monthly_balances)
    assert_features(
        recipes.CARD_WIDE(cards_df).first(),
        "cre_bal_",
        amt_balance_ever_sum_mean=490,
        amt_balance_last_year_mean_max=400,
        amt_balance_last_3_months_mean_mean=150,
        balance_limit_ratio_ever_max_sum=1.3,
        sk_dpd_last_year_max_mean=7,
        last_status_cre_called_in_sum=1,
        last_status_cre_active_mean=0.5,
    )
    assert recipes.CARD_FINAL(cards_df).first()[1] == pytest.approx(
        400 / 200 + 300 / 100, rel=1e-4
    )


def test_previous_application_features(spark):
    previous_rows = make_records(
        "sk_id_curr amt_application amt_credit amt_down_payment amt_annuity cnt_payment"
        " days_first_due days_termination product_combination",
        (1, 1200.0, 1000.0, 100.0, 110.0, 10.0, -700.0, -400.0, "Shop: home promo"),
        (1, 500.0, 600.0, None, 60.0, 12.0, -100.0, 365243.0, None),
    )
    assert_features(
        recipes.PREVIOUS_WIDE(
            make_table_df(spark, "previous_application", previous_rows)
        ).first(),
        "previous_",
        amt_missing_credit_mean=50,
        diff_credit_down_payment_mean=900,
        amt_interest_loan_sum=220,
        days_termination_max=-400,
        loans_duration_mean=300,
        amt_credit_goods_diff_sum=0,
        amt_credit_goods_diff_max=None,
        pre_product_combination_shop_home_promo_sum=1,
    )


def test_application_ratios(spark, folder_with):
    data_dir = folder_with(
        applications=make_records(
            "sk_id_curr amt_income_total amt_credit amt_annuity amt_goods_price cnt_children"
            " ext_source_1 ext_source_2 ext_source_3 days_birth days_employed",
            (1, 100.0, 400.0, 20.0, 320.0, 0, 0.2, 0.5, 0.8, -12000.0, -3000.0),
        ),
        previous_application=make_records(
            "sk_id_curr amt_credit amt_down_payment", (1, 70.0, 20.0)
        ),
        bureau=make_records(
            "sk_id_curr credit_active amt_credit_sum",
            (1, "Active", 150.0),
            (1, "Closed", 999.0),
        ),
    )
    assert_features(
        feature_tables.application_ratios(spark, data_dir).first(),
        "",
        income_children_ratio=1_000_000,
        credit_annuity_ratio=20,
        credit_goods_ratio=1.25,
        income_annuity_diff=80,
        avg_ext_source=0.5,
        harm_avg_ext_source=0.08 / 1.501,
        avg_60_obs_def=None,
        ration_employed_age=4,
        ratio_total_credit_income=6,
    )


def test_columns_to_drop_flags_constant_columns_of_any_type(spark, folder_with):
    loans = ((n, 5.0, "EUR" if n % 2 else None, n % 2) for n in range(10))
    header = "sk_id_bureau amt_annuity credit_currency days_credit"
    report_df = profiles.columns_to_drop(
        spark, folder_with(bureau=make_records(header, *loans))
    )
    reasons = dict(report_df.select("column_name", "reason").collect())
    assert [reasons.get(name) for name in header.split()] == [
        None,
        *["nearly_constant"] * 2,
        None,
    ]
    assert reasons["credit_type"] == "mostly_missing"


def test_category_rollup_handles_cardinality_too_high_to_pivot(
    spark, folder_with, monkeypatch
):
    previous_rows = make_records(
        "sk_id_curr name_portfolio", *((n % 2, f"{n:05}") for n in range(20_000))
    )
    monkeypatch.delattr(history, "read_vocabulary")
    rollup_df = history.category_rollup(
        spark, folder_with(previous_application=previous_rows)
    )
    expected = [(n % 2, "name_portfolio", f"{n:05}", n, 1, 1e-4) for n in range(20_000)]
    assert sorted(rollup_df.collect()) == sorted(expected)


def test_fitted_categories_give_new_applications_same_feature_columns(
    spark, folder_with, tmp_path
):
    special_chars = "A.b `${spark.app.name}`:"
    data_dir = folder_with(
        applications=make_records("sk_id_curr target", (1, 0)),
        new_applications=make_records("sk_id_curr", (2,), (3,)),
        credit_card_balance=make_records(
            "sk_id_curr sk_id_prev months_balance name_contract_status",
            *[(1, 10, -2, "In Use"), (1, 10, -1, "Zu: Ende")],
            *[(2, 20, -1, "IN USE"), (2, 21, -1, "never learned")],
        ),
        previous_application=make_records(
            "sk_id_curr name_portfolio",
            (1, special_chars),
            (1, ""),
            (1, None),
            (2, special_chars),
            (2, special_chars),
        ),
    )
    output_dir = str(tmp_path / "output")
    rows = history_levels.learn_history_levels(spark, data_dir, output_dir).collect()
    assert len(rows) == 3 * 6
    assert {row[1:] for row in rows if row.feature_value != 0} == {
        (1, "cre_bal_last_status_cre_zu:_ende_sum", 1),
        (1, "cre_bal_last_status_cre_zu:_ende_mean", 1),
        (1, "previous_pre_name_portfolio_a.b_`${spark.app.name}`_sum", 1),
        (1, "previous_pre_name_portfolio__sum", 1),
        (2, "cre_bal_last_status_cre_in_use_sum", 1),
        (2, "cre_bal_last_status_cre_in_use_mean", 0.5),
        (2, "previous_pre_name_portfolio_a.b_`${spark.app.name}`_sum", 2),
    }
    labelled_columns = read_table(spark, output_dir, "applications_wide").columns
    new_columns = read_table(spark, output_dir, "new_applications_wide").columns
    assert (
        labelled_columns[110:] == new_columns[109:]
        and len(new_columns) == 109 + 431 - 58 + 6
    )
