"""The lender's tables: applicant, then loan, then monthly snapshot or payment.

``days_*`` columns and ``months_balance`` count from the applicant's current application, and
negative values lie in the past.
"""

from typing import NamedTuple

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

APPLICANT = "sk_id_curr"
LOAN = "sk_id_prev"
BUREAU_LOAN = "sk_id_bureau"
REQUEST = "request_id"
LABEL = "target"

_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "timestamp": TimestampType(),
}


def _schema(declaration: str) -> StructType:
    """Build a schema from ``name type`` pairs; unlike ``fromDDL`` this needs no session."""
    pairs = (column.split() for column in declaration.split(","))
    return StructType([StructField(name, _TYPES[dtype]) for name, dtype in pairs])


# Measures of the applicant's building. Each is reported as average, mode and median.
_BUILDING_MEASURES = (
    "apartments",
    "basementarea",
    "years_beginexpluatation",
    "years_build",
    "commonarea",
    "elevators",
    "entrances",
    "floorsmax",
    "floorsmin",
    "landarea",
    "livingapartments",
    "livingarea",
    "nonlivingapartments",
    "nonlivingarea",
)
HOUSING_COLUMNS = (
    *(
        f"{measure}_{kind}"
        for kind in ("avg", "mode", "medi")
        for measure in _BUILDING_MEASURES
    ),
    "totalarea_mode",
)

APPLICATIONS = _schema(f"""
    sk_id_curr bigint, target int, name_contract_type string, code_gender string,
    flag_own_car string, flag_own_realty string, cnt_children int, amt_income_total double,
    amt_credit double, amt_annuity double, amt_goods_price double, name_type_suite string,
    name_income_type string, name_education_type string, name_family_status string,
    name_housing_type string, region_population_relative double, days_birth double,
    days_employed double, days_registration double, days_id_publish double, own_car_age double,
    flag_mobil int, flag_cont_mobile int, occupation_type string, cnt_fam_members int,
    weekday_appr_process_start string, hour_appr_process_start int, organization_type string,
    ext_source_1 double, ext_source_2 double, ext_source_3 double,
    {", ".join(f"{column} double" for column in HOUSING_COLUMNS)},
    fondkapremont_mode string, housetype_mode string, wallsmaterial_mode string,
    emergencystate_mode string, obs_30_cnt_social_circle double, def_30_cnt_social_circle double,
    obs_60_cnt_social_circle double, def_60_cnt_social_circle double,
    days_last_phone_change double,
    {", ".join(f"flag_document_{number} int" for number in range(2, 22))},
    amt_req_credit_bureau_hour double, amt_req_credit_bureau_day double,
    amt_req_credit_bureau_week double, amt_req_credit_bureau_mon double,
    amt_req_credit_bureau_qrt double, amt_req_credit_bureau_year double
    """)

NEW_APPLICATIONS = StructType([field for field in APPLICATIONS if field.name != LABEL])

BUREAU = _schema("""
    sk_id_bureau bigint, sk_id_curr bigint, credit_active string, credit_currency string,
    days_credit int, credit_day_overdue int, days_credit_enddate double, days_enddate_fact double,
    amt_credit_max_overdue double, cnt_credit_prolong int, amt_credit_sum double,
    amt_credit_sum_debt double, amt_credit_sum_limit double, amt_credit_sum_overdue double,
    credit_type string, days_credit_update double, amt_annuity double
    """)

BUREAU_BALANCE = _schema(
    "sk_id_bureau bigint, months_balance int, repayment_status string"
)

PREVIOUS_APPLICATION = _schema("""
    sk_id_prev bigint, sk_id_curr bigint, name_contract_type string, amt_annuity double,
    amt_application double, amt_credit double, amt_down_payment double, amt_goods_price double,
    weekday_appr_process_start string, hour_appr_process_start int,
    flag_last_appl_per_contract string, nflag_last_appl_in_day int, rate_down_payment double,
    rate_interest_primary double, rate_interest_privileged double, name_cash_loan_purpose string,
    days_decision int, name_payment_type string, code_reject_reason string,
    name_type_suite string, name_client_type string, name_goods_category string,
    name_portfolio string, name_product_type string, channel_type string, sellerplace_area int,
    name_seller_industry string, cnt_payment double, name_yield_group string,
    product_combination string, days_first_drawing double, days_first_due double,
    days_last_due_1st_version double, days_last_due double, days_termination double,
    nflag_insured_on_approval int
    """)

INSTALLMENTS_PAYMENTS = _schema("""
    sk_id_prev bigint, sk_id_curr bigint, num_instalment_version int, num_instalment_number int,
    days_instalment double, days_entry_payment double, amt_instalment double, amt_payment double
    """)

POS_CASH_BALANCE = _schema("""
    sk_id_prev bigint, sk_id_curr bigint, months_balance int, cnt_instalment double,
    cnt_instalment_future double, name_contract_status string, sk_dpd int, sk_dpd_def int
    """)

CREDIT_CARD_BALANCE = _schema("""
    sk_id_prev bigint, sk_id_curr bigint, months_balance int, amt_balance double,
    amt_credit_limit_actual double, amt_drawings_atm_current double, amt_drawings_current double,
    amt_drawings_other_current double, amt_drawings_pos_current double,
    amt_inst_min_regularity double, amt_payment_current double, amt_payment_total_current double,
    amt_receivable_principal double, amt_receivable double, amt_total_receivable double,
    cnt_drawings_atm_current double, cnt_drawings_current double,
    cnt_drawings_other_current double, cnt_drawings_pos_current double,
    cnt_instalment_mature_cum double, name_contract_status string, sk_dpd int, sk_dpd_def int
    """)

FORM_REQUESTS = _schema("""
    request_id bigint, submitted_at timestamp, sk_id_curr bigint, amt_income_total string,
    amt_credit string, amt_annuity string, days_birth string, amt_goods_price string,
    cnt_children string, days_employed string, ext_source_1 string, ext_source_2 string,
    ext_source_3 string, name_contract_type string, name_education_type string,
    occupation_type string
    """)

CSV_LINES = _schema("line_id bigint, file_name string, line_no int, line_text string")

SCHEMAS = {
    "applications": APPLICATIONS,
    "new_applications": NEW_APPLICATIONS,
    "bureau": BUREAU,
    "bureau_balance": BUREAU_BALANCE,
    "previous_application": PREVIOUS_APPLICATION,
    "pos_cash_balance": POS_CASH_BALANCE,
    "installments_payments": INSTALLMENTS_PAYMENTS,
    "credit_card_balance": CREDIT_CARD_BALANCE,
    "form_requests": FORM_REQUESTS,
    "bureau_csv_lines": CSV_LINES,
}


class Link(NamedTuple):
    """A foreign key: ``key`` of ``child`` names at most one row of ``parent``."""

    child: str
    parent: str
    key: str


# How each history row reaches its applicant. Parents come before their children.
OWNERSHIP_LINKS = (
    Link("bureau", "applications", APPLICANT),
    Link("bureau_balance", "bureau", BUREAU_LOAN),
    Link("previous_application", "applications", APPLICANT),
    Link("pos_cash_balance", "applications", APPLICANT),
    Link("installments_payments", "applications", APPLICANT),
    Link("credit_card_balance", "applications", APPLICANT),
)
LOAN_LINKS = (
    Link("pos_cash_balance", "previous_application", LOAN),
    Link("installments_payments", "previous_application", LOAN),
    Link("credit_card_balance", "previous_application", LOAN),
)

HISTORY_TABLES = tuple(link.child for link in OWNERSHIP_LINKS)
APPLICANT_HISTORY_TABLES = tuple(
    link.child for link in OWNERSHIP_LINKS if link.key == APPLICANT
)
SOURCE_TABLES = ("applications", *HISTORY_TABLES)
