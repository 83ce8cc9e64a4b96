"""Application columns grouped by their role in preprocessing."""

from riskloom.sources.schemas import HOUSING_COLUMNS

SEED = 42

# External credit scores, from 0 to 1. Higher means lower risk.
EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")

# Numeric columns whose nulls are imputed with the training median.
NUMERIC = (
    "cnt_children",
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "amt_goods_price",
    "region_population_relative",
    "days_birth",
    "days_employed",
    "days_registration",
    "days_id_publish",
    "own_car_age",
    "hour_appr_process_start",
    *EXTERNAL_SCORES,
    "def_30_cnt_social_circle",
    "obs_60_cnt_social_circle",
    "def_60_cnt_social_circle",
    "days_last_phone_change",
    *(
        f"amt_req_credit_bureau_{period}"
        for period in ("hour", "day", "week", "mon", "qrt", "year")
    ),
)

# Highly correlated housing columns, reduced with PCA.
HOUSING = HOUSING_COLUMNS

# Categorical string columns, encoded as numeric values.
CATEGORY = (
    "name_contract_type",
    "code_gender",
    "flag_own_car",
    "flag_own_realty",
    "name_type_suite",
    "name_income_type",
    "name_education_type",
    "name_family_status",
    "name_housing_type",
    "occupation_type",
    "weekday_appr_process_start",
    "organization_type",
    "fondkapremont_mode",
    "housetype_mode",
    "wallsmaterial_mode",
    "emergencystate_mode",
)

# Near-constant flags and near-duplicate columns, which are dropped.
UNUSED = (
    "flag_mobil",
    "flag_cont_mobile",
    "cnt_fam_members",
    "obs_30_cnt_social_circle",
    *(
        f"flag_document_{number}"
        for number in (2, 4, 7, 9, 10, 11, 12, 13, 14, 15, 17, 19, 20, 21)
    ),
)
