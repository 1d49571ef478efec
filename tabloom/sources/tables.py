"""Declared schemas of the three jobs' raw tables and checked readers.

Every table is read with its declared schema. ``read_table`` first compares the
file's own schema with the declaration and fails when a declared column is
missing or has another type, so a changed delivery stops the run instead of
flowing on as nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_APPLICATION_COLUMNS = """
sk_id_curr bigint, target int, name_contract_type string, code_gender string, flag_own_car string,
flag_own_realty string, cnt_children int, amt_income_total double, amt_credit double, amt_annuity double,
amt_goods_price double, name_type_suite string, name_income_type string, name_education_type string,
name_family_status string, name_housing_type string, region_population_relative double, days_birth int,
days_employed int, days_registration double, days_id_publish int, own_car_age double, flag_mobil int,
flag_emp_phone int, flag_work_phone int, flag_phone int, flag_email int, occupation_type string,
cnt_fam_members double, region_rating_client int, weekday_appr_process_start string,
hour_appr_process_start int, organization_type string, ext_source_1 double, ext_source_2 double,
ext_source_3 double, apartments_avg double, basementarea_avg double, years_beginexpluatation_avg double,
apartments_medi double, apartments_mode double, totalarea_mode double, fondkapremont_mode string,
housetype_mode string, wallsmaterial_mode string, emergencystate_mode string,
obs_30_cnt_social_circle double, def_30_cnt_social_circle double, obs_60_cnt_social_circle double,
def_60_cnt_social_circle double, days_last_phone_change double, flag_document_2 int, flag_document_3 int,
flag_document_5 int, flag_document_6 int, flag_document_8 int, amt_req_credit_bureau_year double
"""

SCHEMAS: dict[str, str] = {
    "application_train": _APPLICATION_COLUMNS,
    "application_test": _APPLICATION_COLUMNS.replace("target int, ", ""),
    "bureau": """
        sk_id_curr bigint, sk_id_bureau bigint, credit_active string, credit_currency string,
        days_credit int, credit_day_overdue int, days_credit_enddate double, days_enddate_fact double,
        amt_credit_max_overdue double, cnt_credit_prolong int, amt_credit_sum double,
        amt_credit_sum_debt double, amt_credit_sum_limit double, amt_credit_sum_overdue double,
        credit_type string, days_credit_update int, amt_annuity double""",
    "bureau_balance": "sk_id_bureau bigint, months_balance int, status string",
    "previous_applications": """
        sk_id_prev bigint, sk_id_curr bigint, name_contract_type string, amt_annuity double,
        amt_application double, amt_credit double, amt_down_payment double, amt_goods_price double,
        weekday_appr_process_start string, hour_appr_process_start int, flag_last_appl_per_contract string,
        nflag_last_appl_in_day int, rate_down_payment double, name_cash_loan_purpose string,
        name_contract_status string, days_decision int, name_payment_type string, code_reject_reason string,
        name_client_type string, name_goods_category string, name_portfolio string, channel_type string,
        sellerplace_area int, name_seller_industry string, cnt_payment double, name_yield_group string,
        product_combination string, days_first_drawing double, days_first_due double, days_last_due double,
        days_termination double, nflag_insured_on_approval double""",
    "pos_cash_balance": """
        sk_id_prev bigint, sk_id_curr bigint, months_balance int, cnt_instalment double,
        cnt_instalment_future double, name_contract_status string, sk_dpd int, sk_dpd_def int""",
    "installments": """
        sk_id_prev bigint, sk_id_curr bigint, num_instalment_version double, num_instalment_number int,
        days_instalment double, days_entry_payment double, amt_instalment double, amt_payment double""",
    "card_balance": """
        sk_id_prev bigint, sk_id_curr bigint, months_balance int, amt_balance double,
        amt_credit_limit_actual int, amt_drawings_atm_current double, amt_drawings_current double,
        amt_inst_min_regularity double, amt_payment_current double, amt_payment_total_current double,
        amt_receivable_principal double, amt_total_receivable double, cnt_drawings_atm_current double,
        cnt_drawings_current int, cnt_instalment_mature_cum double, name_contract_status string,
        sk_dpd int, sk_dpd_def int""",
    "churn_accounts": """
        id string, activity_new string, campaign_disc_ele string, channel_sales string, cons_12m double,
        cons_gas_12m double, cons_last_month double, date_activ string, date_end string,
        date_first_activ string, date_modif_prod string, date_renewal string,
        forecast_base_bill_ele double, forecast_base_bill_year double, forecast_bill_12m double,
        forecast_cons double, forecast_cons_12m double, forecast_cons_year double,
        forecast_discount_energy double, forecast_meter_rent_12m double, forecast_price_energy_p1 double,
        forecast_price_energy_p2 double, forecast_price_pow_p1 double, has_gas string, imp_cons double,
        margin_gross_pow_ele double, margin_net_pow_ele double, nb_prod_act int, net_margin double,
        num_years_antig int, origin_up string, pow_max double""",
    "price_history": """
        id string, price_date timestamp_ntz, price_p1_var double, price_p2_var double,
        price_p3_var double, price_p1_fix double, price_p2_fix double, price_p3_fix double""",
    "churn_labels": "id string, churn int",
}

# Wide sparse table: 40 time-ordered columns s00..s39, then 160 columns f000..f159.
SEQUENCE_COLUMNS = [f"s{i:02d}" for i in range(40)]
VALUE_COLUMNS = SEQUENCE_COLUMNS + [f"f{i:03d}" for i in range(160)]
SCHEMAS["value_rows"] = "id string, target double, " + ", ".join(f"{c} double" for c in VALUE_COLUMNS)


def declared_columns(name: str) -> list[tuple[str, str]]:
    """``[(column, type)]`` of a declaration, without a Spark session."""
    out = []
    for part in SCHEMAS[name].split(","):
        col, typ = part.split()
        out.append((col, typ))
    return out


def declared_schema(name: str) -> T.StructType:
    return T._parse_datatype_string(" ".join(SCHEMAS[name].split()))


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, name: str = "table") -> None:
    """Raise when a declared column is missing from ``actual`` or has another type."""
    found = {f.name.lower(): f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        got = found.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got != field.dataType:
            problems.append(f"{field.name} is {got.simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, base: str, name: str, check: bool = True) -> DataFrame:
    """Read one raw table with its declared schema (checked against the file when ``check``)."""
    path = table_path(base, name)
    schema = declared_schema(name)
    if check:
        check_schema(spark.read.parquet(path).schema, schema, name)
    return spark.read.schema(schema).parquet(path)


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a table with the schema stored in its files (for tables without a declaration)."""
    return spark.read.parquet(table_path(base, name))


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType | None = None, **options) -> DataFrame:
    """CSV with a header; a declared schema when given, else inferred types."""
    reader = spark.read.option("header", True)
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


#: Quotes inside quoted fields are doubled, quoted fields may hold line breaks, and an empty field is null.
DELIVERED_CSV = {"escape": '"', "multiLine": True, "lineSep": "\n", "maxCharsPerColumn": -1}
DAMAGED = "_damaged"


def read_delivered_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Delivered CSV files with declared types; ``_damaged`` holds the text of records that don't fit, else null.

    A record doesn't fit when it has too few or too many fields or a value
    of another type; those around it are read all the same. A header that
    names other columns than the schema stops the read. A quoted line
    break can't be told from the end of a record in the middle of a file, so
    each file is read by one task from its start: deliver large tables in many
    files. Store the result before selecting from it, as Spark checks only
    the fields that a query asks for.
    """
    with_text = T.StructType([*schema.fields, T.StructField(DAMAGED, T.StringType())])
    return read_csv(spark, path, with_text, mode="PERMISSIVE", enforceSchema=False,
                    columnNameOfCorruptRecord=DAMAGED, **DELIVERED_CSV)


def damage_report(damaged: DataFrame, schema: T.StructType) -> DataFrame:
    """``record`` and ``reason`` of each damaged record: a wrong number of fields, or the columns of another type."""
    texts = ", ".join(f"`{name}` string" for name in [*schema.names, DAMAGED])
    options = {k: str(v) for k, v in DELIVERED_CSV.items()} | {"columnNameOfCorruptRecord": DAMAGED}
    fields = F.from_csv(F.col(DAMAGED), texts, options)
    wrong = F.concat_ws(", ", *[
        F.when(F.col(f"_f.{f.name}").isNotNull() & F.col(f"_f.{f.name}").try_cast(f.dataType).isNull(), F.lit(f.name))
        for f in schema.fields])
    reason = (F.when(F.col(f"_f.{DAMAGED}").isNotNull(), F.lit("wrong number of fields"))
              .otherwise(F.concat(F.lit("not of the declared type: "), wrong)))
    return damaged.select(F.col(DAMAGED).alias("record"), fields.alias("_f")).select("record", reason.alias("reason"))
