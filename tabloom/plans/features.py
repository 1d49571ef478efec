"""Fitted transforms applied to the stacked credit applications.

Each job fits on the rows its purpose names (training rows, or train and
test together), stores the fitted state in the run folder so a later scoring
run can reuse it, and applies it to every stacked applicant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.operators.aggregate import numeric_columns
from tabloom.operators.encode import CardinalityEncoder, OneHotIndexed, TargetRankEncoder
from tabloom.operators.fitted import load_fitted
from tabloom.operators.impute import column_medians, fit_missing_indicators
from tabloom.operators.impute import impute_group_median as group_median_fill
from tabloom.operators.impute import impute_group_mode as group_mode_fill
from tabloom.operators.prepare import NormalScores, Products, fit_preparation
from tabloom.operators.scale import (Deskewer, QuantileTransformer, RobustScaler, StandardScaler, approx_quartiles,
                                     monomial_expr, monomials)
from tabloom.plans.common import Job
from tabloom.plans.credit import KEY, _stacked


def _job(spark: SparkSession, base: str) -> Job:
    return Job(spark, base, "credit")


def impute_group_median(spark: SparkSession, base: str) -> DataFrame:
    """Goods price filled by the median of its contract and income type, else the global median."""
    stacked = _stacked(_job(spark, base))
    out = group_median_fill(stacked.select(KEY, "amt_goods_price", "name_contract_type", "name_income_type"),
                            "amt_goods_price", ["name_contract_type", "name_income_type"])
    return out.select(KEY, "amt_goods_price")


def impute_group_mode(spark: SparkSession, base: str) -> DataFrame:
    """Occupation filled by the most frequent occupation of the organization type, else the global mode."""
    stacked = _stacked(_job(spark, base))
    out = group_mode_fill(stacked.select(KEY, "occupation_type", "organization_type"),
                          "occupation_type", ["organization_type"])
    return out.select(KEY, "occupation_type")


def target_rank_encode(spark: SparkSession, base: str) -> DataFrame:
    """Organization and occupation coded by their rank of mean default rate on training rows."""
    job = _job(spark, base)
    stacked = _stacked(job)
    cols = ["organization_type", "occupation_type"]
    model = TargetRankEncoder(cols, "target").fit(stacked.where("is_train"))
    model.save(job.output("target_rank_codes"))
    return model.transform(stacked.select(KEY, *cols))


def one_hot_indexed(spark: SparkSession, base: str) -> DataFrame:
    """Housing type and suite as one indicator per sorted level, in long form."""
    stacked = _stacked(_job(spark, base))
    cols = ["name_housing_type", "name_type_suite"]
    model = OneHotIndexed(cols).fit(stacked)
    return model.long(stacked.select(KEY, *cols), KEY)


def missing_indicators(spark: SparkSession, base: str) -> DataFrame:
    """Null flag per applicant for every numeric column that has nulls."""
    stacked = _stacked(_job(spark, base))
    cols = numeric_columns(stacked, exclude=("target",))
    return fit_missing_indicators(stacked, cols).long(stacked, KEY)


def quantile_transform(spark: SparkSession, base: str) -> DataFrame:
    """Income mapped to [0, 1] through 1,000 landmarks fitted on training rows."""
    job = _job(spark, base)
    stacked = _stacked(job)
    model = QuantileTransformer(["amt_income_total"], 1000).fit(stacked.where("is_train"))
    model.save(job.output("income_quantiles"))
    return model.transform(stacked.select(KEY, "amt_income_total"))


def robust_scale(spark: SparkSession, base: str) -> DataFrame:
    job = _job(spark, base)
    stacked = _stacked(job)
    cols = ["amt_credit", "days_birth"]
    model = RobustScaler(cols).fit(stacked.where("is_train"))
    model.save(job.output("robust_scaling"))
    return model.transform(stacked.select(KEY, *cols))


def standard_scale(spark: SparkSession, base: str) -> DataFrame:
    job = _job(spark, base)
    stacked = _stacked(job)
    cols = ["ext_source_2", "amt_annuity"]
    model = StandardScaler(cols).fit(stacked.where("is_train"))
    model.save(job.output("standard_scaling"))
    return model.transform(stacked.select(KEY, *cols))


DESKEW_RIGHT = ["amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price"]
DESKEW_LEFT = ["days_birth", "days_registration"]


def encode_by_cardinality(spark: SparkSession, base: str) -> DataFrame:
    """Text columns of the stacked applications: two-level ones label-coded, the others one-hot with named indicators.

    Levels are fitted over training and test rows together, null counting as
    the level ``nan``; the fitted encoder is saved.
    """
    job = _job(spark, base)
    stacked = _stacked(job)
    text = [f.name for f in stacked.schema.fields if f.dataType.typeName() == "string"]
    model = CardinalityEncoder(text).fit(stacked)
    model.save(job.output("cardinality_encoder"))
    return model.transform(stacked.select(KEY, *text))


def deskew_columns(spark: SparkSession, base: str) -> DataFrame:
    """Log-compress right-skewed amounts from their minimum and left-skewed day counts from their maximum.

    Fitted over the stacked applications (training and test rows), as the
    transform is applied to one table at a time; the fitted extremes are saved.
    """
    job = _job(spark, base)
    stacked = _stacked(job)
    model = Deskewer(DESKEW_RIGHT, DESKEW_LEFT).fit(stacked)
    model.save(job.output("deskew"))
    return model.transform(stacked.select(KEY, *DESKEW_RIGHT, *DESKEW_LEFT))


def polynomial_features(spark: SparkSession, base: str) -> DataFrame:
    """Degree-two monomials of the median-filled external scores, each quantile-transformed."""
    stacked = _stacked(_job(spark, base))
    scores = ["ext_source_1", "ext_source_2", "ext_source_3"]
    medians = column_medians(stacked, scores)
    filled = stacked.select(KEY, *[F.coalesce(F.col(c), F.lit(medians[c])).alias(c) for c in scores])
    terms = monomials(scores, 2)
    names = [f"m{i}" for i in range(1, len(terms) + 1)]
    wide = filled.select(KEY, *[monomial_expr(t).alias(n) for t, n in zip(terms, names)])
    model = QuantileTransformer(names, 1000).fit(wide)
    out = model.transform(wide)
    return out.select(KEY, F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(n).alias("value"))
                                               for i, n in enumerate(names, start=1)])).alias("_m")) \
        .select(KEY, "_m.i", "_m.value")


APPLICANT_PREPARATION = [
    OneHotIndexed(["name_contract_type"]),
    QuantileTransformer(["ext_source_2", "amt_income_total"]),
    NormalScores({"columns": ["amt_income_total"]}),
    RobustScaler(["amt_credit"]),
    StandardScaler(["ext_source_2"]),
    Products({"products": {"amt_credit_amt_income_total_2_5": ["amt_credit", "amt_income_total"]}}),
    QuantileTransformer(["amt_credit_amt_income_total_2_5"]),
    Deskewer(["amt_annuity"], ["days_id_publish"]),
]


def fit_and_apply_features(spark: SparkSession, base: str) -> DataFrame:
    """Fit the whole preparation on training applicants, save it, and apply the reloaded one to all applicants."""
    job = _job(spark, base)
    columns = [KEY, "name_contract_type", "ext_source_2", "amt_income_total", "amt_credit", "amt_annuity",
               "days_id_publish"]
    train, test = job.tables.application_train.select(*columns), job.tables.application_test.select(*columns)
    path = fit_preparation(train, APPLICANT_PREPARATION).save(job.output("preparation"))
    prepared = load_fitted(spark, path).transform(train.unionByName(test))
    indicators = [c for c in prepared.columns if c.startswith("name_contract_type_")]
    return prepared.select(KEY, *indicators, "ext_source_2", "amt_income_total", "amt_credit",
                           "amt_credit_amt_income_total_2_5", "amt_annuity", "days_id_publish")


def approx_robust_scale(spark: SparkSession, base: str) -> DataFrame:
    """Median and quartiles of payments from a mergeable sketch (rank error at most 0.001)."""
    inst = _job(spark, base).tables.installments
    rows = approx_quartiles(inst, ["amt_payment"], 0.0005)
    q = {r["q"]: r["value"] for r in rows}
    spark_ = inst.sparkSession
    return spark_.createDataFrame([(q[1], q[0], q[2])], "med double, q1 double, q3 double")


# ---------------------------------------------------------------- SQL statement of each query (DuckDB), for tests

_STACKED = ("s AS (SELECT *, true AS is_train FROM application_train "
            "UNION ALL BY NAME SELECT *, false AS is_train FROM application_test)")

IMPUTE_GROUP_MEDIAN_SQL = f"""
WITH {_STACKED},
g AS (SELECT median(amt_goods_price) AS m FROM s),
grp AS (SELECT name_contract_type, name_income_type, median(amt_goods_price) AS gm FROM s
        WHERE name_contract_type IS NOT NULL AND name_income_type IS NOT NULL
        GROUP BY name_contract_type, name_income_type)
SELECT s.sk_id_curr, coalesce(s.amt_goods_price, grp.gm, (SELECT m FROM g)) AS amt_goods_price
FROM s LEFT JOIN grp USING (name_contract_type, name_income_type)
"""

IMPUTE_GROUP_MODE_SQL = f"""
WITH {_STACKED},
cnt AS (SELECT organization_type AS k, occupation_type AS v, count(*) AS n FROM s
        WHERE occupation_type IS NOT NULL GROUP BY organization_type, occupation_type),
gm AS (SELECT k, v FROM (SELECT k, v, row_number() OVER (PARTITION BY k ORDER BY n DESC, v) AS r
                         FROM cnt WHERE k IS NOT NULL) WHERE r = 1),
gl AS (SELECT v FROM (SELECT v, sum(n) AS n FROM cnt GROUP BY v) ORDER BY n DESC, v LIMIT 1)
SELECT s.sk_id_curr, coalesce(s.occupation_type, gm.v, (SELECT v FROM gl)) AS occupation_type
FROM s LEFT JOIN gm ON s.organization_type = gm.k
"""

TARGET_RANK_ENCODE_SQL = f"""
WITH {_STACKED},
m AS (SELECT 'organization_type' AS c, organization_type AS level, avg(target) AS mt FROM application_train
      WHERE organization_type IS NOT NULL GROUP BY organization_type
      UNION ALL
      SELECT 'occupation_type', occupation_type, avg(target) FROM application_train
      WHERE occupation_type IS NOT NULL GROUP BY occupation_type),
r AS (SELECT c, level, row_number() OVER (PARTITION BY c ORDER BY mt, level) - 1 AS code FROM m)
SELECT s.sk_id_curr,
       CAST(coalesce(o.code, -1) AS INTEGER) AS organization_type,
       CAST(coalesce(p.code, -1) AS INTEGER) AS occupation_type
FROM s LEFT JOIN r o ON o.c = 'organization_type' AND o.level = s.organization_type
       LEFT JOIN r p ON p.c = 'occupation_type' AND p.level = s.occupation_type
"""

ONE_HOT_INDEXED_SQL = f"""
WITH {_STACKED},
lv AS (SELECT 'name_housing_type' AS c, level, row_number() OVER (ORDER BY level) AS i
       FROM (SELECT DISTINCT name_housing_type AS level FROM s WHERE name_housing_type IS NOT NULL)
       UNION ALL
       SELECT 'name_type_suite', level, row_number() OVER (ORDER BY level)
       FROM (SELECT DISTINCT name_type_suite AS level FROM s WHERE name_type_suite IS NOT NULL))
SELECT s.sk_id_curr, lv.c AS column, CAST(lv.i AS INTEGER) AS i,
       CASE WHEN (lv.c = 'name_housing_type' AND s.name_housing_type = lv.level)
              OR (lv.c = 'name_type_suite' AND s.name_type_suite = lv.level) THEN 1 ELSE 0 END AS flag
FROM s JOIN lv ON TRUE
"""


def _missing_indicators_sql() -> str:
    from tabloom.sources.tables import declared_columns
    numeric = [c for c, t in declared_columns("application_train") if t != "string" and c != "target"]
    parts = [f"SELECT sk_id_curr, '{c}' AS column, CASE WHEN {c} IS NULL THEN 1 ELSE 0 END AS flag FROM s "
             f"WHERE (SELECT count(*) FROM s WHERE {c} IS NULL) > 0" for c in numeric]
    return f"WITH {_STACKED}\n" + "\nUNION ALL\n".join(parts)


MISSING_INDICATORS_SQL = _missing_indicators_sql()


def quantile_transform_sql(fit_rows: str, apply_rows: str, key: str, value: str, n: int = 1000) -> str:
    """DuckDB statement: landmarks of ``value`` over ``fit_rows``, applied to ``apply_rows``."""
    probs = ", ".join(f"{k}/{n - 1}" for k in range(n))
    return f"""
lm_{value} AS (SELECT unnest(range({n})) AS k, unnest(qs) AS u
         FROM (SELECT quantile_cont({value}, [{probs}]) AS qs FROM ({fit_rows}) WHERE {value} IS NOT NULL)),
runs_{value} AS (SELECT u, min(k) / {n - 1} AS lo, max(k) / {n - 1} AS hi FROM lm_{value} GROUP BY u),
b_{value} AS (SELECT min(u) AS first_u, max(u) AS last_u FROM runs_{value}),
app_{value} AS (SELECT {key}, CAST({value} AS DOUBLE) AS x FROM ({apply_rows})),
prev_{value} AS (SELECT a.{key}, a.x, r.u AS pu, r.lo AS plo, r.hi AS phi
           FROM app_{value} a ASOF LEFT JOIN runs_{value} r ON a.x >= r.u),
next_{value} AS (SELECT p.*, r.u AS nu, r.lo AS nlo
           FROM prev_{value} p ASOF LEFT JOIN runs_{value} r ON p.x < r.u),
qt_{value} AS (SELECT {key}, CASE WHEN x IS NULL THEN NULL
                      WHEN x <= (SELECT first_u FROM b_{value}) THEN 0.0
                      WHEN x >= (SELECT last_u FROM b_{value}) THEN 1.0
                      WHEN x = pu THEN (plo + phi) / 2
                      ELSE phi + (x - pu) / (nu - pu) * (nlo - phi) END AS {value}
         FROM next_{value})"""


QUANTILE_TRANSFORM_SQL = f"""
WITH {_STACKED},
{quantile_transform_sql("SELECT amt_income_total FROM application_train", "SELECT sk_id_curr, amt_income_total FROM s",
                        "sk_id_curr", "amt_income_total")}
SELECT sk_id_curr, amt_income_total FROM qt_amt_income_total
"""

ROBUST_SCALE_SQL = f"""
WITH {_STACKED},
f AS (SELECT quantile_cont(amt_credit, 0.25) AS a1, quantile_cont(amt_credit, 0.5) AS am,
             quantile_cont(amt_credit, 0.75) AS a3, quantile_cont(days_birth, 0.25) AS d1,
             quantile_cont(days_birth, 0.5) AS dm, quantile_cont(days_birth, 0.75) AS d3 FROM application_train)
SELECT s.sk_id_curr,
       (s.amt_credit - f.am) / CASE WHEN f.a3 - f.a1 = 0 THEN 1 ELSE f.a3 - f.a1 END AS amt_credit,
       (s.days_birth - f.dm) / CASE WHEN f.d3 - f.d1 = 0 THEN 1 ELSE f.d3 - f.d1 END AS days_birth
FROM s, f
"""

STANDARD_SCALE_SQL = f"""
WITH {_STACKED},
f AS (SELECT avg(ext_source_2) AS em, stddev_pop(ext_source_2) AS es,
             avg(amt_annuity) AS am, stddev_pop(amt_annuity) AS asd FROM application_train)
SELECT s.sk_id_curr,
       (s.ext_source_2 - f.em) / CASE WHEN f.es = 0 THEN 1 ELSE f.es END AS ext_source_2,
       (s.amt_annuity - f.am) / CASE WHEN f.asd = 0 THEN 1 ELSE f.asd END AS amt_annuity
FROM s, f
"""


DESKEW_COLUMNS_SQL = f"""
WITH {_STACKED},
f AS (SELECT {", ".join(f"min({c}) AS min_{c}" for c in DESKEW_RIGHT)},
             {", ".join(f"max({c}) AS max_{c}" for c in DESKEW_LEFT)} FROM s)
SELECT s.sk_id_curr,
       {", ".join(f"ln(s.{c} - f.min_{c} + 1) AS {c}" for c in DESKEW_RIGHT)},
       {", ".join(f"ln(f.max_{c} - s.{c} + 1) AS {c}" for c in DESKEW_LEFT)}
FROM s, f
"""


def _polynomial_sql() -> str:
    scores = ["ext_source_1", "ext_source_2", "ext_source_3"]
    terms = monomials(scores, 2)
    med = ", ".join(f"median({c}) AS {c}" for c in scores)
    filled = ", ".join(f"coalesce(s.{c}, md.{c}) AS {c}" for c in scores)
    mono = ", ".join(f"({' * '.join(['1.0'] + list(t))}) AS m{i}" for i, t in enumerate(terms, start=1))
    ctes = [_STACKED, f"md AS (SELECT {med} FROM s)",
            f"fl AS (SELECT s.sk_id_curr, {filled} FROM s, md)",
            f"w AS (SELECT sk_id_curr, {mono} FROM fl)"]
    for i in range(1, len(terms) + 1):
        ctes.append(quantile_transform_sql(f"SELECT m{i} FROM w", f"SELECT sk_id_curr, m{i} FROM w",
                                           "sk_id_curr", f"m{i}").strip())
    selects = [f"SELECT sk_id_curr, {i} AS i, m{i} AS value FROM qt_m{i}" for i in range(1, len(terms) + 1)]
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(selects)


POLYNOMIAL_FEATURES_SQL = _polynomial_sql()
