"""Per-site harmonic regression with level, trend and annual seasonality."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, cos, expr, sin

from isotherm.operators.series import explode_months, build_year_rows
from isotherm.schema import SITE_COLUMNS
from isotherm.sources.dataset import city_temps

# Maps each predictor to the output column for its coefficient.
COEFFICIENT_COLUMNS = {
    "time": "trend_per_century",
    "cos": "cos_term",
    "sin": "sin_term",
}


def _covariance_column_name(a: str, b: str) -> str:
    return "_".join(["cov", *sorted([a, b])])


def _determinant_sql(columns: list[str]) -> str:
    """Build SQL for the determinant of the 3x3 matrix of covariances between the predictors and ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance_column_name(term, column) for column in columns]
        for term in COEFFICIENT_COLUMNS
    )
    return f"{a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g}) + {c} * ({d} * {h} - {e} * {g})"


def fit_seasonal_model(readings: DataFrame, min_months: int = 60) -> DataFrame:
    """Fit ``level_2000 + trend_per_century * time + cos_term * cos + sin_term * sin`` per site by least squares.

    ``time`` is in centuries since January 2000. ``cos`` and ``sin`` have a one-year period starting in January.
    A site needs at least ``min_months`` monthly values covering all twelve calendar months. One aggregation
    computes the covariances and Cramer's rule solves for the coefficients, so the fit runs entirely in the JVM.
    """
    angle = (col("month") - 1) * (2 * math.pi / 12)
    months = explode_months(
        build_year_rows(readings, SITE_COLUMNS).repartition(*SITE_COLUMNS)
    ).withColumns(
        {
            "time": (col("month_no") - 2000 * 12) / 1200,
            "cos": cos(angle),
            "sin": sin(angle),
        }
    )
    variables = sorted([*COEFFICIENT_COLUMNS, "temp"])
    moment_exprs = [
        "CAST(count(*) AS INT) AS months",
        "bit_count(bit_or(shiftleft(1, month))) AS calendar_months",
        *(f"avg({a}) AS mean_{a}" for a in variables),
        *(
            f"covar_pop({a}, {b}) AS {_covariance_column_name(a, b)}"
            for a in variables
            for b in variables
            if a <= b
        ),
    ]
    site_moments = months.groupBy(*SITE_COLUMNS).agg(*map(expr, moment_exprs))

    def coefficient_sql(term: str) -> str:
        numerator_columns = [
            "temp" if other == term else other for other in COEFFICIENT_COLUMNS
        ]
        return f"try_divide({_determinant_sql(numerator_columns)}, {_determinant_sql(list(COEFFICIENT_COLUMNS))}) AS {COEFFICIENT_COLUMNS[term]}"

    terms_at_means = " + ".join(
        f"{name} * mean_{term}" for term, name in COEFFICIENT_COLUMNS.items()
    )
    explained_variance = " + ".join(
        f"{name} * {_covariance_column_name(term, 'temp')}"
        for term, name in COEFFICIENT_COLUMNS.items()
    )
    return (
        site_moments.filter(
            (col("months") >= min_months) & (col("calendar_months") == 12)
        )
        .selectExpr("*", *map(coefficient_sql, COEFFICIENT_COLUMNS))
        .selectExpr(
            *SITE_COLUMNS,
            "months",
            f"mean_temp - ({terms_at_means}) AS level_2000",
            *COEFFICIENT_COLUMNS.values(),
            f"sqrt(greatest({_covariance_column_name('temp', 'temp')} - ({explained_variance}), 0)) AS rmse",
        )
    )


def site_seasonal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit level, trend and annual seasonality for every site with at least five years of monthly values."""
    return fit_seasonal_model(city_temps(spark, data_dir))
