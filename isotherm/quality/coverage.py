"""Coverage of the archive by site and month, and the data excluded from the result tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    month,
    nvl2,
    pmod,
    sequence,
    size,
    when,
    year,
    zip_with,
)

from isotherm.functions.geo import parse_coordinates
from isotherm.functions.numeric import array_sum, is_finite
from isotherm.functions.periods import month_bit, month_number_from_date, month_start
from isotherm.operators.series import (
    calendar_month_statistic,
    filter_valid_readings,
    find_month_gaps,
    explode_months,
    element_at_month,
    build_month_array,
    build_year_rows,
)
from isotherm.operators.totals import total_aggregates
from isotherm.schema import CITY, COUNTRY, SITE_COLUMNS, Entity
from isotherm.sources.dataset import city_temps, country_temps


def summarise_exclusions(readings: DataFrame, entity: Entity) -> DataFrame:
    """Count, per name, the rows and years excluded from the result tables because of null temperatures or dates."""
    has_date = col("year").isNotNull()
    temp_count = col("temps")
    return (
        readings.groupBy(col(entity.name).alias("name"), year("dt").alias("year"))
        .agg(count("*").alias("rows"), count("avg_temp").alias("temps"))
        .groupBy("name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(col("rows") - temp_count).alias("null_temps"),
            F.sum(when(has_date, 0).otherwise(temp_count)).alias("undated_temps"),
            F.sum(when(has_date, temp_count).otherwise(0)).alias("dated_temps"),
            count_if(has_date & (temp_count == 0)).cast("int").alias("lost_years"),
            (F.sum(temp_count) > 0).alias("in_results"),
        )
        .select(lit(entity.name).alias("entity"), "*")
    )


def describe_sites(readings: DataFrame) -> DataFrame:
    """Return every site with numeric coordinates, its range of covered months and its completeness over that range.

    A month is covered if it has at least one row with a finite temperature.
    """
    has_finite_temp = is_finite("avg_temp")
    month_no = when(has_finite_temp, month_number_from_date("dt"))
    return (
        readings.groupBy(*SITE_COLUMNS, year("dt"))
        .agg(
            count("*").alias("rows"),
            bit_count(bit_or(when(has_finite_temp, month_bit("dt")))).alias("months"),
            F.min(month_no).alias("first"),
            F.max(month_no).alias("last"),
        )
        .groupBy(*SITE_COLUMNS)
        .agg(
            *(degrees.alias(name) for name, degrees in parse_coordinates().items()),
            F.sum("rows").alias("row_count"),
            coalesce(F.sum("months"), lit(0)).cast("int").alias("months"),
            month_start(F.min("first")).alias("first_month"),
            month_start(F.max("last")).alias("last_month"),
            (F.sum("months") / (F.max("last") - F.min("first") + 1)).alias(
                "completeness"
            ),
        )
    )


def find_gaps(readings: DataFrame) -> DataFrame:
    """Find every run of months without a finite temperature between two covered months of a site.

    ``months_with_rows`` distinguishes a station that reported only unusable values from one that did not report.
    """
    running_window = (
        Window.partitionBy(*SITE_COLUMNS)
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    site_years = build_year_rows(readings, SITE_COLUMNS).withColumn(
        "by_year_end", F.sum(bit_count("reported")).over(running_window)
    )
    cumulative_reported_months = expr(
        "by_year_end - bit_count(shiftright(reported, month))"
    )
    return find_month_gaps(
        explode_months(site_years), SITE_COLUMNS, cumulative_reported_months
    ).select(
        *SITE_COLUMNS,
        month_start(col("month_no") - col("gap_months")).alias("first_month"),
        month_start(col("month_no") - 1).alias("last_month"),
        col("gap_months").alias("months"),
        (col("after") - col("before") - 1).cast("int").alias("months_with_rows"),
    )


def fill_short_gaps(readings: DataFrame, max_months: int = 3) -> DataFrame:
    """Interpolate a value for each month in a site's gaps of up to ``max_months``, preserving the seasonal cycle.

    Interpolation uses the anomaly from the site's climatology for the calendar month, so a gap over midsummer
    does not flatten the peak. A calendar month that the site never measured stays unfilled.
    """
    site_years = build_year_rows(readings, SITE_COLUMNS).withColumn(
        "usual", calendar_month_statistic(SITE_COLUMNS)
    )
    gaps = find_month_gaps(
        explode_months(site_years),
        SITE_COLUMNS,
        col("temp") - element_at_month("usual"),
    )
    steps = col("gap_months") + 1
    month_no = col("month_no") - steps + col("step")
    anomaly = col("before") + (col("after") - col("before")) * col("step") / steps
    filled_temp = get("usual", pmod(month_no, lit(12))) + anomaly
    return (
        gaps.filter(col("gap_months") <= max_months)
        .withColumn("step", explode(sequence(lit(1), "gap_months")))
        .select(
            *SITE_COLUMNS,
            month_start(month_no).alias("month_start"),
            "gap_months",
            filled_temp.alias("filled_temp"),
        )
        .filter(col("filled_temp").isNotNull())
    )


def estimate_season_bias(readings: DataFrame, name_column: str) -> DataFrame:
    """Estimate the ``bias`` in the annual mean per ``name_column`` for years in which a site has missing months.

    A year with only summer readings is biased warm. Each site's year is imputed from that site's own seasonal
    cycle, since sites that share a name may be in opposite hemispheres. ``avgtemp``, the mean over readings, is then
    compared with the mean of the imputed years. ``months`` is the minimum month count across sites. A site with no
    data for some calendar month in any year is not imputed, and if only such sites are incomplete, the bias is null.
    """
    site_keys = SITE_COLUMNS if name_column == CITY.name else [name_column]
    site_years = (
        filter_valid_readings(readings)
        .withColumn("month", month("dt"))
        .groupBy(*site_keys, year("dt").alias("year"))
        .agg(
            build_month_array("avg(avg_temp) FILTER (WHERE month = {i} + 1)").alias(
                "temps"
            ),
            *total_aggregates(),
        )
        .withColumn("usual", calendar_month_statistic(site_keys))
    )
    anomalies = array_compact(
        zip_with("temps", "usual", lambda temp, baseline: temp - baseline)
    )
    full_year_mean = array_sum("usual") / 12 + array_sum(anomalies) / size(anomalies)
    weight = nvl2("whole_year", lit(12), "readings")
    imputed_mean = F.sum(coalesce(12 * col("whole_year"), "sumtemp")) / F.sum(weight)
    imputed_mean = when(
        bool_or((col("months") < 12) & isnotnull("whole_year")), imputed_mean
    )
    observed_mean = F.sum("sumtemp") / F.sum("readings")
    return (
        site_years.withColumns(
            {"months": size(anomalies), "whole_year": full_year_mean}
        )
        .groupBy(name_column, "year")
        .agg(
            F.min("months").alias("months"),
            observed_mean.alias("avgtemp"),
            (observed_mean - imputed_mean).alias("bias"),
            imputed_mean.alias("full_year_avgtemp"),
        )
        .filter(col("months") < 12)
    )


def excluded_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the city and country rows, years and names that are silently dropped from the result tables."""
    city_exclusions = summarise_exclusions(city_temps(spark, data_dir), CITY)
    return city_exclusions.unionByName(
        summarise_exclusions(country_temps(spark, data_dir), COUNTRY)
    )


def site_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every measurement site with its coordinates, date range and completeness."""
    return describe_sites(city_temps(spark, data_dir))


def site_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every run of months without a temperature within a site's series."""
    return find_gaps(city_temps(spark, data_dir))


def site_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the gaps of up to three months in each site's series."""
    return fill_short_gaps(city_temps(spark, data_dir))


def incomplete_year_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which annual city means are biased by missing months, and by how much."""
    return estimate_season_bias(city_temps(spark, data_dir), "city")
