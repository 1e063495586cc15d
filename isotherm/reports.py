"""Registry of the reports that the CLI can run on a dataset, keyed by name."""

from isotherm.climate import anomalies, coverage_error, records, trends
from isotherm.models import (
    country_series,
    forecast,
    impute,
    patterns,
    seasonal,
    twins,
    zones,
)
from isotherm.plans import result_tables, validation
from isotherm.quality import (
    aliases,
    breakpoints,
    cleaning,
    coverage,
    names,
    revisions,
    suspect_readings,
)
from isotherm.spatial import clusters, homogenise, infill, kriging, nearest
from isotherm.summaries import distributions, extremes, network_size, periods, sampling

REPORTS = {
    report.__name__: report
    for report in (
        result_tables.cities_year,
        result_tables.cities_century,
        result_tables.cities_whole_period,
        result_tables.countries_year,
        result_tables.countries_century,
        result_tables.countries_whole_period,
        validation.csv_line_defects,
        coverage.excluded_readings_report,
        coverage.site_catalog,
        coverage.site_gaps,
        coverage.site_gap_fill,
        names.shared_city_names,
        names.country_name_match,
        suspect_readings.city_readings_dedup,
        suspect_readings.reading_outliers,
        suspect_readings.stuck_value_runs,
        breakpoints.site_breakpoints,
        coverage.incomplete_year_bias,
        aliases.site_aliases,
        cleaning.outlier_repairs,
        cleaning.cleaned_city_readings,
        cleaning.city_cleaning_effect,
        revisions.feed_revision_summary,
        periods.city_all_grains,
        periods.country_all_grains,
        periods.city_seasons,
        periods.city_century_change,
        periods.country_decade_change,
        periods.country_weighted_years,
        periods.country_moving_average,
        periods.city_country_comparison,
        extremes.city_extreme_dates,
        extremes.country_warmest_years,
        extremes.yearly_extreme_cities,
        distributions.city_century_percentiles,
        distributions.approx_city_quantiles,
        network_size.approx_reporting_sites,
        sampling.stratified_reading_sample,
        anomalies.site_monthly_normals,
        anomalies.site_monthly_anomalies,
        anomalies.grid_year_anomalies,
        anomalies.global_anomaly_series,
        coverage_error.global_anomaly_uncertainty,
        anomalies.anomaly_distribution,
        trends.site_warming_trend,
        trends.country_robust_trend,
        records.record_months,
        records.warm_spells,
        nearest.nearest_sites,
        nearest.neighbour_agreement,
        clusters.site_clusters,
        infill.grid_infill,
        kriging.kriged_anomaly_field,
        homogenise.site_steps,
        homogenise.homogenised_series,
        twins.approx_climate_twins,
        zones.climate_zones,
        seasonal.site_seasonal_model,
        forecast.country_forecast,
        impute.impute_missing_temperatures,
        country_series.country_series_from_sites,
        patterns.anomaly_patterns,
    )
}
