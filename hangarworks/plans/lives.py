"""Queries about component lifetimes and repair times."""

from pyspark.sql import DataFrame, SparkSession

from hangarworks.ingest.preview import FleetPreview
from hangarworks.plans.scratch import create_seeded_warehouse
from hangarworks.reports import reliability


def reliability_report(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Report the failure rate, median and P90 repair time, and Weibull fit per component class."""
    return reliability.class_reliability(create_seeded_warehouse(spark, raw_folder))


def weibull_density_curve(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compute the fitted density of hours at failure per class, to overlay on the histogram."""
    return reliability.weibull_density_curve(FleetPreview(spark, raw_folder))


def failure_hours_histogram(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compute the empirical density of hours at failure per class."""
    return reliability.failure_hours_histogram(FleetPreview(spark, raw_folder))


def weibull_fit_by_segment(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Fit a Weibull distribution per class, aircraft model and base to identify early wear-out."""
    return reliability.weibull_by_segment(FleetPreview(spark, raw_folder))


def weibull_fit_distance(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Measure Weibull goodness of fit against each class's observed failures."""
    return reliability.weibull_fit_distance(FleetPreview(spark, raw_folder))


def weibull_censored_fit(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Fit a Weibull distribution per class, treating surviving components as right-censored."""
    return reliability.weibull_with_survivors(FleetPreview(spark, raw_folder))


def time_between_failures(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compute the days between failures for components that fail repeatedly."""
    return reliability.time_between_failures(FleetPreview(spark, raw_folder))


def repair_time_by_base(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compute exact repair-time median, P90 and share over 48h per base, class and event type."""
    return reliability.repair_time_by_base(FleetPreview(spark, raw_folder))


def approx_repair_quantiles(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Estimate the median and P90 repair time per class and month."""
    return reliability.estimate_monthly_repair_times(FleetPreview(spark, raw_folder))
