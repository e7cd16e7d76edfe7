"""Entry points that train and apply each model on the trips in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.models import (
    anomalies,
    clipping,
    disputes,
    duration,
    flow,
    forecast,
    segments,
    tariff,
)
from meterline.reports.queries import REPORT_YEAR
from meterline.sources.datasets import read_table


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each pickup zone's base fare, price per mile and price per minute by least squares."""
    return tariff.fit_zone_tariffs(read_table(spark, data_dir, "trips"))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict duration in minutes for held-out trips and those without a plausible dropoff time."""
    return duration.estimate_durations(read_table(spark, data_dir, "trips"))


def dispute_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of a payment dispute for each held-out trip."""
    return disputes.held_out_risks(read_table(spark, data_dir, "trips"))


def zone_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily revenue per zone for the first four weeks of 2024 from 2023, with actuals."""
    return forecast.forecast_zones(read_table(spark, data_dir, "trips"), REPORT_YEAR)


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster usable trips into eight segments by distance, duration and fare."""
    return segments.segment_trips(read_table(spark, data_dir, "trips"))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a multivariate anomaly score and reason for each otherwise plausible trip."""
    return anomalies.score_trips(read_table(spark, data_dir, "trips"))


def fare_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's fare range after sigma clipping until no outliers remain."""
    return clipping.sigma_clip_fares(read_table(spark, data_dir, "trips"))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by the long-run distribution of cabs following the observed trip flows."""
    return flow.compute_flow_ranks(read_table(spark, data_dir, "trips"))
