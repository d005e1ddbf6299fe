"""Queries that fit models on the event log."""

from pyspark.sql import DataFrame, SparkSession

from tremorline.models.next_day import escalation_risks, forecast_tones
from tremorline.models.outlet_bias import outlet_biases
from tremorline.models.profiles import assign_profiles, monthly_root_code_shares
from tremorline.models.regimes import find_regimes
from tremorline.queries.workspace import read_log
from tremorline.scratch import ScratchSpace


def tone_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-day-ahead tone forecasts and actuals per country for the last four weeks."""
    return forecast_tones(read_log(spark, data_dir), ScratchSpace.until_exit(spark))


def escalation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each country's escalation probability one day ahead for each of the last 60 days."""
    return escalation_risks(read_log(spark, data_dir), ScratchSpace.until_exit(spark))


def outlet_tone_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each outlet's tone bias, controlling for the countries and months it covers."""
    return outlet_biases(read_log(spark, data_dir), ScratchSpace.until_exit(spark))


def conflict_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each country-month to one of four conflict profiles based on its root code distribution."""
    return assign_profiles(
        monthly_root_code_shares(read_log(spark, data_dir)),
        ScratchSpace.until_exit(spark),
    )


def tone_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each country's tone history at change points: lasting shifts that invalidate its one-year baseline."""
    return find_regimes(read_log(spark, data_dir))
