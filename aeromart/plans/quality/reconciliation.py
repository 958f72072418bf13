"""Row count reconciliation between staging and the curated fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from aeromart.operators.derive import with_date_key
from aeromart.operators.joins import lookup, outer_join_totals
from aeromart.operators.merge import except_rows
from aeromart.operators.reconcile import diagnose_drift, with_drift
from aeromart.plans.flights import calendar
from aeromart.sources.readers import read_input
from aeromart.sources.schemas import LEGACY_VALUES

PERIOD_COLUMNS = ["flight_year", "flight_month"]


def count_curated_rows(fact: DataFrame) -> DataFrame:
    """Count fact rows per month as ``curated_rows``, excluding dates missing from the calendar."""
    daily_counts = fact.groupBy("date_key").count()
    return (
        lookup(daily_counts, calendar(fact.sparkSession), ["date_key"], "inner")
        .groupBy(
            col("year_no").alias("flight_year"), col("month_no").alias("flight_month")
        )
        .agg(F.sum("count").alias("curated_rows"))
    )


def reconcile_months(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Return both layers' monthly row counts and drift. Staging uses its own reporting period."""
    staging_counts = staging.groupBy(*PERIOD_COLUMNS).agg(
        count("*").alias("staging_rows")
    )
    counts = outer_join_totals(
        [staging_counts, count_curated_rows(fact)], PERIOD_COLUMNS
    )
    return with_drift(counts, "staging_rows", "curated_rows")


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact row counts ordered by calendar month, as a quick sanity check on a load."""
    return count_curated_rows(read_input(spark, data_dir, "legacy_flights")).orderBy(
        *PERIOD_COLUMNS
    )


def monthly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly staging and fact row counts to detect drift."""
    staging = read_input(spark, data_dir, "staging_flights")
    return reconcile_months(staging, read_input(spark, data_dir, "legacy_flights"))


def unmatched_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct fact rows with no exact match in staging, which row counts can't reveal."""
    fact = read_input(spark, data_dir, "legacy_flights")
    staging = with_date_key(
        read_input(spark, data_dir, "staging_flights"), "flight_date"
    )
    return except_rows(fact.select("flight_id", "date_key", *LEGACY_VALUES), staging)


def drift_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the likely cause and remedy for each month with row count drift."""
    diagnosed = diagnose_drift(monthly_reconciliation(spark, data_dir))
    return diagnosed.select(*PERIOD_COLUMNS, "row_variance", "cause", "remedy")
