"""Predictions and estimates from models fitted to the employee history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.functions.time import moment
from rosterline.learning.attrition import attrition_risk
from rosterline.learning.benchmark import expected_salaries
from rosterline.learning.entry_errors import suspicious_salaries
from rosterline.learning.identity import link_ids
from rosterline.operators.history import history_of_log
from rosterline.operators.periods import periods_to_events
from rosterline.operators.staging import stage_events
from rosterline.queries import inputs
from rosterline.schemas import INGESTION_TIME, EVENT_TIME, IMPORTED_PERIODS


def attrition_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = inputs.YEAR_END_2024
) -> DataFrame:
    """Predict the probability that each employee active at the cutoff leaves within the next six months."""
    past_events = (
        inputs.open_raw_log(spark, data_dir)
        .read()
        .where(F.col(EVENT_TIME) <= moment(cutoff))
    )
    return attrition_risk(history_of_log(past_events), cutoff)


def salary_benchmark_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each active employee's salary with the expected salary for their department and career history."""
    return expected_salaries(inputs.build_history_timeline(spark, data_dir))


def salary_entry_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find salary entries that are outliers for both the employee's own history and their department."""
    return suspicious_salaries(inputs.build_history_timeline(spark, data_dir))


def duplicate_person_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link IDs in the raw log and the legacy system to earlier IDs that likely belong to the same person."""
    staged_events = stage_events(inputs.open_raw_log(spark, data_dir).read()).drop(
        INGESTION_TIME
    )
    imported_events = periods_to_events(
        inputs.read_table(spark, data_dir, "imported_history", IMPORTED_PERIODS)
    )
    return link_ids(staged_events.unionByName(imported_events))
