"""Build and query an SCD Type 2 employee history from an append-only change log on Spark."""

from rosterline.plans.refresh import RunReport, refresh, run
from rosterline.plans.views import Questions, open_views
from rosterline.plans.warehouse import (
    CURRENT_STATE,
    HISTORY,
    Mart,
    Partitioning,
    Warehouse,
)
from rosterline.schemas import EMPLOYEES, ChangeLog, employee_log
from rosterline.sources.raw_log import RawLog
from rosterline.sources.table import ParquetTable

__all__ = [
    "CURRENT_STATE",
    "EMPLOYEES",
    "HISTORY",
    "ChangeLog",
    "Mart",
    "ParquetTable",
    "Partitioning",
    "Questions",
    "RawLog",
    "RunReport",
    "Warehouse",
    "employee_log",
    "open_views",
    "refresh",
    "run",
]
