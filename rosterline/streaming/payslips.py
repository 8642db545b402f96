"""Streaming enrichment of payslips with point-in-time employee state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterline.analytics.payslips import with_state_when_paid
from rosterline.operators.history import valid_during
from rosterline.operators.skew import KeySet
from rosterline.schemas import EMPLOYEE_ID
from rosterline.sources.table import ParquetTable
from rosterline.streaming.batches import MicroBatch, for_each_batch


def enrich_payslips(
    payslips: DataFrame,
    history: ParquetTable,
    enriched: ParquetTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate payslips, join each to the history period valid at payment time, and append to ``enriched``.

    Duplicates can arrive arbitrarily late, so every ID must be retained. The output table serves as that state.
    A state store would duplicate the IDs and shuffle all copies of a payslip to a single task.
    Each batch reads only the existing IDs within its ID range and the history periods of its employees.
    """

    def enrich_batch(batch: MicroBatch) -> None:
        scratch = batch.scratch
        payslip_id = F.col("payslip_id")
        batch_df, id_range = scratch.keep_measured(
            batch.rows.distinct(), first=F.min(payslip_id), last=F.max(payslip_id)
        )
        if enriched.exists():
            batch_df = batch_df.join(
                enriched.read().where(payslip_id.between(*id_range)),
                "payslip_id",
                "left_anti",
            )
        batch_df, paid_at_range = scratch.keep_measured(
            batch_df, first=F.min("paid_at"), last=F.max("paid_at")
        )
        periods_df = history.read_keys(
            KeySet(scratch.keep(batch_df.select(EMPLOYEE_ID).distinct()))
        )
        periods_df = periods_df.where(
            valid_during(*paid_at_range) if paid_at_range["first"] else F.lit(False)
        )
        enriched.append(with_state_when_paid(batch_df, periods_df), batch.name)

    return for_each_batch(payslips, enrich_batch, checkpoint, interval)
