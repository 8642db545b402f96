"""Fault injection for the scheduled run: interrupt it between writes and mid-write to exercise recovery."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.plans.refresh import refresh, run, update_staging
from rosterline.plans.warehouse import HISTORY, Warehouse
from rosterline.quality.integrity import count_rows_per_entity
from rosterline.queries import inputs
from rosterline.queries.builds import RUN_CUTOFFS
from rosterline.queries.model_sql import MODEL_CTES
from rosterline.sources.layout import MIN_BUCKETS, PARTITION_COLUMN
from rosterline.sources.table import DerivedTable


class _PartialWriteTable(DerivedTable):
    """A table that overwrites only its first buckets and then raises, leaving a mix of old and new files."""

    def _overwrite(self, df: DataFrame, whole_table: bool) -> None:
        super()._overwrite(
            df.where(F.col(PARTITION_COLUMN).cast("int") < MIN_BUCKETS // 2),
            whole_table,
        )
        raise InterruptedError(f"stopped while writing {self.path}")


def incremental_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's current state and stored row counts after recovering from two interrupted runs."""
    raw_log = inputs.open_raw_log(spark, data_dir)
    target_path = inputs.new_scratch_path(spark, "warehouse")
    first_cutoff, second_cutoff, _ = RUN_CUTOFFS
    run(spark, raw_log.table.path, target_path, until=first_cutoff)

    update_staging(Warehouse(spark, target_path), raw_log, until=second_cutoff)

    failing_warehouse = Warehouse(spark, target_path)
    failing_warehouse.marts[HISTORY] = _PartialWriteTable(
        spark, failing_warehouse.history.path
    )
    with suppress(InterruptedError):
        if refresh(failing_warehouse, raw_log)[HISTORY.name]:
            raise RuntimeError(
                "the drill proves nothing: the history was merged without being stopped"
            )

    run(spark, raw_log.table.path, target_path)
    return count_rows_per_entity(**Warehouse(spark, target_path).read_models())


RECOVERED_TABLES_SQL = f"""
WITH {MODEL_CTES}
SELECT * FROM current_state
JOIN (SELECT employee_id, count(*) AS staged_rows FROM staging GROUP BY employee_id) USING (employee_id)
JOIN (SELECT employee_id, count(*) AS history_rows, count(*) - count(valid_to) AS open_rows
      FROM history GROUP BY employee_id) USING (employee_id)
"""
