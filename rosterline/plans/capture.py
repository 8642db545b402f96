"""Snapshot-based change data capture (CDC) for sources that provide only full extracts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions.time import moment
from rosterline.operators.extracts import (
    EXTRACTED_AT,
    changes_between_extracts,
    extract_times,
    is_valid_extract_row,
)
from rosterline.operators.history import build_current_state
from rosterline.sources.raw_log import RawLog
from rosterline.sources.table import ParquetTable


def capture_extracts(
    extracts: DataFrame,
    raw_log: RawLog,
    rejects: ParquetTable,
    loaded_at: datetime | None = None,
) -> None:
    """Derive change events from extracts newer than the log's last event and append them as one load.

    The log doubles as the job's state, so it must contain no other data. Older extracts are not read again and need
    not be retained, except for the one that produced the last event. Invalid rows go to ``rejects``. The job is
    idempotent: rerunning it, even after an interruption, creates no duplicates.
    """
    log = raw_log.log
    if not raw_log.table.exists():
        raw_log.create()
    invalid_df = extracts.where(~is_valid_extract_row(log))
    rejects.append(
        invalid_df.exceptAll(rejects.read().select(*invalid_df.columns))
        if rejects.exists()
        else invalid_df
    )

    (last_event_time,) = raw_log.read().agg(F.max(log.time)).first()
    recent_extracts = extracts.where(
        F.col(EXTRACTED_AT) >= moment(last_event_time or datetime.min)
    )
    timestamps = extract_times(recent_extracts, log)
    if timestamps in ([], [last_event_time]):
        return
    if last_event_time is None:
        raw_log.append(
            changes_between_extracts(recent_extracts, timestamps, log=log), loaded_at
        )
        return
    if timestamps[0] != last_event_time:
        raise ValueError(
            f"the extract of {last_event_time} is needed to tell who has left since"
        )
    events = changes_between_extracts(
        recent_extracts, timestamps, build_current_state(raw_log.read(), log), log
    )
    raw_log.append(events.where(F.col(log.time) > moment(last_event_time)), loaded_at)
