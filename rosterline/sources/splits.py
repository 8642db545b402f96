"""Limit the input split size so each task can sort its rows in memory.

Writes sort rows within each task, and rows that are only copied come directly from files. Compressed events expand
about 10x when read, so Spark's default of 128 MB per task would make the sort spill to disk.
"""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
MAX_SPLIT_BYTES = 2**25

_lock = threading.Lock()
_active_contexts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, str | None] = {}


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size at ``MAX_SPLIT_BYTES``. A smaller configured value is left unchanged.

    The setting is session-wide. Contexts may overlap across threads; the last to exit restores the original value.
    """
    with _lock:
        if not _active_contexts[spark] and _get_split_bytes(spark) > MAX_SPLIT_BYTES:
            _original_settings[spark] = spark.conf.get(SPLIT_SETTING, None)
            spark.conf.set(SPLIT_SETTING, str(MAX_SPLIT_BYTES))
        _active_contexts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_contexts[spark] -= 1
            if not _active_contexts[spark]:
                del _active_contexts[spark]
                _restore_split_setting(spark)


def _get_split_bytes(spark: SparkSession) -> int:
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return java_utils.byteStringAsBytes(spark.conf.get(SPLIT_SETTING))


def _restore_split_setting(spark: SparkSession) -> None:
    if spark not in _original_settings:
        return
    if (value := _original_settings.pop(spark)) is None:
        spark.conf.unset(SPLIT_SETTING)
    else:
        spark.conf.set(SPLIT_SETTING, value)
