"""Strict CSV ingestion for change events, with malformed lines routed to a rejects table.

Spark's CSV reader repairs stray quotes, silently drops blank lines and accepts "1,200" or a date without a time.
Seed data must not be coerced, so files are read as text, which is equally splittable, and each line is validated
against RFC 4180 and the declared column types. Multiline records are not supported.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StructType,
    TimestampNTZType,
)

from rosterline.operators.skew import skew_join
from rosterline.session import side_by_side
from rosterline.sources.raw_log import RawLog
from rosterline.sources.scratch import Scratch
from rosterline.sources.table import ParquetTable

# Matches an RFC 4180 field. Possessive quantifiers keep matching linear on very long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"

# Required text format for each type. The subsequent cast rejects invalid or out-of-range values.
_TYPE_PATTERNS = {
    IntegralType: r"-?\d+",
    DecimalType: r"-?\d+(\.\d+)?",
    DateType: _DATE_PATTERN,
    TimestampNTZType: _DATE_PATTERN + r" \d\d:\d\d:\d\d(\.\d{1,6})?",
}


def select_file_lines(text_df: DataFrame) -> DataFrame:
    """Select each line and its source file metadata from a batch or streaming text source."""
    return text_df.select(
        F.col("value").alias("line"),
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.when(
            F.col("_metadata.file_block_start") == 0, F.col("_metadata.file_path")
        ).alias("_first_split_of"),
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        ~field.isin("", '""'), F.when(field.startswith('"'), unquoted).otherwise(field)
    )


def _parse_value(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null for invalid values."""
    for type_class, pattern in _TYPE_PATTERNS.items():
        if isinstance(data_type, type_class):
            return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
    return text.try_cast(data_type)


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line`` into a typed ``record`` struct column, which is null for malformed lines."""
    is_well_formed = F.col("line").rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(schema) - 1}}}\z"
    )
    fields = F.regexp_extract_all(
        F.concat("line", F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    unquoted = F.struct(
        *(
            _unquote(F.get("_fields", index)).alias(name)
            for index, name in enumerate(schema.names)
        )
    )
    text, record = F.col("_text"), F.col("record")
    typed_values = F.struct(
        *(
            _parse_value(text[field.name], field.dataType).alias(field.name)
            for field in schema
        )
    )
    is_valid = F.col("_fields").isNotNull()
    for name in schema.names:
        is_valid &= text[name].isNull() | record[name].isNotNull()
    return (
        lines_df.withColumn("_fields", F.when(is_well_formed, fields))
        .withColumn("_text", unquoted)
        .withColumn("record", typed_values)
        .withColumn("record", F.when(is_valid, record))
        .drop("_fields", "_text")
    )


def split_lines(
    lines_df: DataFrame, schema: StructType, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`select_file_lines` into valid and malformed rows, skipping each file's header.

    Returns:
        The valid records (``file_name`` and the schema's columns) and the malformed lines
        (``file_name``, ``line``).
    """
    # IDs increase within each file split. Materialize them immediately so task retries cannot change them.
    parsed_df = parse_lines(
        lines_df.withColumn("_line_id", F.monotonically_increasing_id()), schema
    )
    parsed_df = scratch.keep(
        parsed_df.withColumn("line", F.when(F.col("record").isNull(), F.col("line")))
    )
    first_splits = parsed_df.dropna(subset="_first_split_of").groupBy("_first_split_of")
    headers_df = first_splits.agg(F.min("_line_id").alias("_line_id"))
    data_df = skew_join(
        parsed_df, scratch.keep(headers_df.select("_line_id")), "_line_id", "left_anti"
    )
    valid_df = data_df.where(F.col("record").isNotNull()).select(
        "file_name", "record.*"
    )
    return valid_df, data_df.where(F.col("record").isNull()).select("file_name", "line")


def load_seed(
    path: str, raw: RawLog, rejects: ParquetTable, loaded_at: datetime | None = None
) -> None:
    """Overwrite the raw log with a directory of CSV files as one batch, and ``rejects`` with the malformed lines."""
    with Scratch(raw.spark) as scratch:
        valid_df, invalid_df = split_lines(
            select_file_lines(raw.spark.read.text(path)), raw.log.batch_schema, scratch
        )
        side_by_side(
            raw.spark,
            lambda: raw.create(raw.stamp(valid_df.drop("file_name"), loaded_at)),
            lambda: rejects.replace(invalid_df),
        )
