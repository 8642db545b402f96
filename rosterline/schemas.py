"""Table schemas and the change log definition shared by all operators."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

EMPLOYEE_ID = "employee_id"
OPERATION = "_de_source_operation"
EVENT_TIME = "_de_source_datetime"
INGESTION_TIME = "ingestion_ts"

# Source file of each row, for raw logs ingested from files.
FILE_NAME = "file_name"

# Per-entity watermark on every mart row: the latest ingestion time the mart has processed.
STAGED_INGESTION_TIME = "_stg_ingestion_ts"


def schema_of(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True)
class ChangeLog:
    """Schema and column roles of an append-only change log.

    Attributes:
        schema: Staged columns and the types they are cast to.
        attributes: Tracked columns. A null value means "unchanged".
        key: Entity key column.
        time: Event time column. Together with the key, it identifies an event.
        arrival: Ingestion time column. Orders the versions of an event; the latest takes precedence.
        operation: CDC operation column. Values are case-insensitive.
        operations: Operations expected from the source, in lowercase.
        delete_operation: Operation that marks the entity as inactive.
    """

    schema: StructType
    attributes: tuple[str, ...]
    key: str = EMPLOYEE_ID
    time: str = EVENT_TIME
    arrival: str = INGESTION_TIME
    operation: str = OPERATION
    operations: tuple[str, ...] = ("create", "update", "delete")
    delete_operation: str = "delete"

    def __post_init__(self) -> None:
        missing = {self.key, self.time, *self.precedence} - set(self.schema.names)
        if missing:
            raise ValueError(f"the schema has no column {', '.join(sorted(missing))}")

    @property
    def precedence(self) -> tuple[str, ...]:
        """Ordering columns for deduplicating versions of an event, highest priority first."""
        return (self.arrival, *self.attributes, self.operation)

    @property
    def batch_schema(self) -> StructType:
        """Schema of a source batch: all columns except the ingestion time, which is added on load."""
        return StructType(
            [field for field in self.schema if field.name != self.arrival]
        )


_CDC_METADATA_FIELDS = {
    OPERATION: StringType(),
    EVENT_TIME: TimestampNTZType(),
    INGESTION_TIME: TimestampNTZType(),
}


def employee_log(**attributes: DataType) -> ChangeLog:
    """Build the change log definition for an employee feed with the given attributes."""
    return ChangeLog(
        schema_of(employee_id=LongType(), **attributes, **_CDC_METADATA_FIELDS),
        tuple(attributes),
    )


def employee_log_from_schema(schema: StructType) -> ChangeLog:
    """Build the change log definition for an employee feed from its full schema."""
    required_cols = {EMPLOYEE_ID, *_CDC_METADATA_FIELDS}
    if not required_cols <= set(schema.names):
        raise ValueError(
            f"{', '.join(schema.names)} are not the columns of an employee feed; describe the log"
        )
    return ChangeLog(
        schema,
        tuple(name for name in schema.names if name not in (*required_cols, FILE_NAME)),
    )


EMPLOYEES = employee_log(
    full_name=StringType(), department=StringType(), salary=DecimalType(10, 2)
)

EMPLOYEES_V2 = employee_log(
    full_name=StringType(),
    cost_center=StringType(),
    salary=DecimalType(12, 2),
    manager_id=LongType(),
)

IMPORTED_PERIODS = schema_of(
    employee_id=LongType(),
    full_name=StringType(),
    department=StringType(),
    salary=DecimalType(10, 2),
    is_active=BooleanType(),
    valid_from=TimestampNTZType(),
    valid_to=TimestampNTZType(),
)

LOOKUP_REQUESTS = schema_of(
    request_id=LongType(),
    employee_id=LongType(),
    full_name=StringType(),
    as_of=TimestampNTZType(),
)

PAYSLIPS = schema_of(
    payslip_id=LongType(),
    employee_id=LongType(),
    period_start=DateType(),
    period_end=DateType(),
    gross_pay=DecimalType(12, 2),
    paid_at=TimestampNTZType(),
)

EXTRACTS = schema_of(
    extracted_at=TimestampNTZType(),
    employee_id=LongType(),
    full_name=StringType(),
    department=StringType(),
    salary=DecimalType(10, 2),
)

DEPARTMENTS = schema_of(department=StringType(), division=StringType())
