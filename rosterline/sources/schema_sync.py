"""Schema evolution: compare and reconcile a stored table's schema with that of incoming data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType, StructType

from rosterline.schemas import schema_of

_WIDENINGS = (("tinyint", "smallint", "int", "bigint"), ("float", "double"))


def can_widen(old: DataType, new: DataType) -> bool:
    """Return whether ``old`` widens losslessly to ``new``, so existing files can be read without a rewrite."""
    if isinstance(old, DecimalType) and isinstance(new, DecimalType):
        return (
            new.scale >= old.scale
            and new.precision - new.scale >= old.precision - old.scale
        )
    source = old.simpleString()
    target = new.simpleString()
    return source == target or any(
        source in chain and target in chain[chain.index(source) :]
        for chain in _WIDENINGS
    )


@dataclass(frozen=True)
class SchemaChange:
    """Column-level diff between two schemas. Falsy when there are no differences."""

    added: tuple[str, ...]
    dropped: tuple[str, ...]
    widened: tuple[str, ...]
    converted: tuple[str, ...]

    @classmethod
    def between(cls, old: StructType, new: StructType) -> SchemaChange:
        type_changes = {
            field.name: can_widen(old[field.name].dataType, field.dataType)
            for field in new
            if field.name in old.names
            and old[field.name].simpleString() != field.simpleString()
        }
        return cls(
            added=tuple(name for name in new.names if name not in old.names),
            dropped=tuple(name for name in old.names if name not in new.names),
            widened=tuple(
                name for name, is_widening in type_changes.items() if is_widening
            ),
            converted=tuple(
                name for name, is_widening in type_changes.items() if not is_widening
            ),
        )

    def __bool__(self) -> bool:
        return bool(self.added or self.dropped or self.widened or self.converted)


def merge_schemas(old: StructType, new: StructType) -> StructType:
    """Merge two schemas losslessly, using the wider type for each column or string if the types are incompatible."""
    column_types = {field.name: field.dataType for field in old}
    for field in new:
        existing_type = column_types.setdefault(field.name, field.dataType)
        if not can_widen(field.dataType, existing_type):
            column_types[field.name] = (
                field.dataType
                if can_widen(existing_type, field.dataType)
                else StringType()
            )
    return schema_of(**column_types)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``, filling missing columns with null."""
    source_types = dict(df.dtypes)
    casts = {
        field.name: (
            F.col(field.name) if field.name in source_types else F.lit(None)
        ).cast(field.dataType)
        for field in schema
        if source_types.get(field.name) != field.dataType.simpleString()
    }
    return (df.withColumns(casts) if casts else df).select(*schema.names)
