"""Schema evolution for incoming batches whose schema differs from the target table's."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

from tablewright.errors import SchemaChangeError
from tablewright.functions.casts import cast_lossless
from tablewright.functions.types import get_declared_type, is_same_type, with_type

POLICIES = ("ignore", "fail", "append_new_columns", "sync_all_columns")

_WIDENING_ORDERS = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (FloatType(), DoubleType()),
)
_MAX_DECIMAL_PRECISION = 38


@dataclass(frozen=True)
class SchemaDifference:
    """Fields that a batch adds, removes or changes the type of, relative to the target."""

    added: tuple[StructField, ...]
    removed: tuple[StructField, ...]
    retyped: tuple[StructField, ...]

    def __bool__(self) -> bool:
        return bool(self.added or self.removed or self.retyped)

    def as_error(self) -> SchemaChangeError:
        groups = {"adds": self.added, "lacks": self.removed, "retypes": self.retyped}
        mismatches = [
            (verb, field.name) for verb, fields in groups.items() for field in fields
        ]
        message = "the batch " + ", ".join(
            f"{verb} {name}" for verb, name in mismatches
        )
        return SchemaChangeError(message, tuple(name for _, name in mismatches))


def compare_schemas(target: StructType, batch: StructType) -> SchemaDifference:
    """Compare fields by name, ignoring case, order, nullability and string length limits."""
    target_fields = _fields_by_name(target)
    batch_fields = _fields_by_name(batch)
    return SchemaDifference(
        added=tuple(
            field for name, field in batch_fields.items() if name not in target_fields
        ),
        removed=tuple(
            field for name, field in target_fields.items() if name not in batch_fields
        ),
        retyped=tuple(
            field
            for name, field in batch_fields.items()
            if name in target_fields
            and not is_same_type(field.dataType, target_fields[name].dataType)
        ),
    )


def evolve_schema(
    target: StructType, batch: StructType, policy: str, *, widen: bool = True
) -> StructType:
    """Return the evolved schema, or raise ``SchemaChangeError`` if the policy rejects the batch.

    ``ignore``              drops extra batch columns and rejects a batch with missing columns
    ``fail``                rejects any difference
    ``append_new_columns``  adds new columns and keeps those missing from the batch
    ``sync_all_columns``    adds, drops and changes the types of columns to match the batch

    With ``widen``, a column is also widened when the batch has a wider type of the same family,
    and new nested fields are added to structs.
    """
    diff = compare_schemas(target, batch)
    if policy == "fail" and diff:
        raise diff.as_error()
    if policy == "ignore" and diff.removed:
        raise SchemaDifference((), diff.removed, ()).as_error()

    sync_all = policy == "sync_all_columns"
    batch_fields = _fields_by_name(batch)
    fields = []
    for field in target:
        batch_field = batch_fields.get(field.name.lower())
        if batch_field is None:
            if not sync_all:
                fields.append(field)
        elif sync_all and batch_field in diff.retyped:
            fields.append(with_type(field, get_declared_type(batch_field)))
        elif widen:
            fields.append(
                with_type(
                    field,
                    wider_type(
                        get_declared_type(field), get_declared_type(batch_field)
                    ),
                )
            )
        else:
            fields.append(field)
    if sync_all or policy == "append_new_columns":
        fields.extend(diff.added)
    return StructType(fields)


def wider_type(target: DataType, batch: DataType) -> DataType:
    """Return the narrowest common type in the target's family, or ``target`` if none exists."""
    if is_same_type(target, batch):
        return target
    for order in _WIDENING_ORDERS:
        if target in order and batch in order:
            return max(target, batch, key=order.index)
    match target, batch:
        case VarcharType(), VarcharType():
            return VarcharType(max(target.length, batch.length))
        case VarcharType(), StringType():
            return batch
        case DecimalType(), DecimalType():
            scale = max(target.scale, batch.scale)
            precision = scale + max(
                target.precision - target.scale, batch.precision - batch.scale
            )
            return (
                DecimalType(precision, scale)
                if precision <= _MAX_DECIMAL_PRECISION
                else target
            )
        case ArrayType(), ArrayType():
            return ArrayType(wider_type(target.elementType, batch.elementType))
        case MapType(), MapType():
            key_type = wider_type(target.keyType, batch.keyType)
            return MapType(key_type, wider_type(target.valueType, batch.valueType))
        case StructType(), StructType():
            return evolve_schema(target, batch, "append_new_columns")
    return target


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to exactly ``schema``. Missing columns become null; lossy casts fail the job."""
    if df.schema == schema:
        return df
    source_fields = _fields_by_name(df.schema)
    return df.select(
        [
            (
                cast_lossless(source_fields[field.name.lower()], field)
                if field.name.lower() in source_fields
                else F.lit(None)
                .cast(field.dataType)
                .alias(field.name, metadata=field.metadata)
            )
            for field in schema
        ]
    )


def _fields_by_name(schema: StructType) -> dict[str, StructField]:
    return {field.name.lower(): field for field in schema}
