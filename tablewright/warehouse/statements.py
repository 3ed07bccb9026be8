"""The clauses of the catalog statements that create and alter tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql.types import StructField, StructType

from tablewright.functions.types import get_declared_type
from tablewright.names import quote, quote_text
from tablewright.warehouse.partitioning import Partition, PartitionValues, is_derived

_PARQUET_OPTIONS = {
    # Short row groups let several tasks share a file, and let a key range skip most of one.
    "parquet.block.row.count.limit": str(2**18),
    # The catalog tells whether a table is complete, so there is no need for marker files.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def table_definition(
    fields: Sequence[StructField], partitions: Sequence[Partition]
) -> str:
    """What follows the name in ``CREATE TABLE``."""
    clauses = [
        column_list(fields, partitions),
        f"USING parquet OPTIONS {pairs(_PARQUET_OPTIONS)}",
    ]
    if partitions:
        clauses.append(
            f"PARTITIONED BY ({', '.join(quote(part.name) for part in partitions)})"
        )
    return " ".join(clauses)


def column_list(
    fields: Sequence[StructField], partitions: Sequence[Partition] = ()
) -> str:
    derived = {part.name: part.comment for part in partitions if part.expression}
    declared = StructType()
    for field in fields:
        inherited = field.metadata.get("comment")
        comment = derived.get(field.name, None if is_derived(inherited) else inherited)
        metadata = {"comment": comment} if comment else {}
        declared.add(field.name, get_declared_type(field), True, metadata)
    return f"({declared.toDDL()})"


def pairs(values: Mapping[str, str]) -> str:
    """A list of options or table properties."""
    entries = (
        f"{quote_text(name)} = {quote_text(value)}" for name, value in values.items()
    )
    return f"({', '.join(entries)})"


def partition_clause(partitions: Sequence[Partition], values: PartitionValues) -> str:
    entries = (
        f"{quote(part.name)} = {'null' if value is None else quote_text(value)}"
        for part, value in zip(partitions, values, strict=True)
    )
    return f"PARTITION ({', '.join(entries)})"
