"""Spark catalog tables and views, with writes that tolerate failed or interrupted jobs."""

from tablewright.warehouse.partitioning import Partition, monthly, ranges
from tablewright.warehouse.relation import Description, Relation
from tablewright.warehouse.schema import Warehouse

__all__ = ["Description", "Partition", "Relation", "Warehouse", "monthly", "ranges"]
