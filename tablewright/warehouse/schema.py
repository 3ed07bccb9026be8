"""Access to a schema in the Spark catalog."""

import uuid

from pyspark.sql import SparkSession

from tablewright.files import qualify_path
from tablewright.names import quote, quote_text
from tablewright.session import shared_folder
from tablewright.warehouse.relation import Relation, is_internal_name


class Warehouse:
    """The schema containing a project's tables and views, accessed as ``warehouse["orders"]``."""

    def __init__(self, spark: SparkSession, schema: str):
        self.spark = spark
        self.schema = schema
        self.staged_names: set[str] = set()

    @classmethod
    def open(
        cls, spark: SparkSession, schema: str, location: str | None = None
    ) -> "Warehouse":
        """Open a schema, creating it at ``location`` if it does not exist."""
        location_clause = (
            f" LOCATION {quote_text(qualify_path(spark, location))}" if location else ""
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote(schema)}{location_clause}")
        return cls(spark, schema)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty scratch schema in the cluster's shared directory."""
        schema = f"scratch_{uuid.uuid4().hex[:16]}"
        return cls.open(spark, schema, f"{shared_folder(spark)}/tablewright/{schema}")

    def sibling(self, suffix: str) -> "Warehouse":
        """Open a schema with ``_<suffix>`` appended to this schema's name and location."""
        return self.open(
            self.spark, f"{self.schema}_{suffix}", f"{self.location()}_{suffix}"
        )

    def __getitem__(self, name: str) -> Relation:
        return Relation(self, name)

    def names(self) -> list[str]:
        """List the schema's tables and views, excluding the internal tables used during writes."""
        return [name for name in self.all_names() if not is_internal_name(name)]

    def all_names(self, prefix: str = "") -> list[str]:
        tables_df = self.spark.sql(
            f"SHOW TABLES IN {quote(self.schema)} LIKE '{prefix}*'"
        )
        # Detect temp views by their empty namespace: isTemporary is false if one is dropped mid-query.
        return sorted(row.tableName for row in tables_df.collect() if row.namespace)

    def location(self) -> str:
        return self.spark.catalog.getDatabase(quote(self.schema)).locationUri
