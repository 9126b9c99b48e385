"""Reading the scraping tables.

Tables live as Parquet under a base folder (``<base>/<name>.parquet``) or in
the session catalog. Columns of known tables are read with their declared type,
so a file with a drifted type fails loudly instead of changing every report;
columns that no schema declares are kept as they are stored.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scrapewatch.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_stored(spark: SparkSession, location: str, declared: StructType | None = None) -> DataFrame:
    """Every column stored at ``location``; declared ones have their declared type and are NULL where not stored."""
    if declared is None:
        return spark.read.parquet(location)
    types = {f.name: f for f in declared.fields}
    stored = spark.read.parquet(location).schema.fields
    missing = types.keys() - {f.name for f in stored}
    fields = [types.get(f.name, f) for f in stored] + [f for f in declared.fields if f.name in missing]
    return spark.read.schema(StructType(fields)).parquet(location)


def read_table(
    spark: SparkSession, base_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with all its columns."""
    return read_stored(spark, table_path(base_dir, name), schema if schema is not None else TABLE_SCHEMAS.get(name))


def register_tables(spark: SparkSession, base_dir: str, names: Iterable[str]) -> None:
    """Expose tables as temporary views under their own names, for SQL."""
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)


@dataclass
class TableRegistry:
    """Labels shown to users, mapped to schema-qualified table names.

    ``locations`` optionally maps a qualified name to a Parquet folder; names
    without one are looked up in the session catalog. A name without a schema
    means ``default_schema``.
    """

    labels: Mapping[str, str]
    locations: Mapping[str, str] = field(default_factory=dict)
    default_schema: str = "public"

    def qualify(self, name: str) -> str:
        return name if "." in name else f"{self.default_schema}.{name}"

    def resolve(self, label_or_name: str) -> str:
        name = self.labels.get(label_or_name, label_or_name)
        return self.qualify(name)


def scan_table(spark: SparkSession, registry: TableRegistry, label_or_name: str) -> DataFrame:
    """Every row of a managed table, found by registry label or by name.

    An unknown label or table raises; it never yields an empty result.
    """
    qualified = registry.resolve(label_or_name)
    location = registry.locations.get(qualified)
    if location is not None:
        return read_stored(spark, location, TABLE_SCHEMAS.get(qualified.split(".", 1)[1]))
    if not spark.catalog.tableExists(qualified):
        raise KeyError(f"unknown table or label: {label_or_name!r} ({qualified})")
    return spark.table(qualified)


# A whole managed table, unchanged: what a registry scan or a stored version returns.
WHOLE_SCRAPE_TARGETS_SQL = "SELECT * FROM scrape_targets"
