"""The relational FHIR store: registry, version bodies, ids, links, dates.

A FHIR server keeps one registry row per resource (``hfj_resource``), one row
per stored version (``hfj_res_ver``), optional client-assigned ids
(``hfj_forced_id``), a reference index (``hfj_res_link``) and a date index
(``hfj_spidx_date``).  Every operator that reads bodies starts from these
tables.  They are read from Parquet snapshots or straight from the database
over JDBC, partitioned on the id column.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

STORE_TABLES = ("hfj_resource", "hfj_res_ver", "hfj_forced_id",
                "hfj_res_link", "hfj_spidx_date")

# Columns each store table contributes; reads select only these.
STORE_COLUMNS = {
    "hfj_resource": ["res_id", "res_type", "res_ver", "res_updated",
                     "res_published", "res_deleted_at", "fhir_id"],
    "hfj_res_ver": ["res_id", "res_ver", "res_encoding", "res_text_vc"],
    "hfj_forced_id": ["resource_pid", "forced_id"],
    "hfj_res_link": ["src_resource_id", "src_path", "target_resource_id",
                     "target_resource_type"],
    "hfj_spidx_date": ["res_id", "sp_name", "sp_value_low", "sp_value_high"],
}

# Id column used to split a JDBC read into parallel range queries.
JDBC_PARTITION_COLUMN = {
    "hfj_resource": "res_id",
    "hfj_res_ver": "res_id",
    "hfj_forced_id": "resource_pid",
    "hfj_res_link": "src_resource_id",
    "hfj_spidx_date": "res_id",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class Store:
    """Lazily read store tables; each attribute is a DataFrame.

    ``current`` reads the current resources of some types (or all) where they are kept in a table of their own,
    see :func:`pxlake.plans.sync.refresh_current`.
    """

    spark: SparkSession
    root: str | None = None
    tables: dict[str, DataFrame] = field(default_factory=dict)
    current: Callable[[list[str] | None], DataFrame | None] | None = None

    def table(self, name: str) -> DataFrame:
        if name not in self.tables:
            if self.root is None:
                raise KeyError(f"store table {name} was not supplied")
            df = read_table(self.spark, self.root, name)
            cols = STORE_COLUMNS.get(name)
            self.tables[name] = df.select(*cols) if cols else df
        return self.tables[name]

    @property
    def resource(self) -> DataFrame:
        return self.table("hfj_resource")

    @property
    def res_ver(self) -> DataFrame:
        return self.table("hfj_res_ver")

    @property
    def forced_id(self) -> DataFrame:
        return self.table("hfj_forced_id")

    @property
    def res_link(self) -> DataFrame:
        return self.table("hfj_res_link")

    @property
    def spidx_date(self) -> DataFrame:
        return self.table("hfj_spidx_date")


def load_store(spark: SparkSession, root: str) -> Store:
    """Store backed by Parquet snapshots under ``root``."""
    return Store(spark, root)


def store_from_frames(spark: SparkSession, **frames: DataFrame) -> Store:
    """Store over DataFrames that are already loaded (tests, other sources)."""
    return Store(spark, None, dict(frames))


def jdbc_store(spark: SparkSession, url: str, properties: dict[str, str],
               bounds: dict[str, tuple[int, int]] | None = None,
               num_partitions: int = 64) -> Store:
    """Store read over JDBC, each table split into ``num_partitions`` id ranges.

    ``bounds`` gives (lower, upper) of the partition column per table; tables
    without bounds are read in one query, which only suits small tables.
    """
    frames = {}
    for name in STORE_TABLES:
        reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
        for key, value in properties.items():
            reader = reader.option(key, value)
        if bounds and name in bounds:
            lower, upper = bounds[name]
            reader = (reader.option("partitionColumn", JDBC_PARTITION_COLUMN[name])
                      .option("lowerBound", str(lower))
                      .option("upperBound", str(upper))
                      .option("numPartitions", str(num_partitions)))
        frames[name] = reader.load().select(*STORE_COLUMNS[name])
    return Store(spark, None, frames)
