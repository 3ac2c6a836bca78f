"""Tables kept by resource type and by a hash of the id, of which a change rewrites only what it touches.

``path/data/generation=N/res_type=T/bucket=B`` holds one bucket as it was written by update N.  A list of
buckets per update says which of them count, and an update counts once its entry in ``path/updates`` is
written.  One that was cut off before is written again under the same number, from the table as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64
_KEY = ["res_type", "bucket"]


@dataclass
class BucketTable:
    """Rows with res_id and res_type under ``path``; the id of a resource never changes its type."""

    spark: SparkSession
    path: str
    buckets: int = BUCKETS

    def last_update(self) -> tuple[int, str | None]:
        """(number, note) of the last complete update; (0, None) before the first."""
        try:
            updates = self.spark.read.schema("number long, note string").json(f"{self.path}/updates")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, None
        last = updates.agg(F.max(F.struct("number", "note")).alias("last")).first()["last"]
        return (last["number"], last["note"]) if last else (0, None)

    def _parts(self, number: int) -> DataFrame:
        """(res_type, bucket, generation) of all buckets after an update, a row for each."""
        return self.spark.read.schema("res_type string, bucket int, generation long").parquet(f"{self.path}/parts/{number}")

    def _read(self, parts: DataFrame) -> DataFrame | None:
        # Only names of folders reach the driver: at most the number of types times that of buckets.
        found = parts.select(F.format_string("generation=%d/res_type=%s/bucket=%d", "generation", "res_type", "bucket")).collect()
        data = f"{self.path}/data"
        if not found:
            return None
        return (self.spark.read.option("basePath", data).option("mergeSchema", "false").parquet(*[f"{data}/{r[0]}" for r in found])
                .drop("generation", "bucket"))

    def read(self, types: list[str] | None = None) -> DataFrame | None:
        """The rows of some types, or all; None when there are none.  Files of other types are not opened."""
        number, _ = self.last_update()
        if not number:
            return None
        parts = self._parts(number)
        return self._read(parts if types is None else parts.filter(F.col("res_type").isin(types)))

    def update(self, changed: DataFrame, columns: list[str], note: str | None = None) -> None:
        """Replace the rows of all resources in ``changed`` by those of its rows that are not ``deleted``.

        ``changed`` has res_id, res_type, deleted and ``columns``, one row per resource, and should be a stored
        table.  Buckets without a changed resource keep their files.
        """
        number, _ = self.last_update()
        new = number + 1
        bucket = F.pmod(F.xxhash64("res_id"), F.lit(self.buckets)).cast("int")
        changed = changed.withColumn("bucket", bucket)
        touched = F.broadcast(changed.select(*_KEY).distinct())  # no more rows than types times buckets
        rows = changed.filter(~F.col("deleted")).select(*columns, "bucket")
        old = self._parts(number) if number else None
        kept = self._read(old.join(touched, _KEY, "left_semi")) if old is not None else None
        if kept is not None:
            rows = rows.unionByName(kept.join(changed.select("res_id"), "res_id", "left_anti").select(*columns, bucket.alias("bucket")))
        (rows.withColumn("generation", F.lit(new)).repartition(*_KEY).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("generation", *_KEY).parquet(f"{self.path}/data"))
        parts = rows.select(*_KEY).distinct().withColumn("generation", F.lit(new).cast("long"))
        if old is not None:
            parts = parts.unionByName(old.join(touched, _KEY, "left_anti"))
        parts.select(*_KEY, "generation").coalesce(1).write.mode("overwrite").parquet(f"{self.path}/parts/{new}")
        self.spark.createDataFrame([(new, note)], "number long, note string").coalesce(1).write.mode("append").json(f"{self.path}/updates")
