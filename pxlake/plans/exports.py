"""Exports in a fixed order, with the rank of each row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pxlake.operators.bundles import global_positions, materialize

# Order of the rows of each export; text by its UTF-8 bytes, null last.
FACT_ORDER = ["qr_id", "item_linkid", "answer_ordinal", "res_id"]
HEADER_ORDER = ["patientid", "encounterid", "authored"]


def ranked_export(rows: DataFrame, order: list[str], path: str, work_path: str) -> DataFrame:
    """Write ``rows`` with ``rank`` (1, 2, ... in ``order``) so that the files, by name, hold them in rank order.

    Rows that are equal in ``order`` follow by their other columns, so the same rows always get the same order.
    The rows are sorted across many tasks: each rank is a position in its task's range plus the size of the
    ranges before it.  Ranges of ranks are then written as files of similar size, numbered in that order.
    """
    columns = [*order, *(c for c in rows.columns if c not in order)]
    # The sort samples its input first, which would otherwise compute the rows twice.
    stored = materialize(rows, f"{work_path}/rows")
    ranked = global_positions(stored, [F.col(c).asc_nulls_last() for c in columns], f"{work_path}/positions", name="rank")
    return materialize(ranked.repartitionByRange("rank").sortWithinPartitions("rank").select("rank", *rows.columns), path)


def ordered_export(fact: DataFrame, header: DataFrame, out_dir: str, work_path: str) -> DataFrame:
    """Write the answer fact and the encounter header in export order under ``out_dir``.

    Returns one row per exported row: the export, its rank and the columns that order it.
    """
    exports = {"answer_fact": (fact, FACT_ORDER), "encounter_header": (header, HEADER_ORDER)}
    written = [ranked_export(rows, order, f"{out_dir}/{name}", f"{work_path}/{name}")
               .select(F.lit(name).alias("export"), "rank", *[c for c in order if c != "authored"])
               for name, (rows, order) in exports.items()]
    return written[0].unionByName(written[1], allowMissingColumns=True)
