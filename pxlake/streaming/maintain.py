"""Keep the answer fact and the domain trend current while store rows stream in.

New registry rows and version rows arrive as two file streams.  The store's
own rule - a resource's current body is the version its newest registry row
points at - is kept in two parts:

* **Pairing, in Spark's state store.**  A stream-stream inner join on
  ``(res_id, res_ver)`` pairs every registry row with the version body it
  points at, whichever arrives first; the unmatched side waits in the join
  state (RocksDB when configured, see ``pxlake.session``).  The state holds
  keys and the name of the file with the body, not the body itself, which is
  read from that file once its registry row is there; version files must
  therefore stay in place until then.  Each pair is an *image* of the resource
  under one registry row, whose type alone says what the resource is.
* **Choosing, on read.**  Every micro-batch appends its own partition
  (``batch_id=N``) of registry pointers, response answers, response heads,
  definition images and trend contributions.  Readers take each resource's
  newest registry row; if it is live, the newest image under exactly that
  row counts, otherwise nothing does.  A pointer that moves, or a deletion,
  therefore replaces all answers of a response; a pointer at a version
  without a usable body leaves the response without answers.

A micro-batch costs work in proportion to its own rows, never a rewrite of
the state.  A batch replayed after a failure overwrites only its own
partitions with the same rows, and the query's checkpoint records progress,
so a restart neither loses nor repeats answers.

Answers are stored with typed values but without the concept lookup; the
display and score are attached on read from the current definitions, so a
changed CodeSystem rescoring old answers needs no rebuild.  Trend
contributions (sums and counts per response, survey, month and domain) are
computed per batch with the definitions current at that batch; a batch that
changes or deletes definitions recomputes every contribution once.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, StringType, StructField, StructType, TimestampType)

from pxlake.operators import metrics as M
from pxlake.operators import responses as R
from pxlake.operators.current import DEFINITION_TYPES
from pxlake.operators.definitions import item_domains
from pxlake.operators.joins import MAX_BROADCAST_ROWS, keys_repeat
from pxlake.plans.sync import with_current
from pxlake.sources.store import store_from_frames

REGISTRY_SCHEMA = StructType([
    StructField("res_id", LongType()), StructField("res_type", StringType()),
    StructField("res_ver", LongType()), StructField("res_updated", TimestampType()),
    StructField("res_published", TimestampType()), StructField("res_deleted_at", TimestampType()),
    StructField("fhir_id", StringType())])
VERSION_SCHEMA = StructType([
    StructField("res_id", LongType()), StructField("res_ver", LongType()),
    StructField("res_encoding", StringType()), StructField("res_text_vc", StringType())])

REGISTRY_COLUMNS = [f.name for f in REGISTRY_SCHEMA.fields]
VERSION_COLUMNS = [f.name for f in VERSION_SCHEMA.fields]
# A registry row is identified by the resource, its update time and the version it names.
POINTER_KEY = ["res_id", "res_updated", "res_ver"]
TRACKED_TYPES = ("QuestionnaireResponse",) + tuple(DEFINITION_TYPES)

# Stored answer columns: the fact's columns that do not depend on definitions,
# plus what the score needs.
ANSWER_COLUMNS = ["res_id", "res_ver", "qr_id", "res_updated", "authored_ts", "questionnaire_ref",
                  "patient_ref", "encounter_ref", "clinician_ref", "item_linkid",
                  "answer_ordinal", "value_string", "value_integer", "value_decimal",
                  "value_boolean", "value_datetime", "value_date", "value_coding_system",
                  "value_code", "own_display", "answer_kind", "has_integer", "has_decimal",
                  "has_boolean", "answer_json"]


# ------------------------------------------------------------------ tables

def _table(spark: SparkSession, state_dir: str, name: str) -> DataFrame | None:
    """A state table, or None before its first partition is written."""
    path = f"{state_dir.rstrip('/')}/{name}"
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # the table's first batch has not been written yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _write_batch(df: DataFrame, state_dir: str, name: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch_id`` of table ``name``, replacing a replayed one."""
    # Written straight into its folder: a write split by column would first sort the rows by it.
    df.write.mode("overwrite").parquet(f"{state_dir.rstrip('/')}/{name}/batch_id={batch_id}")


def live_pointers(pointers: DataFrame) -> DataFrame:
    """POINTER_KEY of each resource's newest registry row, when it is not deleted.

    Newest is the greatest (res_updated, res_ver); a partial max aggregate
    reduces repeated rows before the shuffle.
    """
    newest = (pointers.groupBy("res_id")
              .agg(F.max(F.struct("res_updated", "res_ver", "res_deleted_at")).alias("p")))
    return (newest.filter(F.col("p.res_deleted_at").isNull())
            .select("res_id", "p.res_updated", "p.res_ver"))


def current_rows(rows: DataFrame, heads: DataFrame, pointers: DataFrame) -> DataFrame:
    """Rows of the newest batch holding each resource's live image.

    ``heads`` lists (POINTER_KEY, batch_id) for every image a batch handled,
    with or without rows, so a newer image with no rows hides older ones.
    """
    chosen = (heads.join(live_pointers(pointers), POINTER_KEY, "left_semi")
              .groupBy(*POINTER_KEY).agg(F.max("batch_id").alias("batch_id")))
    return rows.join(chosen, POINTER_KEY + ["batch_id"], "left_semi")


def _current_definitions(spark: SparkSession, state_dir: str):
    """Store of the current survey definitions (few rows), or None without any."""
    defs = _table(spark, state_dir, "definitions")
    pointers = _table(spark, state_dir, "pointers")
    if defs is None or pointers is None:
        return None
    cur = current_rows(defs, defs.select(*POINTER_KEY, "batch_id"), pointers)
    return store_from_frames(spark, hfj_resource=cur.select(*REGISTRY_COLUMNS),
                             hfj_res_ver=cur.select(*VERSION_COLUMNS))


def _concepts(spark: SparkSession, defs) -> DataFrame:
    if defs is None:
        return spark.createDataFrame(
            [], "_cs_system string, _cs_code string, _cs_display string, "
                "_cs_ordinal decimal(38,10)")
    return R.concept_lookup(defs)


def _domains(spark: SparkSession, defs) -> DataFrame:
    if defs is None:
        return spark.createDataFrame([], "questionnaire_url string, link_id string, "
                                         "domain_code string")
    return item_domains(defs)


def score_stored(answers: DataFrame, concepts: DataFrame) -> DataFrame:
    """Stored answers -> fact rows: concept display and score attached."""
    joined = answers.join(concepts, (answers["value_coding_system"] == concepts["_cs_system"])
                          & (answers["value_code"] == concepts["_cs_code"]), "left")
    score = R.score_from_keys(F.col("_cs_ordinal"), F.col("value_integer"),
                              F.col("value_decimal"), F.col("value_boolean"),
                              F.col("has_integer"), F.col("has_decimal"), F.col("has_boolean"))
    return (joined.withColumn("value_display", F.coalesce(F.col("own_display"),
                                                          F.col("_cs_display")))
            .withColumn("numeric_value", score))


def _stored_answers(images: DataFrame) -> DataFrame:
    """Answers of response images with typed values and their answer number."""
    # An image holds its body, so nothing is joined, and being one row per registry row it numbers its own answers.
    current = (images.filter(F.col("res_deleted_at").isNull())
               .withColumnsRenamed({"fhir_id": "logical_id", "res_text_vc": "res_jsonb"}))
    a = R.response_answers(R.responses(with_current(store_from_frames(images.sparkSession), current), False))
    ans = F.col("ans")
    typed = R.typed_values(ans)
    keys = R.score_keys(ans)
    return (a.select("*", *[c.alias(n) for n, c in typed.items()],
                     *[c.alias(n) for n, c in keys.items()],
                     R.answer_kind(ans).alias("answer_kind"),
                     F.to_json(ans).alias("answer_json"))
            .select(*ANSWER_COLUMNS))


def _contributions(fact: DataFrame, domains: DataFrame) -> DataFrame:
    scored = M.scored_answers(fact, domains)
    return (scored.groupBy(*POINTER_KEY, "questionnaire_url", "month", "domain_code")
            .agg(F.sum("numeric_value").alias("_sum"), F.count("*").alias("_n")))


# ------------------------------------------------------------ batch handler

class FactMaintainer:
    """foreachBatch handler: append the batch's partitions of every state table."""

    def __init__(self, state_dir: str, with_trend: bool = False):
        self.state_dir = state_dir.rstrip("/")
        self.with_trend = with_trend

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch runs the stateful join once; later steps read the written rows.
        # The folder is reused, and a replayed batch rewrites it.
        staged = f"{self.state_dir}/staging/batch"
        batch.write.mode("overwrite").parquet(staged)
        batch = spark.read.parquet(staged)
        pointers = batch.filter(F.col("kind") == "pointer").select(*REGISTRY_COLUMNS)
        with_bodies(batch.filter(F.col("kind") == "image")).write.mode("overwrite").parquet(f"{self.state_dir}/staging/images")
        images = spark.read.parquet(f"{self.state_dir}/staging/images")
        _write_batch(pointers, self.state_dir, "pointers", batch_id)
        defs = images.filter(F.col("res_type").isin(list(DEFINITION_TYPES)))
        _write_batch(defs, self.state_dir, "definitions", batch_id)
        responses = images.filter(F.col("res_type") == "QuestionnaireResponse")
        _write_batch(_stored_answers(responses), self.state_dir, "answers", batch_id)
        _write_batch(responses.select(*POINTER_KEY), self.state_dir, "heads", batch_id)
        if not self.with_trend:
            return
        definitions = _current_definitions(spark, self.state_dir)
        concepts, domains = _concepts(spark, definitions), _domains(spark, definitions)
        # A deleted definition, or one whose pointer moves, brings no new body.
        moved = pointers.filter(F.col("res_type").isin(list(DEFINITION_TYPES))).select("res_id")
        if defs.select("res_id").unionByName(moved).limit(1).count() == 0:
            # Only this batch's responses need contributions.
            stored = _table(spark, self.state_dir, "answers")
            if stored is None:
                return
            fact = score_stored(stored.filter(F.col("batch_id") == batch_id), concepts)
            considered = responses.select(*POINTER_KEY)
        else:
            # Definitions changed: every current response is scored afresh.
            heads = _table(spark, self.state_dir, "heads")
            if heads is None:
                return
            fact = score_stored(maintained_answers(spark, self.state_dir), concepts)
            considered = (heads.join(live_pointers(spark.read.parquet(
                f"{self.state_dir}/pointers")), POINTER_KEY, "left_semi")
                .select(*POINTER_KEY).distinct())
        _write_batch(_contributions(fact, domains), self.state_dir, "contributions", batch_id)
        _write_batch(considered, self.state_dir, "contribution_heads", batch_id)


def _source(spark: SparkSession, folder: str, schema: StructType, glob: str,
            max_files: int | None):
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _null(name: str, dtype: str) -> Column:
    return F.lit(None).cast(dtype).alias(name)


def maintenance_events(registry: DataFrame, versions: DataFrame) -> DataFrame:
    """Pointer rows (every registry row) and images (registry rows with the file that holds their body)."""
    usable = (versions.select("res_id", "res_ver", "res_encoding", "res_text_vc", F.col("_metadata.file_path").alias("body_file"))
              .filter((F.col("res_encoding") == "JSON") & F.col("res_text_vc").isNotNull())
              .select("res_id", "res_ver", "body_file"))
    tracked = registry.filter(F.col("res_type").isin(list(TRACKED_TYPES)))
    images = (tracked.join(usable, ["res_id", "res_ver"], "inner")
              .select(F.lit("image").alias("kind"), *REGISTRY_COLUMNS, "body_file"))
    pointers = registry.select(F.lit("pointer").alias("kind"), *REGISTRY_COLUMNS, _null("body_file", "string"))
    return images.unionByName(pointers)


def with_bodies(images: DataFrame) -> DataFrame:
    """Images with res_encoding and res_text_vc, read from the files they name; one row per registry row.

    The driver sees the names of these files only, as it did when the stream listed them.
    """
    spark = images.sparkSession
    files = [unquote(r[0]) for r in images.select("body_file").distinct().collect()]
    reader = spark.read.schema(VERSION_SCHEMA)
    bodies = reader.parquet(*files) if files else spark.createDataFrame([], VERSION_SCHEMA)
    rows = images.select(*REGISTRY_COLUMNS).dropDuplicates(POINTER_KEY)
    n, lo, hi = rows.agg(F.count("*"), F.min("res_id"), F.max("res_id")).first()
    bodies = bodies.filter(F.col("res_id").between(lo, hi) if n else F.lit(False))
    copies = keys_repeat(bodies.select("res_id", "res_ver"))
    # The narrow registry rows are hashed in either case; bodies are not sorted.
    found = (rows.hint("broadcast" if n <= MAX_BROADCAST_ROWS else "shuffle_hash")
             .join(bodies.filter((F.col("res_encoding") == "JSON") & F.col("res_text_vc").isNotNull()), ["res_id", "res_ver"])
             .select(*REGISTRY_COLUMNS, "res_encoding", "res_text_vc"))
    return found.dropDuplicates(POINTER_KEY) if copies else found


def start_maintenance(spark: SparkSession, registry_dir: str, versions_dir: str,
                      state_dir: str, checkpoint: str, with_trend: bool = False,
                      available_now: bool = True, max_files: int | None = None,
                      registry_glob: str = "*.parquet", versions_glob: str = "*.parquet"):
    """Start the streaming query over two folders of Parquet files that keep receiving
    new files; with ``available_now`` it stops when the current input is drained."""
    registry = _source(spark, registry_dir, REGISTRY_SCHEMA, registry_glob, max_files)
    versions = _source(spark, versions_dir, VERSION_SCHEMA, versions_glob, max_files)
    handler = FactMaintainer(state_dir, with_trend)
    writer = (maintenance_events(registry, versions).writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


# ------------------------------------------------------------------ readers

def maintained_answers(spark: SparkSession, state_dir: str) -> DataFrame:
    """Stored answers of every response's live image."""
    answers = _table(spark, state_dir, "answers")
    heads = _table(spark, state_dir, "heads")
    pointers = _table(spark, state_dir, "pointers")
    if answers is None or heads is None or pointers is None:
        no_images = spark.createDataFrame([], StructType(REGISTRY_SCHEMA.fields
                                                         + VERSION_SCHEMA.fields[2:]))
        return _stored_answers(no_images)
    return current_rows(answers, heads, pointers)


def maintained_fact(spark: SparkSession, state_dir: str) -> DataFrame:
    """The answer fact as the stream has built it so far."""
    concepts = _concepts(spark, _current_definitions(spark, state_dir))
    return score_stored(maintained_answers(spark, state_dir), concepts).select(*R.FACT_COLUMNS)


def maintained_trend(spark: SparkSession, state_dir: str) -> DataFrame:
    """Mean score and answer count per survey, month and domain from the contributions."""
    contrib = _table(spark, state_dir, "contributions")
    heads = _table(spark, state_dir, "contribution_heads")
    pointers = _table(spark, state_dir, "pointers")
    if contrib is None or heads is None or pointers is None:
        return spark.createDataFrame([], "questionnaire_url string, month string, "
                                         "domain_code string, score double, n bigint")
    return (current_rows(contrib, heads, pointers)
            .groupBy("questionnaire_url", "month", "domain_code")
            .agg((F.sum("_sum") / F.sum("_n")).cast("double").alias("score"),
                 F.sum("_n").cast("long").alias("n")))
