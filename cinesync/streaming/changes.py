"""Structured Streaming jobs over the change stream.

Every job reads the change log as a file stream and keeps a checkpoint, so a stopped run
resumes after its last committed micro-batch. Repeated deliveries are removed by
streaming deduplication on change_id before any work. Totals live in the state store. Documents are
rebuilt inside ``foreachBatch``: each micro-batch is a plain DataFrame there, so the
small batch of records is broadcast (behind a counted bound) against the large link
tables and adaptive execution handles what remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from cinesync import schemas
from cinesync.operators import change_log, documents
from cinesync.plans.common import complete, materialise, work_dir
from cinesync.plans.documents import document_table
from cinesync.session import shared_dir
from cinesync.sources.catalogue import read_catalogue, table_path
from cinesync.sources.tables import path_exists

TRIGGER_SECONDS = 10
LATE = "change_id long, entity string, id string, updated_at timestamp, logged_at timestamp, mark_at_arrival timestamp"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory())


def change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change log at ``path`` (a folder of parquet files, or one file) as a stream."""
    reader = spark.readStream.schema(schemas.CHANGE_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def distinct_changes(stream: DataFrame, watermark: str | None = None) -> DataFrame:
    """Each change_id once. Without ``watermark`` the seen ids are kept exactly in the
    state store; with a delay on logged_at (identical for repeats) the state is bounded."""
    if watermark:
        return stream.withWatermark("logged_at", watermark).dropDuplicates(["change_id", "logged_at"])
    return stream.dropDuplicates(["change_id"])


def _run(writer, trigger_seconds: float | None) -> None:
    if trigger_seconds:
        writer.trigger(processingTime=f"{trigger_seconds} seconds").start().awaitTermination()
    else:
        writer.trigger(availableNow=True).start().awaitTermination()


def dedup_job(spark: SparkSession, log_path: str, folder: str, watermark: str | None = None,
              trigger_seconds: float | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Write each change once to ``folder``/changes; the file sink is exactly-once."""
    deduped = distinct_changes(change_stream(spark, log_path, max_files_per_trigger), watermark)
    writer = deduped.writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", f"{folder}/_checkpoint_dedup").option("path", f"{folder}/changes")
    _run(writer, trigger_seconds)
    return spark.read.schema(schemas.CHANGE_LOG).parquet(f"{folder}/changes")


HIGH_WATER = StructType([StructField("entity", StringType()), StructField("high_water", TimestampType()),
                         StructField("changes", LongType())])


def high_water_job(spark: SparkSession, log_path: str, folder: str, watermark: str | None = None,
                   trigger_seconds: float | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per entity: newest change stamp and distinct changes, kept in streaming state."""
    changes = change_log.normalise(distinct_changes(change_stream(spark, log_path, max_files_per_trigger), watermark))
    totals = changes.groupBy("entity").agg(F.max("updated_at").alias("high_water"),
                                           F.count(F.lit(1)).cast("long").alias("changes"))
    out = f"{folder}/high_water"

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete mode: each batch holds the whole (three-row) result, so a replay rewrites it.
        batch.write.mode("overwrite").parquet(out)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish) \
        .option("checkpointLocation", f"{folder}/_checkpoint_high_water")
    _run(writer, trigger_seconds)
    if not path_exists(spark, out):
        return spark.createDataFrame([], HIGH_WATER)
    return spark.read.schema(HIGH_WATER).parquet(out)


AFFECTED = StructType([StructField("id", StringType()), StructField("latest_change", TimestampType()),
                       StructField("changes", LongType())])


def affected_films_job(spark: SparkSession, root: str, log_path: str, folder: str,
                       watermark: str | None = None, trigger_seconds: float | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Per film: newest touching change stamp and the number of distinct touching changes.

    Each batch first sums up the new changes of every row and then follows its links once, so many changes
    of a genre cost no more than one. What it adds to the films goes to a folder of its own, which a
    replay replaces; the sums over all batches are the result. Links are those that the catalogue
    holds when the job starts.
    """
    links = materialise(spark, change_log.film_links(read_catalogue(spark, root)), f"{folder}/links")
    out = f"{folder}/affected"

    def add(batch: DataFrame, batch_id: int) -> None:
        # Read back, so that adaptive execution, which streams lack, splits the links of a common genre.
        changed = materialise(spark, change_log.summed_changes(batch), f"{folder}/changed")
        touched = links.join(changed, ["entity", "id"]).groupBy("film_id").agg(F.max("updated_at").alias("latest_change"), F.sum("changes").alias("changes"))
        touched.withColumnRenamed("film_id", "id").write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    changes = change_log.normalise(distinct_changes(change_stream(spark, log_path, max_files_per_trigger), watermark))
    writer = changes.writeStream.foreachBatch(add).option("checkpointLocation", f"{folder}/_checkpoint_affected")
    _run(writer, trigger_seconds)
    if not path_exists(spark, out):
        return spark.createDataFrame([], AFFECTED)
    added = spark.read.schema(AFFECTED).parquet(out)
    return added.groupBy("id").agg(F.max("latest_change").alias("latest_change"), F.sum("changes").alias("changes"))


def continuous_sync_job(spark: SparkSession, root: str, log_path: str, folder: str,
                        trigger_seconds: float | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep documents current: each batch rebuilds the documents of the films its records
    touch and writes them as a cycle of the document table (a replay replaces it). The catalogue under ``root``
    is read anew in every batch, so films added while the stream runs get their documents."""
    docs = document_table(spark, folder)
    docs.create_if_absent()

    def rebuild(batch: DataFrame, batch_id: int) -> None:
        cat = read_catalogue(spark, root)
        changed = change_log.changed_entities(batch).persist()
        ids = change_log.touched_films(changed, cat, small_side=True).select(F.col("film_id").alias("id")).distinct()
        docs.write(documents.build_documents(cat, ids), batch_id + 1)
        changed.unpersist()

    stream = change_stream(spark, log_path, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(rebuild).option("checkpointLocation", f"{folder}/_checkpoint_sync")
    _run(writer, trigger_seconds)
    return docs.read()


# ---------------------------------------------------------------- jobs over a table folder


def streaming_change_dedup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each change of the change log once, written by a checkpointed stream."""
    return dedup_job(spark, table_path(root, "change_log"), work_dir(spark, out, "streaming_change_dedup"))


def streaming_high_water(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Newest change stamp and distinct change count per entity, from the stream."""
    return high_water_job(spark, table_path(root, "change_log"), work_dir(spark, out, "streaming_high_water"))


def streaming_affected_films(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per film, the newest touching change and how many changes touched it."""
    return affected_films_job(spark, root, table_path(root, "change_log"),
                              work_dir(spark, out, "streaming_affected_films"))


def continuous_sync(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Documents of every film the change stream touches, kept current by micro-batches."""
    return continuous_sync_job(spark, root, table_path(root, "change_log"),
                               work_dir(spark, out, "continuous_sync"))


def late_changes_job(spark: SparkSession, log_paths: list[str], folder: str) -> DataFrame:
    """Late changes of one or more logs, streamed one after the other.

    Every micro-batch stores the changes it counted, the marks it reached and the late rows in
    folders of its own, and starts from those of the batches before it. A replayed batch
    writes the same folders again, and a restart goes on after the last one.
    """
    shared_dir(spark)
    state = {"counted": "change_id long", "marks": "entity string, mark timestamp", "late": LATE}

    def stored(kind: str, before: str | None = None) -> DataFrame:
        if not path_exists(spark, f"{folder}/{kind}"):
            return spark.createDataFrame([], state[kind])
        rows = spark.read.schema(f"{state[kind]}, batch string").parquet(f"{folder}/{kind}")
        return (rows.where(F.col("batch") < before) if before else rows).drop("batch")

    for number, path in enumerate(log_paths):
        def audit(batch: DataFrame, batch_id: int, number: int = number) -> None:
            name = f"log{number:04d}-{batch_id:09d}"
            fresh = change_log.normalise(batch).dropDuplicates(["change_id"]).join(stored("counted", name), "change_id", "left_anti")
            records = fresh.select(schemas.CHANGE_LOG.names).persist()
            # One mark per entity, three at most.
            start = {r.entity: r.mark for r in stored("marks", name).groupBy("entity").agg(F.max("mark").alias("mark")).collect()}
            results = {"late": change_log.late_changes(records, start), "counted": records.select("change_id"),
                       "marks": records.groupBy("entity").agg(F.max("updated_at").alias("mark")).where("mark is not null")}
            for kind, rows in results.items():
                rows.write.mode("overwrite").parquet(f"{folder}/{kind}/batch={name}")
            records.unpersist()

        writer = change_stream(spark, path).writeStream.foreachBatch(audit)
        _run(writer.option("checkpointLocation", f"{folder}/_checkpoint_late/{number}"), None)
    return stored("late")


def late_change_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Changes a polling sync would miss, each with the mark reached when it arrived."""
    return late_changes_job(spark, [table_path(root, "change_log")], work_dir(spark, out, "late_change_audit"))


def streaming_late_change_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The same over a log that arrives as three tables, each at least one micro-batch."""
    return late_changes_job(spark, [table_path(root, f"change_log_{n}") for n in (1, 2, 3)],
                            work_dir(spark, out, "streaming_late_change_audit"))


def approx_affected_films(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct films the change log forces to be rebuilt, per entity and overall."""
    from cinesync.sources.catalogue import read_table

    touched = change_log.touched_films(change_log.changed_entities(read_table(spark, root, "change_log")), read_catalogue(spark, root))
    estimate = F.approx_count_distinct("film_id", 0.01).cast("double").alias("films_estimate")
    counts = touched.groupBy("entity").agg(estimate).unionByName(touched.agg(estimate).withColumn("entity", F.lit("all")))
    return complete(counts, "entity", [*change_log.ENTITIES, "all"])
