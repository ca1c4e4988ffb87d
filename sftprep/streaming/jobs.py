"""Streaming jobs.  Each returns its started query; ``finish`` waits for it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sftprep.functions.tokens import ByteVocab
from sftprep.operators import generations as gen
from sftprep.operators import prepare, splits, stats
from sftprep.schema import OUTPUT_COLUMNS, SPLITS
from sftprep.sources import records as rec

PREPARED_COLUMNS = (
    "record_id", "instruction", "input", "output", "instruction_len", "input_len", "output_len", "text",
)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def append_to_files(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                    processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder; the file sink's log makes it exactly-once."""
    writer = df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer.outputMode("append"), available_now, processing_time).start()


def replace_table_each_batch(df: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                             processing_time: str | None = None) -> StreamingQuery:
    """Keep an aggregate's running result in checkpointed state; rewrite ``table`` after every batch.

    In complete mode every batch emits the whole result, so replaying a
    batch after a failure rewrites the same table.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    writer = df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, available_now, processing_time).start()


def finish(*queries: StreamingQuery) -> None:
    """Wait for queries started with an available-now trigger to use up their input."""
    for q in queries:
        q.awaitTermination()


def prepare_records_stream(records: DataFrame) -> DataFrame:
    """Prepared examples of a record stream; row-wise, so batching does not matter."""
    return prepare.prepare_records(records).select(*PREPARED_COLUMNS)


def prepared_records_from_files(files: DataFrame) -> DataFrame:
    """Prepared examples of the records in a stream of landed files."""
    return prepare.prepare_records(rec.records_from_files(files))


def stream_prepare_records(records: DataFrame, sink: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Prepared examples of a record stream appended to a Parquet sink, exactly once."""
    return append_to_files(prepare_records_stream(records), sink, checkpoint, **trigger)


def stream_prepare_once(records: DataFrame, sink: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Prepared examples of a source that delivers records repeatedly, each appended once.

    The ids seen so far are kept in checkpointed state without expiry, so a copy
    is recognised however late it comes.  For many millions of ids, set the
    session's state store to RocksDB, which keeps them on disk.
    """
    return append_to_files(prepare_records_stream(records).dropDuplicates(["record_id"]), sink, checkpoint, **trigger)


def stream_length_histogram(records: DataFrame, table: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Running instruction-length histogram of the prepared examples."""
    prepared = prepare.prepare_records(records)
    counts = prepared.groupBy(stats.bucket_of("instruction_len").alias("bucket")).count()
    return replace_table_each_batch(counts, table, checkpoint, **trigger)


def stream_decode_generations(generations: DataFrame, vocab: ByteVocab, sink: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Decoded completions of a generations stream appended to a Parquet sink."""
    decoded = gen.decode_generations(generations, vocab).select(
        "generation_id", "record_id", "model", "n_new_tokens", "response"
    )
    return append_to_files(decoded, sink, checkpoint, **trigger)


def stream_ingest_record_files(files: DataFrame, sink: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Records of landed files appended to ``sink``; the source log checkpoints which files are done."""
    return append_to_files(rec.records_from_files(files), sink, checkpoint, **trigger)


def stream_stage_counts(files: DataFrame, table: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Running loaded / cleaned / filtered totals over landed files."""
    flags = prepare.stage_flags(rec.records_from_files(files))
    totals = flags.agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if("cleaned").alias("cleaned"),
        F.count_if("kept").alias("filtered"),
    )
    return replace_table_each_batch(totals, table, checkpoint, **trigger)


def read_stage_counts(spark: SparkSession, table: str) -> DataFrame:
    """The running stage totals table as one row per stage."""
    return prepare.unpivot_stages(spark.read.parquet(table))


def stream_prepare_dataset(files: DataFrame, output: str, checkpoint: str, names=SPLITS, **trigger) -> list[StreamingQuery]:
    """Prepared examples of landed files, appended to ``<output>/<split>`` by content hash.

    The content-hash split depends on the row alone, so each split's
    stream is a filter of the same prepared stream; one exactly-once file
    sink per split keeps the plain ``<output>/<split>`` layout, and each
    keeps its own checkpoint of the files it has read.
    """
    assigned = splits.assign_splits_content_hash(prepared_records_from_files(files))
    output = output.rstrip("/")
    return [
        append_to_files(
            assigned.where(F.col("split") == F.lit(name)).select(*OUTPUT_COLUMNS),
            f"{output}/{name}",
            f"{checkpoint.rstrip('/')}/{name}",
            **trigger,
        )
        for name in names
    ]
