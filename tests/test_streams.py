"""Streams survive stops and restarts and end equal to the batch result."""

import os

from pyspark.sql import functions as F

from commerce_lake.operators import funnel
from commerce_lake.plans import changes as change_plans
from commerce_lake.plans.lake import Lake
from commerce_lake.sources import changes as cdc
from commerce_lake.sources.tables import read_table, schema_of
from commerce_lake.streaming import changes as change_stream
from commerce_lake.streaming import funnel as funnel_stream
from tests.compare import normalize


def land_in_chunks(df, landing, column, chunks, start=0, stop=None):
    """Write rows as consecutive chunk folders ordered by ``column``."""
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    step = (hi - lo) // chunks + 1
    for i in range(chunks)[start:stop]:
        part = df.filter((F.col(column) >= lo + i * step) & (F.col(column) < lo + (i + 1) * step))
        part.coalesce(1).write.parquet(os.path.join(landing, f"chunk_{i:04d}"))


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_funnel_stream_equals_batch(spark, odd_root, scratch_dir):
    records = read_table(spark, odd_root, "click_records")
    landing = os.path.join(scratch_dir, "landing")
    state_root = os.path.join(scratch_dir, "state")
    checkpoint = os.path.join(scratch_dir, "checkpoint")

    def stream():
        source = (
            spark.readStream.schema(schema_of("click_records"))
            .option("maxFilesPerTrigger", 1)
            .parquet(os.path.join(landing, "chunk_*"))
        )
        return funnel_stream.start_funnel_stream(source, state_root, checkpoint, snapshot_every=2)

    land_in_chunks(records, landing, "record_offset", 5, 0, 2)
    run(stream())
    land_in_chunks(records, landing, "record_offset", 5, 2, None)
    run(stream())  # restart from the checkpoint
    run(stream())  # nothing new: no change
    got = funnel_stream.current_funnel(spark, state_root).collect()
    want = funnel.daily_funnel(Lake(spark, odd_root).events).collect()
    assert normalize(got) == normalize(want)
    assert len(want) > 0
    # five batches with a snapshot every second one: the last publication
    # (after batch 3) holds all but the last chunk, never more than the total
    published = funnel_stream.published_funnel(spark, state_root).collect()
    assert 0 < sum(r.sessions for r in published) <= sum(r.sessions for r in want)


def test_change_stream_equals_batch_with_replays(spark, odd_root, scratch_dir):
    records = read_table(spark, odd_root, "change_records")
    landing = os.path.join(scratch_dir, "landing")
    state_root = os.path.join(scratch_dir, "state")
    checkpoint = os.path.join(scratch_dir, "checkpoint")

    def stream():
        source = (
            spark.readStream.schema(schema_of("change_records"))
            .option("maxFilesPerTrigger", 1)
            .parquet(os.path.join(landing, "chunk_*"))
        )
        return change_stream.start_change_stream(
            source, cdc.ORDERS, state_root, checkpoint, snapshot_every=2
        )

    land_in_chunks(records, landing, "record_offset", 4, 0, 2)
    run(stream())
    land_in_chunks(records, landing, "record_offset", 4, 2, None)
    # a replay of the whole first half, delivered again after newer changes
    records.filter(F.col("record_offset") < records.agg(F.avg("record_offset")).first()[0]).coalesce(
        1
    ).write.parquet(os.path.join(landing, "chunk_9999"))
    run(stream())
    got = change_stream.current_table(spark, state_root, cdc.ORDERS).collect()
    want = change_plans.order_change_apply(spark, odd_root).collect()
    assert normalize(got) == normalize(want)
    assert len(want) > 0


def test_event_files_are_ingested_once(spark, odd_root, scratch_dir):
    from commerce_lake.sources import clickstream
    from commerce_lake.streaming import events as event_stream

    records = read_table(spark, odd_root, "click_records")
    values = [r.record_value for r in records.orderBy("record_offset").collect()]
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    bronze = os.path.join(scratch_dir, "bronze")
    quarantine = os.path.join(scratch_dir, "quarantine")
    checkpoint = os.path.join(scratch_dir, "checkpoint")

    def land(i, chunk):
        with open(os.path.join(landing, f"events_{i:03d}.jsonl"), "w") as f:
            f.write("\n".join(v.replace("\n", " ") for v in chunk) + "\n")

    def stream():
        source = event_stream.read_event_files(spark, landing)
        return event_stream.start_event_ingest(source, bronze, quarantine, checkpoint)

    half = len(values) // 2
    land(0, values[:half])
    run(stream())
    land(1, values[half:])
    run(stream())
    run(stream())
    landed = spark.read.parquet(bronze)
    want = clickstream.accepted_events(records)
    assert landed.count() == want.count()
    assert landed.select("event_id").distinct().count() == want.select("event_id").distinct().count()
    assert spark.read.parquet(quarantine).count() == clickstream.rejected_records(records).count()


def test_no_funnel_is_published_before_the_first_snapshot(spark, scratch_dir):
    from commerce_lake.streaming import funnel

    found = funnel.published_funnel(spark, scratch_dir)
    assert found.count() == 0 and found.columns[:2] == ["date", "sessions"]
