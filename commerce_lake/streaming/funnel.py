"""Daily funnel kept up to date from a stream of clickstream records.

Each micro-batch decodes its records, folds them into per-session summaries
(earliest event, its traffic source, stage flags) and appends those partial
summaries as a state layer. Session summaries merge associatively, so a late
record that moves a session's first event to an earlier day, or adds a stage
to a past day, is folded in like any other; nothing is dropped for lateness.

A batch costs only its own records: it appends one layer. Every few batches
the folded session state is snapshotted and the funnel computed from that
snapshot is published as a new version next to the previous ones.
``current_funnel`` always folds everything committed so far, so it is exact
between publications too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from commerce_lake.operators import funnel
from commerce_lake.sources import clickstream
from commerce_lake.sources.versions import finished_versions
from commerce_lake.streaming import state


def summary_schema() -> StructType:
    return StructType.fromDDL(
        "session_id string, first_ts timestamp, first_offset bigint, traffic_source string, "
        + ", ".join(f"{flag} int" for flag in funnel.STAGE_FLAGS)
    )


def _paths(root: str) -> tuple[str, str]:
    root = root.rstrip("/")
    return f"{root}/sessions", f"{root}/funnel"


def current_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Merged session summaries over every committed micro-batch."""
    sessions, _ = _paths(root)
    return state.read_state(spark, sessions, summary_schema(), funnel.merge_summaries)


def current_funnel(spark: SparkSession, root: str) -> DataFrame:
    """The daily funnel over everything the stream has taken so far."""
    return funnel.funnel_from_summaries(current_sessions(spark, root))


def published_funnel(spark: SparkSession, root: str) -> DataFrame:
    """The newest published funnel version (as of the last snapshot; before it, no rows)."""
    _, funnel_root = _paths(root)
    finished = finished_versions(spark, funnel_root, "batch_id")
    if not finished:
        return funnel.funnel_from_summaries(spark.createDataFrame([], summary_schema()))
    return spark.read.parquet(state.layer_path(funnel_root, finished[-1]))


def _process(root: str, snapshot_every: int):
    sessions, funnel_root = _paths(root)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = clickstream.accepted_events(batch, funnel.event_columns())
        state.write_layer(funnel.session_summaries(events), sessions, batch_id)
        if state.maybe_snapshot(
            spark, sessions, summary_schema(), funnel.merge_summaries, batch_id, snapshot_every
        ):
            current_funnel(spark, root).write.mode("overwrite").parquet(
                state.layer_path(funnel_root, batch_id)
            )

    return process


def start_funnel_stream(
    records: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    snapshot_every: int = 10,
) -> StreamingQuery:
    """Start the funnel stream over a streaming DataFrame of click records.

    Progress (which records were taken) lives in ``checkpoint``; session state
    and funnel versions live under ``root``. A restart resumes after the last
    committed batch and a re-run batch rewrites only its own layer.
    """
    sessions, _ = _paths(root)
    state.initialize(records.sparkSession, sessions, summary_schema())
    writer = records.writeStream.foreachBatch(_process(root, snapshot_every)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
