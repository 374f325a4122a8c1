"""Current tables maintained from a stream of change records.

Each micro-batch decodes the changes of one table, keeps the newest change
per key within the batch (delete markers included) and appends that as a
state layer. The current table folds all layers by log position, so replays
and out-of-order arrival change nothing and a delete can never be undone by
an older change arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from commerce_lake.sources import changes as cdc
from commerce_lake.streaming import state


def state_schema(table: cdc.ChangeTable) -> StructType:
    cols = ", ".join(f"{c} {t}" for c, t in table.columns)
    return StructType.fromDDL(f"_key string, last_lsn bigint, _op string, {cols}")


def _fold(rows: DataFrame) -> DataFrame:
    return cdc.apply_changes(None, rows)


def current_table(spark: SparkSession, root: str, table: cdc.ChangeTable) -> DataFrame:
    """The current table: newest snapshot plus later layers, folded by lsn."""
    return cdc.current_rows(state.read_state(spark, root, state_schema(table), _fold), table)


def start_change_stream(
    records: DataFrame,
    table: cdc.ChangeTable,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    snapshot_every: int = 10,
) -> StreamingQuery:
    """Start applying ``table``'s changes from a streaming DataFrame of change
    records; state layers go under ``root`` and progress to ``checkpoint``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        newest = cdc.apply_changes(None, cdc.decode_changes(batch, table))
        state.write_layer(newest, root, batch_id)
        state.maybe_snapshot(
            batch.sparkSession, root, state_schema(table), _fold, batch_id, snapshot_every
        )

    state.initialize(records.sparkSession, root, state_schema(table))
    writer = records.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
