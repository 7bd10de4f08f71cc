"""Micro-batch processing for file streams."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfcast.plans.inputs import InputTables
from shelfcast.sources.tables import stream_table
from shelfcast.workspace import get_shared_root


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: process the available files and stop, or poll indefinitely if ``poll_seconds`` > 0."""

    files_per_batch: int = 1000
    poll_seconds: int = 0


def for_each_batch(
    inputs: InputTables,
    table_name: str,
    out_dir: str,
    pace: TriggerConfig,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each micro-batch of new files and its batch ID, checkpointing to ``out_dir``."""
    get_shared_root(inputs.spark)
    stream_df = stream_table(
        inputs.spark, inputs.data_dir, table_name, pace.files_per_batch
    )
    trigger = (
        {"processingTime": f"{pace.poll_seconds} seconds"}
        if pace.poll_seconds
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{out_dir}/stream_progress"
    )
    writer.trigger(**trigger).start().awaitTermination()
