"""Read an input folder as a file stream and run micro-batch jobs over it."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sparekeep.sources.location import Location
from sparekeep.sources.scratch import scratch_scope
from sparekeep.sources.table import Table
from sparekeep.streaming.sinks import MergeOnReadTable


def read_file_stream(
    spark: SparkSession,
    folder: str | Location,
    schema: StructType,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files in `folder` and its subfolders."""
    Location(spark, str(folder)).require()
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch)
        .parquet(str(folder))
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that applies each micro-batch to the `output` table.

    The checkpoint is stored in that table's folder, so the two can't be separated by accident.
    """

    rows: DataFrame
    apply_batch: Callable[[DataFrame, int], None]
    output: Table | MergeOnReadTable

    def start(self, **trigger_options) -> StreamingQuery:
        """Start or resume the query with the given trigger, e.g. `processingTime="1 minute"`."""
        return (
            self.rows.writeStream.foreachBatch(self._apply_and_tidy)
            .option("checkpointLocation", (self.output.location / "checkpoint").uri)
            .trigger(**trigger_options)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _apply_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply_batch(batch, batch_id)
