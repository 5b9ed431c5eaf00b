"""Configuration and startup logic shared by all streaming jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from heritally import folders
from heritally.schemas import UPLOAD_FILE
from heritally.session import session_settings
from heritally.sinks.keyed_table import DEFAULT_BUCKETS
from heritally.sources.streams import watch_folder

# Matches the output of sinks that track batch ids. A new checkpoint would restart the ids at 0, and its
# batches would be mistaken for replays.
_BATCH_OUTPUT_GLOB = "/{batch_id=*,changes,_spark_metadata}"

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSettings:
    """Input, output and runtime settings for a streaming job.

    Each job uses its own subdirectory of ``output_dir`` and ``checkpoint_dir``, so several jobs can
    share the same settings. A restarted job resumes from its checkpoint.

    Attributes:
        input_format: ``csv`` or ``parquet``.
        reader_options: Options for the file source, such as ``maxBytesPerTrigger``.
        until_idle: Process the available files and then stop, using the ``availableNow`` trigger.
        state_partitions: Number of state partitions, fixed by the first run. Defaults to the
            session's number of shuffle partitions.
        state_on_disk: Store state in RocksDB, so that it can exceed executor memory. If false,
            the session's state store is used.
        buckets: Number of buckets for jobs that maintain a keyed table; fixed by the first run.
        preview_rows: Number of rows to print from each published leaderboard.
        conf: Additional Spark configuration that applies only to the stream.
    """

    input_dir: str
    output_dir: str
    checkpoint_dir: str
    input_format: str = "csv"
    reader_options: Mapping[str, str | bool | int] = field(default_factory=dict)
    until_idle: bool = False
    state_partitions: int | None = None
    state_on_disk: bool = True
    buckets: int = DEFAULT_BUCKETS
    preview_rows: int = 20
    conf: Mapping[str, str] = field(default_factory=dict)

    def watch(self, spark: SparkSession, schema: StructType = UPLOAD_FILE) -> DataFrame:
        """Read the input directory as a stream, using the upload file schema by default."""
        return watch_folder(
            spark, self.input_dir, schema, self.input_format, **self.reader_options
        )

    def output(self, job: str) -> str:
        """Return the job's output directory."""
        return f"{self.output_dir}/{job}"

    def checkpoint(self, job: str) -> str:
        """Return the job's checkpoint directory."""
        return f"{self.checkpoint_dir}/{job}"

    def start(
        self,
        spark: SparkSession,
        job: str,
        writer: DataStreamWriter,
        required_conf: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start the job's streaming query. ``required_conf`` holds the Spark configuration the job relies on."""
        if not folders.glob_paths(spark, self.checkpoint(job)) and folders.glob_paths(
            spark, self.output(job) + _BATCH_OUTPUT_GLOB
        ):
            raise RuntimeError(
                f"{self.output(job)} holds the batches of an earlier job; resume from its checkpoint"
            )
        overrides = dict(required_conf or {})
        if self.state_on_disk:
            overrides |= _ROCKSDB_STATE_STORE_CONF
        if self.state_partitions:
            overrides["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        if self.until_idle:
            writer = writer.trigger(availableNow=True)
        # A streaming query copies the session configuration when it starts.
        with session_settings(spark, {**overrides, **self.conf}):
            return writer.option("checkpointLocation", self.checkpoint(job)).start()
