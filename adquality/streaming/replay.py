"""Running streaming jobs over finished tables, with restarts from checkpoints.

A live job never sees the end of its input, so its last event-time windows
would stay open forever on a finite replay. Each replayed input is therefore
the union of the data and a small *control* folder. The first run processes
every available file (``availableNow``) and stops; closing then writes one
far-future sentinel event per input into the control folders and runs the same
queries again from their checkpoints. The sentinel moves the watermark past
every real window, so they close and are emitted once; the sentinel's own rows
are removed when outputs are read. The second run is a real restart from the
checkpoints. When the whole input fits one micro-batch, the sentinels are
staged first and one run does both.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from adquality.session import make_folder, run_folder, session_settings
from adquality.streaming.sources import file_stream

# Reserved values of the end-of-input sentinel: a uid no client sends and a time
# far beyond any real window.
SENTINEL_UID = "\u0000end-of-replay"
SENTINEL_SECONDS = 4102444800


@dataclass
class Output:
    name: str
    frame: DataFrame
    fmt: str = "parquet"
    partition_by: list[str] = field(default_factory=list)
    mode: str = "append"
    options: dict[str, str] = field(default_factory=dict)
    each: Callable[[DataFrame, int], None] | None = None


class Replay:
    """Streams finished tables through a job's streaming queries."""

    def __init__(self, spark: SparkSession, job: str, max_files_per_trigger: int | None = None,
                 state_partitions: int | None = None, settings: dict[str, str] | None = None):
        """``state_partitions`` fixes the shuffle and state-store partitions of the queries
        (recorded in their checkpoints); by default, the cluster's parallelism. Queries
        start under further ``settings`` of the session."""
        self.spark = spark
        partitions = state_partitions or spark.sparkContext.defaultParallelism
        self.settings = {"spark.sql.shuffle.partitions": str(partitions), **(settings or {})}
        self.base = run_folder(spark, job)
        self.run_id = os.path.basename(self.base.rstrip("/"))[:12]
        self.max_files = max_files_per_trigger
        self._controls: dict[str, tuple[str, Callable[[], DataFrame]]] = {}
        self._outputs: list[Output] = []

    def path(self, *parts: str) -> str:
        return "/".join([self.base.rstrip("/"), *parts])

    def source(self, name: str, path: str, schema: StructType, sentinel: Callable[[], DataFrame] | None = None,
               only: Column | None = None) -> DataFrame:
        """The stream of the table at ``path`` where ``only`` holds, plus the control folder of ``name``."""
        data = file_stream(self.spark, path, schema, self.max_files)
        if only is not None:
            data = data.where(only)
        if sentinel is None:
            return data
        return data.unionByName(self.end_of_input(name, schema, sentinel))

    def end_of_input(self, name: str, schema: StructType, sentinel: Callable[[], DataFrame]) -> DataFrame:
        """The control folder of ``name`` as a stream, which delivers ``sentinel`` after the data."""
        control = self.path("control", name)
        make_folder(self.spark, control)
        self._controls[name] = (control, sentinel)
        return self.spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(control)

    def output(self, name: str, frame: DataFrame, fmt: str = "parquet", partition_by=(), mode: str = "append",
               **options: str) -> None:
        self._outputs.append(Output(name, frame, fmt, list(partition_by), mode, dict(options)))

    def each_batch(self, name: str, frame: DataFrame, write: Callable[[DataFrame, int], None]) -> None:
        """An output that ``write`` makes of each micro-batch and its number."""
        self._outputs.append(Output(name, frame, each=write))

    def _start(self, out: Output) -> StreamingQuery:
        writer = (
            out.frame.writeStream.queryName(self.query_name(out.name))
            .option("checkpointLocation", self.path("checkpoints", out.name))
            .outputMode(out.mode)
            .trigger(availableNow=True)
        )
        if out.each is not None:
            writer = writer.foreachBatch(out.each)
        else:
            writer = writer.format(out.fmt).option("path", self.path("out", out.name))
        for key, value in out.options.items():
            writer = writer.option(key, value)
        if out.partition_by:
            writer = writer.partitionBy(*out.partition_by)
        # A query copies the session's settings when it starts, so the caller's
        # values are restored right after.
        with session_settings(self.spark, self.settings):
            return writer.start()

    def query_name(self, output: str) -> str:
        return f"{output}_{self.run_id}"

    def run(self) -> list[dict]:
        """Runs every output query until the available input is processed; returns their progress."""
        queries = [self._start(out) for out in self._outputs]
        progress = []
        for q in queries:
            q.awaitTermination()
            progress.extend(q.recentProgress)
        return progress

    def stage_sentinels(self) -> None:
        for name, (control, sentinel) in self._controls.items():
            sentinel().write.mode("errorifexists").parquet(f"{control}/sentinel")

    def close(self) -> list[dict]:
        """Writes the sentinels and restarts every query from its checkpoint."""
        self.stage_sentinels()
        return self.run()

    def replay(self, restart: bool | None = None) -> list[dict]:
        """Streams the tables to the end and closes every window.

        Without a per-trigger file limit the first micro-batch takes every
        available file, so the sentinels can be staged before the only run:
        the batch after it closes the windows. With a limit, or when
        ``restart`` is set, the tables are streamed first and the sentinels
        follow in a second run restarted from the checkpoints.
        """
        if restart is None:
            restart = self.max_files is not None
        if restart:
            return self.run() + self.close()
        self.stage_sentinels()
        return self.run()

    def read(self, name: str, fmt: str = "parquet", schema: StructType | None = None, **options: str) -> DataFrame:
        """An output as a batch frame, without sentinel rows."""
        reader = self.spark.read.options(**options)
        if schema is None and fmt == "parquet":
            # Without rows, an output may have no file to take the columns from.
            schema = next((out.frame.schema for out in self._outputs if out.name == name and out.each is None), None)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.format(fmt).load(self.path("out", name))
        if "uid" in df.columns:
            df = df.where(F.col("uid").isNull() | (F.col("uid") != SENTINEL_UID))
        return df


def event_sentinel(spark: SparkSession, schema: StructType, event_type: str) -> Callable[[], DataFrame]:
    """A sentinel capture row: reserved uid, far-future timestamp, non-address ip text."""
    def make() -> DataFrame:
        row = {"seq": -1, "eventType": event_type, "uid": SENTINEL_UID, "timestamp": SENTINEL_SECONDS,
               "ip": "sentinel", "impressionId": "sentinel"}
        return spark.createDataFrame([tuple(row[f.name] for f in schema.fields)], schema)
    return make
