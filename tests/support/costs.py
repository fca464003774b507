"""Collect Spark input and shuffle metrics for a code block from a dedicated event log."""

import json
import tempfile
from collections import Counter
from contextlib import contextmanager
from pathlib import Path


@contextmanager
def counting_costs(spark):
    """Yield a counter populated on exit with the block's `rows_read` and `shuffled_bytes`."""
    metrics = Counter()
    with tempfile.TemporaryDirectory() as log_dir:
        with _capture_event_log(spark, Path(log_dir), "events"):
            yield metrics
        with Path(log_dir, "events").open(encoding="utf-8") as events:
            for task in filter(
                None, (json.loads(event).get("Task Metrics") for event in events)
            ):
                metrics["rows_read"] += task["Input Metrics"]["Records Read"]
                metrics["shuffled_bytes"] += task["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]


@contextmanager
def _capture_event_log(spark, folder, name):
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
