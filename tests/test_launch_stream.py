"""The streaming launch log against the log of the whole table, in any order and with stops."""

import pytest
from pyspark.sql import functions as F

from strata.plans.launches import LaunchDocuments, launch_log
from strata.session import new_work_dir
from strata.sources.tables import read_table
from strata.streaming import launch_stream
from strata.streaming.launch_stream import LaunchLogSink, start_launch_stream


def bag(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


@pytest.mark.parametrize("which, order", [("small_dir", "doc_id"), ("odd_dir", "endpoint")])
def test_any_order_and_a_stop_give_the_whole_log(spark, request, monkeypatch, which, order):
    monkeypatch.setattr(launch_stream, "SNAPSHOT_EVERY", 2)
    docs = read_table(spark, request.getfixturevalue(which), "space_api")
    work = new_work_dir(spark, "test-launch-stream")
    # By endpoint, all launches of one file arrive before or after what they name; by id, everything is mixed.
    docs.repartition(4, order).write.parquet(f"{work}/landing")
    stream = spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/landing")
    sink = LaunchLogSink(spark, f"{work}/state")
    write, calls = sink.rows.write, []

    def stopping(rows, batch_id):
        write(rows, batch_id)
        calls.append(batch_id)
        if len(calls) == 2:
            raise InterruptedError("stopped after the second batch's last write")

    sink.rows.write = stopping
    with pytest.raises(Exception, match="stopped after"):
        start_launch_stream(stream, sink).awaitTermination()
    again = LaunchLogSink(spark, f"{work}/state")
    start_launch_stream(stream, again).awaitTermination()
    assert bag(again.log()) == bag(launch_log(LaunchDocuments.parse(docs)))
    bad = spark.read.parquet(f"{work}/state/quarantine").count()
    assert bad == LaunchDocuments.parse(docs).quarantine.filter(F.col("doc_id").isNotNull()).count()
