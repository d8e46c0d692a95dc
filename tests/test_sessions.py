import tempfile

from kurate.streaming.sessions import session_stream

SCHEMA = "conv_id long, turn long, role string, text string, ts timestamp"


def test_sessions_end_two_hours_after_the_last_message_also_across_restarts(spark):
    """The chat messages are made up for the test."""
    source, out, checkpoint = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(3))
    message = lambda conv, turn, time: (conv, turn, "user", f"m{turn}", f"2025-01-01 {time}:00")

    def deliver(*messages):
        df = spark.createDataFrame(messages, "conv_id long, turn long, role string, text string, ts string")
        df.withColumn("ts", df.ts.cast("timestamp")).coalesce(1).write.mode("append").parquet(source)
        stream = session_stream(spark.readStream.schema(SCHEMA).parquet(source), keep_messages=2)
        stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).trigger(
            availableNow=True).start().awaitTermination()
        found = spark.read.schema(stream.schema).parquet(out).collect()
        return sorted((r.conv_id, str(r.started_at)[11:16], str(r.expires_at)[11:16], r.n_messages, [m.turn for m in r.messages]) for r in found)

    assert deliver(message(1, 2, "10:30"), message(1, 1, "10:00"), message(2, 1, "10:00")) == []
    # The second message extends the session that an earlier run left open.
    assert deliver(message(1, 3, "12:20")) == [(2, "10:00", "12:00", 1, [1])]
    # A pause of more than two hours ends a session at once; the new one stays open.
    ended = deliver(message(1, 4, "14:21"))
    assert (1, "10:00", "14:20", 3, [2, 3]) in ended and len(ended) == 2
    assert (1, "14:21", "16:21", 1, [4]) in deliver(message(3, 1, "17:00"))
