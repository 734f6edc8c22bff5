import datetime as dt

from crimepanel.streaming.landing_stream import read_landing_verdicts, start_landing_validation_stream

LISTING = "path string, size_bytes long, head binary, modified_at timestamp"


def test_responses_that_land_while_the_stream_runs_are_judged_by_their_body(spark, scratch):
    # Both responses are made up; the second one is cut off.
    bodies = {"first.json": '[{"D1C": "26", "V": "%s"}]' % ("9" * 60), "second.json": '[{"D1C": "26", "V": "%s' % ("9" * 60)}

    def land(path, day):
        spark.createDataFrame([(path, bodies[path])], "path string, body string").write.mode("append").parquet(f"{scratch}/responses")
        row = (path, len(bodies[path]), bytearray(b"[{"), dt.datetime(2024, 1, day))
        spark.createDataFrame([row], LISTING).coalesce(1).write.mode("append").parquet(f"{scratch}/listing")

    land("first.json", 1)
    stream = start_landing_validation_stream(
        spark.readStream.schema(LISTING).parquet(f"{scratch}/listing"),
        lambda session: session.read.parquet(f"{scratch}/responses"), f"{scratch}/store", f"{scratch}/progress",
    )
    try:
        stream.processAllAvailable()
        land("second.json", 2)
        stream.processAllAvailable()
    finally:
        stream.stop()
    verdicts = {r.path: (r.ok, r.reason) for r in read_landing_verdicts(spark, f"{scratch}/store").collect()}
    assert verdicts["first.json"] == (True, None)
    assert verdicts["second.json"][0] is False and "json" in verdicts["second.json"][1].lower()
