"""Messages made up for tests, read as a stream in batches of the test's choice."""

import os

MESSAGE = "message_id string, publish_time timestamp, attributes map<string,string>, value string"


def add_batch(spark, folder, number, rows, schema=MESSAGE):
    """Write ``rows`` where :func:`stream_of` finds them as its batch ``number``."""
    path = os.path.join(folder, f"{number}.parquet")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    for file in os.listdir(path):
        if file.startswith("part-"):
            os.utime(os.path.join(path, file), (1_700_000_000 + number,) * 2)


def stream_of(spark, folder, batches, schema=MESSAGE):
    """A stream that reads each of the given lists of rows in a batch of its own."""
    for number, rows in enumerate(batches):
        add_batch(spark, folder, number, rows, schema)
    return open_stream(spark, folder, schema)


def open_stream(spark, folder, schema=MESSAGE):
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
    return source.parquet(os.path.join(folder, "*.parquet"))


def by_progress(rows, minutes):
    """Messages in order of publishing, cut where the largest event time enters a new span of ``minutes``."""
    batches, newest, step = [], 0, None
    for row in sorted(rows, key=lambda row: row[1]):
        newest = max(newest, int(row[2].get("timestamp_ms", 0)))
        if newest // (minutes * 60_000) != step:
            step = newest // (minutes * 60_000)
            batches.append([])
        batches[-1].append(row)
    return batches


def run(query):
    """Let a query read all there is, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
