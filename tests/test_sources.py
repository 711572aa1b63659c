"""Raw inputs brought into the line and message shapes the jobs read."""

import datetime as dt

from scoreline.plans import game
from scoreline.sources.streams import broker_messages, read_lines


def test_read_lines_feeds_the_parser(spark, scratch_dir):
    # Event lines made up for the test.
    with open(f"{scratch_dir}/events-1.csv", "w") as handle:
        handle.write("u1_red,red,3,1447955630000,x\nbad line\nu2_blue,blue,4,1447955630000,x\n")
    lines = read_lines(spark, f"{scratch_dir}/*.csv")
    assert lines.columns == ["file", "value"]
    lines.write.parquet(f"{scratch_dir}/tables/game_lines.parquet")
    totals = {r.team: r.total_score for r in game.team_scores(spark, f"{scratch_dir}/tables").collect()}
    assert totals == {"red": 3, "blue": 4}


def test_broker_messages_shape(spark):
    # A broker record made up for the test.
    raw = spark.createDataFrame(
        [("games", 2, 17, dt.datetime(2026, 10, 31), bytearray(b"u,t,1,5,x"), [("timestamp_ms", bytearray(b"5"))])],
        "topic string, partition int, offset long, timestamp timestamp, value binary, "
        "headers array<struct<key:string,value:binary>>",
    )
    row = broker_messages(raw).first()
    assert row.message_id == "games/2/17"
    assert row.attributes == {"timestamp_ms": "5"}
    assert row.value == "u,t,1,5,x"
