"""Zone-free times and the order in which requests arrive."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gazette.functions.times import epoch_micros, epoch_second, second_text, whole_hour, whole_second
from gazette.plans.requests import late_arrivals


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_times_do_not_pass_through_the_session_zone(new_york):
    # 02:30 does not exist in New York on this day.
    df = new_york.sql("SELECT timestamp_ntz'2024-03-10 02:30:05.250001' AS t")
    row = df.select(*[f(F.col("t")).alias(f.__name__) for f in (whole_second, whole_hour, epoch_second, epoch_micros, second_text)]).first()
    second = int((datetime(2024, 3, 10, 2, 30, 5) - datetime(1970, 1, 1)).total_seconds())
    assert row["whole_second"] == datetime(2024, 3, 10, 2, 30, 5)
    assert row["whole_hour"] == datetime(2024, 3, 10, 2)
    assert (row["epoch_second"], row["epoch_micros"]) == (second, second * 1_000_000 + 250_001)
    assert row["second_text"] == "2024-03-10 02:30:05"


@pytest.mark.parametrize("late_share", [0, 0.5])
def test_overtakers_are_counted_where_many_requests_are_late(spark, late_share):
    # A log made up for the test, with equal arrival times and repeated deliveries.
    rng, start = random.Random(3), datetime(2024, 3, 10)
    log = []
    for seq in range(300):
        sent = start + timedelta(seconds=seq)
        log.append((seq, sent, sent + timedelta(seconds=rng.randrange(200) if rng.random() < late_share else 0)))
    schema = "seq long, ts timestamp_ntz, received_at timestamp_ntz"
    spark.conf.set("spark.gazette.seqBucketRows", "40")
    try:
        got = {r["seq"]: (r["delay_seconds"], r["overtaken_by"])
               for r in late_arrivals(spark.createDataFrame(log + log[:50], schema)).collect()}
    finally:
        spark.conf.unset("spark.gazette.seqBucketRows")
    want = {}
    for seq, sent, arrived in log:
        over = sum(1 for other, _, at in log if other > seq and at < arrived)
        if over:
            want[seq] = ((arrived - sent).total_seconds(), over)
    assert got == want
