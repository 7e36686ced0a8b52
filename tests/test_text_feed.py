"""Reading made-up text exports of the feed."""

from datetime import datetime

from fraudscope.plans.ingest.text_feed import import_text_feed
from fraudscope.sources.transactions import TRANSACTION_COLUMNS

HEAD = ",".join(TRANSACTION_COLUMNS)
TIME = "2024-03-31T02:30:00.000001"


def test_records_keep_text_times_and_reasons(spark, tmp_path):
    lines = [
        f't1,"a ""b"", c\r\nd"," m ",{TIME}Z,1.5,0,"",1,-2,,é,{TIME}',
        f"t2,,m,,NaN,,,,,,,2024-03-31T04:30:00.000001+02:00",
        f"t2,,m,,NaN,,,,,,,{TIME}",
        f"t3,c,m,yesterday,1,0,,,,,,{TIME}",
        f"t4,c,m,{TIME},much,0,,,,,,{TIME}",
        "t5,c,m",
    ]
    (tmp_path / "in.csv").write_text("\n".join([HEAD, *lines]) + "\n", newline="")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = import_text_feed(spark, str(tmp_path / "in.csv"), str(tmp_path / "out"))
        micros = {r[0]: r[1] for r in found.selectExpr("transaction_id", "unix_micros(ingested_at)").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    expected = int((datetime(2024, 3, 31, 2, 30) - datetime(1970, 1, 1)).total_seconds()) * 1_000_000 + 1
    assert micros == {"t1": expected, "t2": expected}
    rows = {r.transaction_id: r for r in found.collect()}
    assert (rows["t1"].customer_id, rows["t1"].merchant_id, rows["t1"].merchant_category, rows["t1"].device_id) == ('a "b", c\r\nd', " m ", "", None)
    assert (rows["t1"].amount, rows["t1"].is_fraud, rows["t1"].latitude, rows["t1"].ip_address) == (1.5, 0, 1.0, "é")
    assert rows["t2"].customer_id is rows["t2"].timestamp is rows["t2"].amount is None
    aside = {r.record.split(",")[0]: r.reason for r in spark.read.parquet(str(tmp_path / "out" / "unreadable")).collect()}
    assert aside == {"t3": "bad_timestamp", "t4": "bad_amount", "t5": "bad_record"}
