"""The dashboard doesn't depend on the order in which messages arrive."""

from pyspark.sql import functions as F

from ridership.sources import read_bindings, read_messages
from ridership.streaming.dashboard import keep_dashboard, stream_dashboard_table


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_shuffled_input_gives_the_same_dashboard(spark, sf001, tmp_path):
    """Newest messages first, in three batches with a restart after each."""
    folder, root = str(tmp_path / "tables"), str(tmp_path / "run")
    log = read_messages(spark, sf001)
    read_bindings(spark, sf001).write.parquet(f"{folder}/queue_bindings.parquet")
    part = F.pmod(F.xxhash64("msg_id"), F.lit(3))
    for i in range(3):
        log.where(part == i).orderBy(F.desc("published_at")).write.mode("append").parquet(f"{folder}/mq_messages.parquet")
        got = stream_dashboard_table(spark, folder, root=root)
    assert _rows(got) == _rows(stream_dashboard_table(spark, sf001)) != []
    unusable = spark.read.parquet(f"{root}/unusable")
    assert unusable.count() == unusable.select("msg_id").distinct().count() > 0


def test_an_older_message_never_replaces_a_newer_one(spark, tmp_path):
    folder, root = str(tmp_path / "log"), str(tmp_path / "run")
    schema = "msg_id long, exchange string, routing_key string, body string, published_at timestamp"
    exchange = "rabbitMQ_sexPercentOfHour"
    bindings = spark.createDataFrame([(1, "board", exchange, "k")], "binding_id long, queue string, exchange string, binding_key string")

    def receive(*messages):
        """Made-up messages: (id, people, minute of publishing)."""
        rows = [(i, exchange, "k", body if isinstance(body, str) else f'{{"time_day":"2025-03-10","time_hour":" 08","peopleNum":{body}}}', minute) for i, body, minute in messages]
        made = spark.createDataFrame(rows, schema.replace("published_at timestamp", "minute long"))
        made.withColumn("published_at", F.timestamp_seconds(F.col("minute") * 60)).drop("minute").write.mode("append").parquet(folder)
        stream = spark.readStream.schema(schema).parquet(folder)
        return [r["gender_people"] for r in keep_dashboard(spark, stream, bindings, "board", root).collect()]

    assert receive((5, 7, 10), (6, '{"time_day":"2025-03-10"', 12), (7, '{"time_day":1,"time_hour":" 08"}', 12)) == [7]
    assert receive((4, 3, 9)) == [7]
    assert receive((3, 1, 10)) == [7]
    assert receive((8, 2, 10)) == [2]
    assert sorted(r["msg_id"] for r in spark.read.parquet(f"{root}/unusable").collect()) == [6, 7]
