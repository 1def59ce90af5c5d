"""Readers: the document export as line-delimited extended JSON."""

from ridership.operators import decode as dec
from ridership.operators import reports as rep
from ridership.operators.export import flatten_export
from ridership.sources import read_export
from ridership.specs import GENDER

# Made-up export lines: ids, times and payloads are invented for the test.
EXPORT_LINES = [
    '{"_id":{"$oid":"01"},"createTime":{"$date":"2024-01-15T08:30:45.123Z"},"task":"gender","result":"male:1,female:2","cameraId":"test-car01"}',
    '{"_id":{"$oid":"02"},"createTime":{"$date":"2024-01-15T08:59:59.999Z"},"task":"gender","result":"male:3,female:0"}',
    '{"_id":{"$oid":"03"},"createTime":null,"task":"gender","result":"male:9,female:9"}',
    '{"_id":{"$oid":"04"},"task":"gender","result":"male:9,female:9"}',
    '{"_id":{"$oid":"05"},"createTime":{"$date":"2024-01-15T09:00:00.000Z"},"task":"gender","result":"male: 1,female:1"}',
]


def test_json_export_flattens_and_reports(spark, tmp_path):
    path = tmp_path / "export.json"
    path.write_text("\n".join(EXPORT_LINES) + "\n", encoding="utf-8")
    flat = flatten_export(read_export(spark, str(path), fmt="json"))
    rows = {r["record_id"]: r for r in flat.collect()}
    assert set(rows) == {"01", "02", "03", "04", "05"}
    assert rows["03"]["createTime"] is None and rows["04"]["createTime"] is None
    assert rows["01"]["cameraId"] == "test-car01"
    report = rep.report(dec.usable(flat, GENDER, on_error="drop"), GENDER).collect()
    assert [tuple(r) for r in report] == [("2024-01-15", " 08", 6, 4, 2, 0.67, 0.33)]


# Made-up record lines in the stored layout, for the line-delimited reader.
RECORD_LINES = [
    '{"record_id":1,"createTime":"2024-01-15T08:00:00.000Z","task":"gender","result":"male:3,female:1","cameraId":"test-car01","storeTime":"2024-01-15T08:00:01.000Z"}',
    '{"record_id":2,"createTime":"2024-01-15T08:59:59.999Z","task":"age","result":"x:1","storeTime":"2024-01-15T09:00:01.000Z","extra":"ignored"}',
    '{"record_id":3,"task":"gender","result":null,"storeTime":"2024-01-15T09:00:01.000Z"}',
]


def test_scan_reads_line_delimited_records(spark, tmp_path):
    from ridership.plans.records import scan_records

    (tmp_path / "recognize_result.json").write_text("\n".join(RECORD_LINES) + "\n", encoding="utf-8")
    rows = scan_records(spark, str(tmp_path), fmt="json").orderBy("record_id").collect()
    assert [r["record_id"] for r in rows] == [1, 2, 3]
    assert rows[0]["createTime"].isoformat().startswith("2024-01-15T08:00:00")
    assert rows[2]["createTime"] is None and rows[2]["result"] is None
    assert scan_records(spark, str(tmp_path), fmt="json").columns == ["record_id", "createTime", "task", "result"]


def test_scan_reads_extended_json_exports(spark, tmp_path):
    from ridership.plans.records import scan_records

    (tmp_path / "recognize_result.json").write_text("\n".join(EXPORT_LINES) + "\n", encoding="utf-8")
    rows = scan_records(spark, str(tmp_path), fmt="json", extended=True).orderBy("record_id").collect()
    assert [r["record_id"] for r in rows] == ["01", "02", "03", "04", "05"]
    assert rows[0]["createTime"].isoformat().startswith("2024-01-15T08:30:45.123")
    assert rows[2]["createTime"] is None


class MadeUpStore:
    """Defines a source without a path, whose rows follow from its options."""

    @staticmethod
    def register(spark):
        from pyspark.sql.datasource import DataSource, DataSourceReader

        class Reader(DataSourceReader):
            def __init__(self, people):
                self.people = people

            def read(self, partition):
                import datetime

                at = datetime.datetime(2025, 3, 10, 8, 30, tzinfo=datetime.timezone.utc)
                yield (1, at, "gender", f"male:{self.people},female:1", "test-car01", at)

        class Store(DataSource):
            @classmethod
            def name(cls):
                return "made_up_store"

            def reader(self, schema):
                return Reader(self.options["people"])

        spark.dataSource.register(Store)


def test_named_jobs_read_any_source(spark):
    from ridership.plans.jobs import gender_hourly_job
    from ridership.plans.records import scan_records
    from ridership.sources import Source

    MadeUpStore.register(spark)
    tables = {"recognize_result": Source("made_up_store", options={"people": "3"})}
    assert [r["result"] for r in scan_records(spark, tables).collect()] == ["male:3,female:1"]
    message = gender_hourly_job(spark, tables, as_of="2025-03-10 17:10:00").collect()
    assert len(message) == 1 and '"peopleNum":4' in message[0]["body"]


def test_a_second_load_replaces_the_unified_table(spark, sf0001, tmp_path):
    from ridership.plans.sources import records_unified_load

    table = str(tmp_path / "records")
    first = records_unified_load(spark, sf0001, table).count()
    assert records_unified_load(spark, sf0001, table).count() == first > 0
