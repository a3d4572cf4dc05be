"""Readers and writers: CSV round trip and ZIP archives read from a landing folder."""

import io
import os
import tempfile
import zipfile

from failwatch.schema import FAIL_COLUMNS
from failwatch.sources.feed import parse_feed_archives, read_archive_files
from failwatch.sources.sinks import write_csv
from failwatch.sources.tables import Tables, read_fails_csv

from compare import assert_same_rows


def test_fail_records_round_trip_through_csv(spark, odd_dir):
    raw = Tables(spark, odd_dir).fails()
    out = os.path.join(tempfile.mkdtemp(prefix="failwatch-csv-"), "fails")
    write_csv(raw, out)
    back = read_fails_csv(spark, out)
    assert back.columns == FAIL_COLUMNS
    assert_same_rows(back.collect(), raw.collect())


def test_archives_read_from_landing_folder(spark):
    folder = tempfile.mkdtemp(prefix="failwatch-zip-")
    # Made-up feed members for the test.
    for name, lines in (("cnsfails202401a.zip", ["20240102|000000AA1|AAA|100|X|1.00"]),
                        ("cnsfails202401b.zip", ["20240116|000000BB2|BBB|200|Y|2.00", "20240117|000000BB2|BBB|300|Y|."])):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            zf.writestr(name.replace(".zip", ".txt"), "HEADER\n" + "\n".join(lines) + "\nTrailer record count 1\n")
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(buf.getvalue())
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not an archive")
    archives = read_archive_files(spark, folder)
    assert archives.count() == 2
    rows = parse_feed_archives(archives).collect()
    assert sorted(r["quantity_failed"] for r in rows) == [100, 200, 300]


def test_csv_quotes_and_line_breaks_survive_other_readers(spark, tmp_path):
    """The note is made up for the test."""
    import glob

    import pandas as pd

    from failwatch.sources.sinks import write_csv
    from failwatch.sources.tables import read_fails_csv

    note = 'held by "custodian", see\nsecond line'
    write_csv(spark.createDataFrame([("A", note)], "ticker string, fail_reason string"), str(tmp_path / "out"), single_file=True)
    assert pd.read_csv(glob.glob(str(tmp_path / "out" / "part-*"))[0]).fail_reason[0] == note
    (tmp_path / "in").mkdir()
    pd.DataFrame({"ticker": ["A"], "fail_reason": [note]}).to_csv(tmp_path / "in" / "fails.csv", index=False)
    assert read_fails_csv(spark, str(tmp_path / "in"), infer_schema=True, line_breaks=True).first().fail_reason == note


def test_folders_of_a_partitioned_table_are_written_side_by_side(spark, tmp_path, monkeypatch):
    from failwatch.sources.sinks import write_table

    setting, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    rows = spark.range(60).selectExpr("id", "id % 50 as folder")  # more folders than are open at once
    writer = type(rows.write)
    write, before = writer.parquet, spark.conf.get(setting)
    monkeypatch.setattr(writer, "parquet", lambda self, path: seen.append(int(spark.conf.get(setting))) or write(self, path))
    back = write_table(rows, str(tmp_path / "table"), ["folder"])
    assert seen[0] > 0 and spark.conf.get(setting) == before
    assert sorted((r.id, r.folder) for r in back.collect()) == [(i, i % 50) for i in range(60)]


def test_a_large_csv_file_is_read_by_many_tasks(spark, tmp_path):
    from failwatch.sources.tables import read_fails_csv

    (tmp_path / "fails.csv").write_text("ticker,fail_reason\n" + 'A,"said ""late"", twice"\n' * 20_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows = read_fails_csv(spark, str(tmp_path), infer_schema=True)
        assert rows.rdd.getNumPartitions() > 4
        assert rows.groupBy("ticker", "fail_reason").count().collect() == [("A", 'said "late", twice', 20_000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
