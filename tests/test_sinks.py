"""Exports and attachment screening, written to and read from a scratch folder."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from brewlytics.plans import reports
from brewlytics.sources import attachments, exports
from brewlytics.sources.tables import Tables
from tests.helpers import rows_of


def test_csv_quotes_everything_and_keeps_blanks(spark, scratch):
    df = spark.createDataFrame([('a"b', None, "  padded  ", "x,y")], "a string, b string, c string, d string")
    path = os.path.join(scratch, "csv")
    back = exports.export_csv(df, path).collect()[0]
    assert (back.a, back.b, back.c, back.d) == ('a"b', "", "  padded  ", "x,y")
    text = "".join(open(f).read() for f in glob.glob(os.path.join(path, "part-*.csv")))
    header = '"a","b","c","d"'
    lines = text.splitlines()
    assert lines[0] == header
    assert [ln for ln in lines if ln and ln != header] == ['"a""b","","  padded  ","x,y"']


def test_json_keeps_null_fields_and_summary_counts_records(spark, scratch):
    df = spark.createDataFrame([(1, None), (2, "x")], "id long, v string")
    path = os.path.join(scratch, "json")
    summary = exports.export_json(df, path, "products", "2025-01-01", "2025-06-30").collect()[0]
    assert summary.total_records == 2 and summary.report_type == "products"
    text = "".join(open(f).read() for f in glob.glob(os.path.join(path, "records", "part-*.json")))
    assert '"v":null' in text


def _write(folder, name, head: bytes, size: int):
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(head)
        fh.write(b"\0" * (size - len(head)))


def test_attachment_policies_on_real_files(spark, scratch):
    folder = os.path.join(scratch, "uploads")
    os.makedirs(folder)
    cap = attachments.MAX_BYTES
    # Made-up files: only the leading bytes and sizes matter.
    _write(folder, "proof_ok.PNG", b"\x89PNG\r\n\x1a\n", cap)
    _write(folder, "proof_big.png", b"\x89PNG\r\n\x1a\n", cap + 1)
    _write(folder, "proof.txt", b"hello", 10)
    _write(folder, "photo.webp", b"RIFF\x24\x00\x00\x00WEBPVP8 ", 64)
    _write(folder, "fake.jpg", b"not an image", 64)
    _write(folder, "scan", b"%PDF-1.4", 64)
    files = attachments.read_attachments(spark, folder)
    names = F.regexp_extract("path", r"([^/]*)$", 1)
    proof = {r.n: r.reason for r in attachments.screen_attachments(files, "payment_proof")
             .withColumn("n", names).collect()}
    assert proof["proof_ok.PNG"] is None and proof["proof_big.png"] == "too_large" and proof["proof.txt"] == "extension"
    image = {r.n: (r.reason, r.content_kind) for r in attachments.screen_attachments(files, "product_image")
             .withColumn("n", names).collect()}
    assert image["photo.webp"] == (None, "webp") and image["fake.jpg"] == ("content", None)
    staff = {r.n: r.reason for r in attachments.screen_attachments(files, "staff").withColumn("n", names).collect()}
    assert staff["scan"] is None and staff["photo.webp"] == "content"


def test_store_is_screened_by_what_its_files_are_used_for(spark):
    # Made-up files and names.
    png, text = b"\x89PNG\r\n\x1a\n", b"hello"
    big = attachments.MAX_BYTES + 1
    files = spark.createDataFrame([("a.png", 9, png), ("b.png", 9, text), ("both.pdf", 9, b"%PDF-1.4"), ("uploads/payment_1.gif", big, b"GIF89a"),
                                   ("uploads/products/1.png", 9, text), ("uploads/65a1.gif", 0, b"")], "path string, length long, content binary")
    proofs = spark.createDataFrame([("a.png",), ("a.png",), ("both.pdf",), ("missing.png",), (None,), ("",)], "path string")
    images = spark.createDataFrame([("b.png",), ("both.pdf",)], "path string")
    rows = attachments.screen_store(files, proofs, images).collect()
    assert sorted((r.path, r.policy, r.reason or "") for r in rows) == [
        ("a.png", "payment_proof", ""), ("b.png", "product_image", "content"), ("both.pdf", "payment_proof", ""),
        ("both.pdf", "product_image", "extension"), ("uploads/65a1.gif", "staff", "content"),
        ("uploads/payment_1.gif", "payment_proof", "too_large"), ("uploads/products/1.png", "product_image", "content")]


def test_every_report_in_both_formats(spark, odd_dir, scratch):
    rows = {(r.report_type, r.format): r for r in reports.report_exports(spark, odd_dir, scratch).collect()}
    tables = Tables(spark, odd_dir)
    assert len(rows) == 6
    for (kind, fmt), row in rows.items():
        report = reports.build_report(tables, kind, "2025-01-01", "2025-06-30")
        assert row.total_records == report.count() > 0 and row.column_names.split(",") == report.columns
        assert not {"id", "product_id"} & set(report.columns)
    as_json = spark.read.schema(report.schema).json(f"{scratch}/{kind}-json/records")
    assert rows_of(as_json) == rows_of(report)
    for bad in (("stock", "2025-01-01"), ("sales", "January")):
        with pytest.raises(ValueError):
            reports.build_report(tables, *bad, "2025-06-30")
