"""Upload jobs over the stored files' names, sizes and first bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlytics.sources import attachments
from brewlytics.sources.tables import Tables


def screen_attachments(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    files = t.attachments.select(F.col("file_name").alias("path"), F.col("size_bytes").alias("length"),
                                 F.unhex("head").alias("content"))
    return attachments.screen_store(files, t.orders.select(F.col("payment_proof").alias("path")),
                                    t.products.select(F.col("image_url").alias("path")))


def payment_proof_audit(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return attachments.audit_proofs(t.orders, t.attachments)


PAYMENT_PROOF_AUDIT_SQL = r"""
WITH paid AS (SELECT id, order_date, payment_proof FROM shop_orders WHERE lower(trim(payment_method)) IN ('card', 'online')),
    files AS (SELECT * FROM attachments QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY id DESC) = 1),
    j AS (SELECT p.*, f.size_bytes, f.checksum, CASE WHEN f.checksum IS NOT NULL THEN
                 first_value(p.id) OVER (PARTITION BY f.checksum ORDER BY p.order_date NULLS LAST, p.id) END AS first_id
          FROM paid p LEFT JOIN files f ON f.file_name = p.payment_proof AND NOT regexp_full_match(p.payment_proof, '\s*'))
SELECT id, CASE WHEN payment_proof IS NULL OR regexp_full_match(payment_proof, '\s*') THEN 'no_proof' WHEN checksum IS NULL THEN 'no_file'
                WHEN size_bytes > 5242880 THEN 'too_large'
                WHEN NOT regexp_matches(lower(payment_proof), '\.(jpg|jpeg|png|gif|pdf)$') THEN 'bad_type'
                WHEN first_id <> id THEN 'reused' ELSE 'ok' END, first_id FROM j"""
