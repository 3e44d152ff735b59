"""Uploaded files: read a store of attachments and screen them by policy.

Files are read with Spark's ``binaryFile`` source (``path``,
``modificationTime``, ``length``, ``content``). Screening needs only the
length, the name's extension and the first bytes of the content, so it is a
row-local projection with no shuffle. Every policy caps size at 5 MiB.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlytics.functions.text import is_blank, trim_blanks
from brewlytics.sources.schemas import PROOF_METHODS

MAX_BYTES = 5 * 1024 * 1024

# File signatures, as upper-case hex of the leading bytes.
SIGNATURES = {
    "jpeg": ["FFD8FF"],
    "png": ["89504E470D0A1A0A"],
    "gif": ["474946383761", "474946383961"],
    "pdf": ["25504446"],
}
WEBP_RIFF, WEBP_TAG = "52494646", "57454250"

# Allowed extensions and content kinds per policy, and the order the rules are checked in.
POLICIES = {
    "payment_proof": {"extensions": ["jpg", "jpeg", "png", "gif", "pdf"], "content": None,
                      "order": ["size", "extension"]},
    "product_image": {"extensions": ["jpg", "jpeg", "png", "gif", "webp"], "content": ["jpeg", "png", "gif", "webp"],
                      "order": ["extension", "content", "size"]},
    "staff": {"extensions": None, "content": ["jpeg", "png", "pdf"], "order": ["content", "size"]},
}


def read_attachments(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read every file under ``folder`` matching ``pattern``."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true").load(folder))


def extension(path: Column) -> Column:
    """Lower-cased text after the last dot of the file name, '' when there is none."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))


def content_kind(content: Column) -> Column:
    """jpeg, png, gif, webp or pdf from the leading bytes, else null."""
    head = F.hex(F.substring(content, 1, 12))
    kind = F.lit(None).cast("string")
    for name, sigs in reversed(list(SIGNATURES.items())):
        cond = F.lit(False)
        for sig in sigs:
            cond = cond | head.startswith(sig)
        kind = F.when(cond, F.lit(name)).otherwise(kind)
    webp = head.startswith(WEBP_RIFF) & (F.substring(head, 17, 8) == WEBP_TAG)
    return F.when(webp, F.lit("webp")).otherwise(kind)


def failed_rule(policy: str) -> Column:
    """The first rule of ``policy`` that a file fails, else null."""
    if policy not in POLICIES:
        raise ValueError(f"unknown attachment policy {policy!r}")
    rules = POLICIES[policy]
    kind = content_kind(F.col("content"))
    checks = {"size": (F.col("length") > MAX_BYTES, "too_large")}
    if rules["extensions"] is not None:
        checks["extension"] = (~extension(F.col("path")).isin(*rules["extensions"]), "extension")
    if rules["content"] is not None:
        checks["content"] = (kind.isNull() | ~kind.isin(*rules["content"]), "content")
    reason = F.lit(None).cast("string")
    for rule in reversed(rules["order"]):
        failed, label = checks[rule]
        reason = F.when(failed, F.lit(label)).otherwise(reason)
    return reason


def _verdicts(files: DataFrame, policy: Column, reason: Column) -> DataFrame:
    return files.select("path", "length", extension(F.col("path")).alias("extension"),
                        content_kind(F.col("content")).alias("content_kind"), policy.alias("policy"),
                        reason.isNull().alias("accepted"), reason.alias("reason"))


def screen_attachments(files: DataFrame, policy: str) -> DataFrame:
    """Accept or reject each file under ``policy``, with the first failing rule as ``reason``."""
    return _verdicts(files, F.lit(policy), failed_rule(policy))


def upload_policy(path: Column) -> Column:
    """The policy of the upload form that gave a file its name."""
    return (F.when(path.rlike(r"(^|/)payment_[^/]*$"), "payment_proof")
            .when(path.rlike(r"(^|/)products/[^/]*$|(^|/)product_[^/]*$"), "product_image").otherwise("staff"))


def screen_store(files: DataFrame, proofs: DataFrame, images: DataFrame) -> DataFrame:
    """Screen every file of a store under the policy of what it is used for.

    ``proofs`` and ``images`` have the names, in column ``path``, that orders and products use; a file used as both is
    screened as both. A file that nothing uses goes by its name. Names without a file in the store have no verdict.
    """
    uses = (proofs.select("path", F.lit("payment_proof").alias("used_as"))
            .union(images.select("path", F.lit("product_image").alias("used_as"))).distinct())
    files = files.join(uses, "path", "left").withColumn("policy", F.coalesce("used_as", upload_policy(F.col("path"))))
    reason = F.coalesce(*[F.when(F.col("policy") == name, failed_rule(name)) for name in POLICIES])
    return _verdicts(files, F.col("policy"), reason)


def audit_proofs(orders: DataFrame, files: DataFrame) -> DataFrame:
    """Whether each card or online order has a proof of its own: ``order_id, verdict, first_order_id``.

    ``first_order_id`` is the earliest order whose file has the same content. Of files with one name the newest row counts.
    Orders without a proof never take part in a join, however many they are.
    """
    paid = (orders.filter(F.lower(trim_blanks(F.col("payment_method"))).isin(*PROOF_METHODS))
            .select(F.col("id").alias("order_id"), "order_date", F.col("payment_proof").alias("file_name")))
    stored = files.groupBy("file_name").agg(F.max_by(F.struct("size_bytes", "checksum"), "id").alias("file")).select("file_name", "file.*")
    named = paid.filter(~is_blank(F.col("file_name"))).join(stored, "file_name", "left")
    earliest = F.min_by("order_id", F.struct(F.col("order_date").isNull(), "order_date", "order_id")).alias("first_order_id")
    first = named.filter("checksum IS NOT NULL").groupBy("checksum").agg(earliest)
    verdict = (F.when(F.col("checksum").isNull(), "no_file").when(F.col("size_bytes") > MAX_BYTES, "too_large")
               .when(~extension(F.col("file_name")).isin(*POLICIES["payment_proof"]["extensions"]), "bad_type")
               .when(F.col("first_order_id") != F.col("order_id"), "reused").otherwise("ok"))
    without = paid.filter(is_blank(F.col("file_name"))).select("order_id", F.lit("no_proof").alias("verdict"), F.lit(None).cast("bigint").alias("first_order_id"))
    return named.join(first, "checksum", "left").select("order_id", verdict.alias("verdict"), "first_order_id").union(without)
