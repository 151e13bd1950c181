"""Sealed flow records: authenticated encryption, replay detection and layered verdicts.

A record is sealed with Spark's built-in ``aes_encrypt`` in GCM mode, which draws a fresh
random 12-byte nonce per row and appends the 16-byte tag; the nonce is stored apart from
the ciphertext, and no associated data is used.  Opening uses ``try_aes_decrypt``, which
returns null when the tag fails, so tampered rows are marked instead of failing the job.

Sealing draws new nonces every time it is computed, so sealed rows must be written (or
checkpointed) once before they are read twice.  The key is a literal of the query plan;
pass it from a secret store at run time.

Replay detection needs the first arrival of every nonce.  It is one aggregation per
nonce joined back to the arrivals, rather than a window, so a nonce sent a million times
does not sort all its arrivals in one task (AQE splits the skewed join partition).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions.rules import LONG_FLOW_DURATION

NONCE_BYTES = 12
TAG_BYTES = 16

# The sealed payload of a flow: JSON keys and the flow-table columns they carry.
PAYLOAD_FIELDS: tuple[tuple[str, str], ...] = (
    ("record_id", "record_id"),
    ("ts", "ts"),
    ("Source IP", "source_ip"),
    ("Destination Port", "destination_port"),
    ("Flow Duration", "flow_duration"),
    ("Label", "label"),
)

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("ts", T.StringType()),
        T.StructField("Source IP", T.StringType()),
        T.StructField("Destination Port", T.IntegerType()),
        T.StructField("Flow Duration", T.LongType()),
        T.StructField("Label", T.StringType()),
    ]
)

JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC", "ignoreNullFields": "false"}


def validate_key(key: bytes) -> bytes:
    """Accept a 128- or 256-bit key; refuse any other length before any row is touched.

    (A wrong-length key would otherwise make every row fail to open and look tampered.)"""
    if not isinstance(key, (bytes, bytearray)) or len(key) not in (16, 32):
        raise ValueError("the sealing key must be 16 or 32 bytes (AES-128 or AES-256)")
    return bytes(key)


def payload_json(fields: Sequence[tuple[str, str]] = PAYLOAD_FIELDS) -> Column:
    """The JSON object of a flow's payload fields, nulls kept, timestamps as UTC text."""
    return F.to_json(F.struct(*[F.col(col).alias(name) for name, col in fields]), JSON_OPTIONS)


def seal_records(df: DataFrame, key: bytes, payload: Column | None = None,
                 keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """One sealed row per input row: ``keep`` columns, ``nonce`` and ``ciphertext``
    (AES-GCM of the UTF-8 payload with the tag appended)."""
    k = F.lit(validate_key(key))
    body = payload if payload is not None else payload_json()
    enc = F.aes_encrypt(F.encode(body, "UTF-8"), k, F.lit("GCM"))
    sealed = df.select(*keep, enc.alias("__enc"))
    return sealed.select(
        *keep,
        F.substring("__enc", 1, NONCE_BYTES).alias("nonce"),
        F.expr(f"substring(__enc, {NONCE_BYTES + 1}, length(__enc) - {NONCE_BYTES})").alias("ciphertext"),
    )


def opened_payload(key: bytes, nonce: str = "nonce", ciphertext: str = "ciphertext") -> Column:
    """The decrypted payload bytes, or null when the tag does not verify under ``key``."""
    return F.try_aes_decrypt(F.concat(F.col(nonce), F.col(ciphertext)), F.lit(validate_key(key)), F.lit("GCM"))


def open_records(arrivals: DataFrame, key: bytes, schema: T.StructType = PAYLOAD_SCHEMA) -> DataFrame:
    """Verify and decrypt: adds ``ok`` and the parsed ``payload`` struct (null unless ok)."""
    plain = opened_payload(key)
    opened = arrivals.withColumn("__plain", plain)
    return opened.withColumn("ok", F.col("__plain").isNotNull()).withColumn(
        "payload", F.from_json(F.col("__plain").cast("string"), schema)
    ).drop("__plain")


def flag_replays(arrivals: DataFrame, order: str = "arrival", nonce: str = "nonce",
                 only: Column | None = None, name: str = "replay") -> DataFrame:
    """``replay`` is true for every arrival of a nonce after its first.

    With ``only``, only rows where it holds count as earlier uses (and only they can be
    replays; others get false)."""
    counted = arrivals if only is None else arrivals.filter(only)
    first = counted.groupBy(nonce).agg(F.min(order).alias("__first"))
    joined = arrivals.join(first, nonce, "left")
    flag = F.coalesce(F.col(order) > F.col("__first"), F.lit(False))
    if only is not None:
        flag = flag & F.coalesce(only, F.lit(False))
    return joined.withColumn(name, flag).drop("__first")


def layered_verdicts(arrivals: DataFrame, key: bytes, authenticate_first: bool = False,
                     threshold: float = LONG_FLOW_DURATION,
                     detector: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """One verdict per arrival: 'replay', 'tampered', 'alert' or 'benign'.

    Default order: a nonce seen before (even on a record that failed) is a replay; else a
    failing tag is tampered; else the long-flow rule on the decrypted duration decides.
    With ``authenticate_first`` the tag is checked first, failing records never mark
    their nonce, and a verified record is a replay when an earlier verified record
    carried its nonce.  ``detector`` replaces the long-flow rule: it gets the rows with their
    decrypted ``payload`` (null if the tag failed) and adds a boolean column ``alert``, for
    example from a saved model.  Adds ``ok``, ``payload``, ``verdict`` and ``record_id`` (null
    unless verified)."""
    opened = open_records(arrivals, key)
    if authenticate_first:
        flagged = flag_replays(opened, only=F.col("ok"))
        verdict = F.when(~F.col("ok"), "tampered").when(F.col("replay"), "replay")
    else:
        flagged = flag_replays(opened)
        verdict = F.when(F.col("replay"), "replay").when(~F.col("ok"), "tampered")
    if detector is None:
        flagged = flagged.withColumn("alert", F.col("payload")["Flow Duration"] > F.lit(threshold))
    else:
        flagged = detector(flagged)
    out = flagged.withColumn("verdict", verdict.when(F.col("alert"), "alert").otherwise("benign")).drop("alert")
    if "record_id" in out.columns:
        out = out.drop("record_id")
    return out.withColumn("record_id", F.when(F.col("ok"), F.col("payload")["record_id"]))


def unlinkability_audit(sealed: DataFrame, key: bytes) -> DataFrame:
    """Per plaintext sealed more than once: copies, distinct ciphertexts, and ``linked``
    (true when some copies share a ciphertext, so traffic could be linked by content)."""
    plain = sealed.select(opened_payload(key).alias("plain"), "ciphertext").filter(F.col("plain").isNotNull())
    per = plain.groupBy("plain", "ciphertext").agg(F.count(F.lit(1)).alias("n"))
    out = per.groupBy("plain").agg(F.sum("n").cast("bigint").alias("copies"),
                                   F.count(F.lit(1)).alias("distinct_ciphertexts"))
    return out.filter(F.col("copies") > 1).select(
        F.hex("plain").alias("payload_hex"),
        "copies",
        "distinct_ciphertexts",
        (F.col("distinct_ciphertexts") < F.col("copies")).alias("linked"),
    )


def defense_coverage(verdicts: DataFrame, label: str = "label") -> DataFrame:
    """Per class: records, stopped by the cryptographic layer (replay or tampered), by the
    detector (alert), by either, and the detection rate."""
    crypto = F.col("verdict").isin("replay", "tampered")
    alert = F.col("verdict") == "alert"
    out = verdicts.groupBy(F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(crypto).alias("crypto_blocked"),
        F.count_if(alert).alias("detector_alerts"),
        F.count_if(crypto | alert).alias("detected"),
    )
    return out.withColumn("detection_rate", F.col("detected") / F.col("records"))
