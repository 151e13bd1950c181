"""Record-authentication jobs: seal flow records, open them, flag replays, give verdicts.

``seal_flow_records`` reads the flow table; the other jobs take a table of arriving
sealed records (``arrival``, ``nonce``, ``ciphertext``), as a receiver logs them.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.operators import envelope
from flowlens.operators.cleaning import clean_flows
from flowlens.operators.dedup import dedup_records
from flowlens.operators.models import score
from flowlens.plans.common import flows, output_path, start
from flowlens.schema import FEATURES, TOPIC
from flowlens.session import make_folder
from flowlens.streaming import jobs, sinks


def seal_flow_records(spark: SparkSession, data_dir: str, key: bytes, output: str | None = None) -> DataFrame:
    """Seal each distinct flow record under ``key`` with a fresh 12-byte nonce and write
    the sealed records once (resealing would draw new nonces)."""
    envelope.validate_key(key)
    records = dedup_records(flows(spark, data_dir).select(*(column for _, column in envelope.PAYLOAD_FIELDS)))
    sealed = envelope.seal_records(records, key)
    path = output_path(spark, output, "sealed_flows")
    sealed.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def open_sealed_records(arrivals: DataFrame, key: bytes) -> DataFrame:
    """Verify and decrypt each arrival; parsed fields are null where the tag fails."""
    opened = envelope.open_records(arrivals, key)
    p = F.col("payload")
    return opened.select(
        "arrival",
        "ok",
        p["record_id"].alias("record_id"),
        p["Source IP"].alias("source_ip"),
        p["Destination Port"].alias("destination_port"),
        p["Flow Duration"].alias("flow_duration"),
    )


def replay_flags(arrivals: DataFrame) -> DataFrame:
    """Every use of a nonce after its first arrival is a replay, whatever its ciphertext."""
    flagged = envelope.flag_replays(arrivals)
    return flagged.select("arrival", F.hex("nonce").alias("nonce_hex"), "replay")


def packet_defense_verdicts(arrivals: DataFrame, key: bytes, authenticate_first: bool = False) -> DataFrame:
    """One verdict per arrival: replay, tampered, alert or benign; the cryptographic layer
    is checked before the detector, and only verified records reach the detector."""
    out = envelope.layered_verdicts(arrivals, key, authenticate_first)
    return out.select("arrival", "record_id", "verdict")


def defense_coverage(arrivals: DataFrame, key: bytes) -> DataFrame:
    """Per class (column ``label`` of the arrivals): share of records stopped by the
    cryptographic layer, by the detector, and by either."""
    verdicts = envelope.layered_verdicts(arrivals, key)
    return envelope.defense_coverage(verdicts, "label")


def seal_unlinkability_audit(sealed: DataFrame, key: bytes) -> DataFrame:
    """Plaintexts sealed more than once, and whether any two copies share a ciphertext."""
    return envelope.unlinkability_audit(sealed, key)


SEALED_ARRIVAL_SCHEMA = "arrival bigint, nonce binary, ciphertext binary"


def stream_replay_filter(spark: SparkSession, folder: str, key: bytes, output: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read sealed arrivals (Parquet files in ``folder``) as a stream and pass each
    nonce's first verified arrival; records whose tag fails never mark a nonce.  Seen
    nonces live in the checkpointed state, so a restart passes no nonce twice."""
    envelope.validate_key(key)
    reader = spark.readStream.schema(SEALED_ARRIVAL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    kept = jobs.replay_filter(reader.parquet(folder), key)
    out = output_path(spark, output, "replay_filter-out")
    sinks.run_to_end(sinks.changelog(kept, out, checkpoint or f"{out}-checkpoint"))
    return sinks.read_changelog(spark, out, ["nonce"], kept.schema).select("arrival", "record_id")


TRANSMISSION_SCHEMA = "record_id bigint, copy int, nonce binary, ciphertext binary"
DETECTION_SCHEMA = "record_id bigint, copy int, status string, predicted_label string"


def start_sealed_detection(spark: SparkSession, folder: str, key: bytes, model_path: str, output: str, checkpoint: str,
                           interval: str | None = None, max_files_per_trigger: int | None = None,
                           kafka_servers: str | None = None, alert_topic: str = f"{TOPIC}-alerts") -> StreamingQuery:
    """Guard a stream of sealed flow messages: reject replays and altered records, classify the others with a
    saved model, and publish every flow that it takes for an attack.

    ``folder`` holds the arrivals as Parquet files.  Verdicts go to ``<output>/verdicts``; alerts go to
    ``<output>/alerts``, or to a topic if there is a broker.  With an ``interval`` such as ``10 seconds`` the
    stream runs until it is stopped, else until the arrivals are used up.  A restart with the same
    ``checkpoint`` goes on where the stream stopped: files hold each verdict and alert once, while a topic
    may get the alerts of an interrupted micro-batch again."""
    start(spark)
    envelope.validate_key(key)
    model = PipelineModel.load(model_path)
    reader = spark.readStream.schema(TRANSMISSION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    # Features are read and cleaned before arrivals are brought together by nonce: they are far smaller than texts.
    arrivals = jobs.opened_arrivals(reader.parquet(folder), key)
    fields = ", ".join(f"{name} string" for name in FEATURES)
    arrivals = arrivals.withColumn("flow", F.from_json("payload", fields))
    arrivals = clean_flows(arrivals.select("record_id", "copy", "nonce", "new", F.col("payload").isNotNull().alias("opened"), "flow.*"))

    def judge(batch: DataFrame, batch_id: int) -> None:
        judged = jobs.arrival_statuses(batch, F.col("opened")).persist()
        try:
            verdicts = score(model, judged.where("status = 'pass'")).select("record_id", "copy", "status", "predicted_label")
            rejected = judged.where("status <> 'pass'").select("record_id", "copy", "status")
            sinks.write_batch(verdicts.unionByName(rejected, allowMissingColumns=True), f"{output}/verdicts", batch_id)
        finally:
            judged.unpersist()
        written = spark.read.schema(DETECTION_SCHEMA).parquet(f"{output}/verdicts/batch_id={batch_id}")
        alerts = written.where("predicted_label <> 'BENIGN'").drop("status")
        if kafka_servers:
            messages = alerts.select(F.col("record_id").cast("string").alias("key"), F.to_json(F.struct("*")).alias("value"))
            (messages.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
             .option("topic", alert_topic).save())
        else:
            sinks.write_batch(alerts, f"{output}/alerts", batch_id)

    return sinks.each_batch(arrivals, judge, checkpoint, processing_time=interval)


def sealed_stream_detection(spark: SparkSession, folder: str, key: bytes, model_path: str, output: str | None = None,
                            checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Judge all sealed arrivals that are there, and return every verdict so far: one row for each arrival."""
    out = output_path(spark, output, "sealed_detection")
    sinks.run_to_end(start_sealed_detection(spark, folder, key, model_path, out, checkpoint or f"{out}-checkpoint",
                                            max_files_per_trigger=max_files_per_trigger))
    make_folder(spark, f"{out}/verdicts")
    return spark.read.schema(DETECTION_SCHEMA).parquet(f"{out}/verdicts").select("record_id", "copy", "status", "predicted_label")
