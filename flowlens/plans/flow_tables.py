"""Flow-table jobs: ingest and clean exports, de-duplicate, partition, sample, apply rules.

The ``*_SQL`` constants state results in DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.draws import draw_sql, salt
from flowlens.functions.timeutil import utc_day
from flowlens.operators import dedup, rules, sampling
from flowlens.operators.cleaning import clean_flows, normalize_headers
from flowlens.plans.common import Report, flows, output_path, report_to_log, show_text, start
from flowlens.schema import FEATURES, FLOW_COLUMNS
from flowlens.sources.csv_io import read_flow_csv
from flowlens.sources.sinks import write_parquet
from flowlens.sources.versions import load_delivery

IDENTITY_TYPES = {"record_id": "bigint", "source_port": "int", "ts": "timestamp"}
CLEAN_COLUMNS = ("record_id", "flow_id", "source_ip", "source_port", "destination_ip", "ts", "capture_file", "label")


def clean_table(df: DataFrame) -> DataFrame:
    """Typed identity columns and the 31 features as double with invalid values 0.0."""
    typed = df.withColumns({c: F.col(c).try_cast(t) for c, t in IDENTITY_TYPES.items() if c in df.columns})
    cleaned = clean_flows(typed, FEATURES, policy="zero")
    return cleaned.select(*CLEAN_COLUMNS, *FEATURES)


def clean_flow_export(spark: SparkSession, csv_paths: str | list[str], output: str,
                      report: Report = report_to_log) -> DataFrame:
    """Ingest headed CSV flow exports, normalise headers, set invalid feature values to 0.0
    and write the cleaned table as Parquet, replacing earlier output.

    Headers are trimmed and inner white-space runs become '_'; if two headers then
    collide the job fails before reading any rows."""
    start(spark)
    raw = normalize_headers(read_flow_csv(spark, csv_paths), "underscore")
    missing = [c for c in (*CLEAN_COLUMNS, *FEATURES) if c not in raw.columns]
    if missing:
        raise ValueError(f"flow export lacks columns {missing}")
    write_parquet(clean_table(raw), output)
    cleaned = spark.read.parquet(output)
    report(f"cleaned flow table: {cleaned.count()} rows")
    report("schema: " + cleaned.schema.simpleString())
    return cleaned


def _clean_sql(c: str) -> str:
    x = f"CAST({c} AS DOUBLE)"
    return f"CASE WHEN {x} IS NULL OR isnan({x}) OR isinf({x}) THEN 0.0 ELSE {x} END AS {c}"


# The cleaned flow table: identity columns as stored, every feature as double with
# null, NaN and infinities set to 0.0.
CLEAN_FLOW_TABLE_SQL = (
    "SELECT " + ", ".join(CLEAN_COLUMNS) + ", " + ", ".join(_clean_sql(c) for c in FEATURES) + " FROM flow_records"
)

FLOW_DEDUP_SQL = (
    "SELECT " + ", ".join(FLOW_COLUMNS) + " FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS rn "
    "FROM flow_records) WHERE rn = 1"
)


def flow_dedup(spark: SparkSession, data_dir: str, output: str | None = None,
               report: Report = report_to_log) -> DataFrame:
    """Remove rows delivered twice (one row per record_id), report repeated rows and
    records whose content repeats under another record_id, and write the table."""
    from pyspark.sql import Observation

    df = flows(spark, data_dir)
    read = Observation("flow_dedup_input")
    unique = dedup.dedup_records(df.observe(read, F.count(F.lit(1)).alias("rows")))
    path = output_path(spark, output, "flow_dedup")
    unique.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path).select(*FLOW_COLUMNS)
    stats = dedup.duplicate_report(written).first()
    report(
        f"repeated rows removed: {read.get['rows'] - stats['records']}; "
        f"records whose content repeats under another record_id: {stats['records_with_repeated_content']}"
    )
    return written


PARTITIONED_FLOW_EXPORT_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(DISTINCT record_id) AS rows,
       min(record_id) AS min_record_id, max(record_id) AS max_record_id
FROM flow_records GROUP BY 1
"""


def partitioned_flow_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the cleaned, de-duplicated flow table partitioned by UTC capture day,
    replacing only the days written (a large day is written by several tasks); returns rows and record range per written day."""
    df = clean_table(dedup.dedup_records(flows(spark, data_dir))).withColumn("day", utc_day("ts"))
    path = output_path(spark, output, "partitioned_flows")
    write_parquet(df.hint("rebalance", "day"), path, partition_by=["day"], dynamic=True)
    written = df.select("day").distinct()
    stored = spark.read.parquet(path).join(written, "day", "left_semi")
    return stored.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"), F.min("record_id").alias("min_record_id"),
        F.max("record_id").alias("max_record_id"),
    )


LONG_FLOW_ALERTS_SQL = """
SELECT record_id, flow_duration, CASE WHEN flow_duration > 10000 THEN 'alert' ELSE 'benign' END AS verdict
FROM flow_records
"""


def long_flow_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on every flow whose duration exceeds 10000."""
    return rules.rule_long_flow(flows(spark, data_dir).select("record_id", "flow_duration"))


SLOW_DOS_ALERTS_SQL = """
SELECT record_id, flow_duration, total_fwd_packets,
       CASE WHEN flow_duration > 10000 AND total_fwd_packets < 5 THEN 'alert' ELSE 'benign' END AS verdict
FROM flow_records
"""


def slow_dos_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on long flows that send few packets."""
    return rules.rule_slow_dos(flows(spark, data_dir).select("record_id", "flow_duration", "total_fwd_packets"))


EVASION_PROBE_SQL = """
WITH f AS (SELECT trim(label) AS label,
                  coalesce(flow_duration > 10000 AND total_fwd_packets < 5, false) AS before,
                  coalesce(flow_duration * (9999.0 / 12000.0) > 10000 AND total_fwd_packets < 5, false) AS after
           FROM flow_records)
SELECT label, count(*) AS flows, count(*) FILTER (WHERE before) AS alerts_before,
       count(*) FILTER (WHERE after) AS alerts_after, count(*) FILTER (WHERE before AND NOT after) AS evaded,
       count(*) FILTER (WHERE after AND NOT before) AS new_alerts
FROM f GROUP BY 1
"""


def evasion_probe(spark: SparkSession, data_dir: str, factor: float = 9999 / 12000) -> DataFrame:
    """How many slow-DoS alerts disappear when attackers shorten durations by ``factor``."""
    return rules.evasion_probe(flows(spark, data_dir), factor)


BERNOULLI_FLOW_SAMPLE_SQL = (
    "SELECT " + ", ".join(FLOW_COLUMNS) + " FROM flow_records WHERE "
    + draw_sql("record_id", salt(42, "sample")) + " < 0.1"
)


def bernoulli_flow_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of flows; rows sharing a record_id go together."""
    return sampling.sample_flows(flows(spark, data_dir), fraction, seed)


TRAIN_TEST_SPLIT_SQL = (
    "SELECT record_id, CASE WHEN " + draw_sql("record_id", salt(42, "split"))
    + " < 0.8 THEN 'train' ELSE 'test' END AS split FROM flow_records"
)


def train_test_split(spark: SparkSession, data_dir: str, weights: tuple[float, float] = (0.8, 0.2),
                     seed: int = 42) -> DataFrame:
    """Every row with its side of a repeatable 80/20 split by record_id."""
    return flows(spark, data_dir).select("record_id", sampling.split_column(weights, seed).alias("split"))


def stratified_flow_sample(spark: SparkSession, data_dir: str, attacks: int = 100, benign: int = 50,
                           seed: int = 42) -> DataFrame:
    """Exactly 100 attack flows and 50 benign flows drawn with replacement."""
    out = sampling.stratified_sample(flows(spark, data_dir), attacks, benign, seed)
    return out.select(*FLOW_COLUMNS, "stratum")


ASSIGN_PSEUDO_ENDPOINTS_SQL = (
    "SELECT record_id, '192.168.1.' || CAST(floor(" + draw_sql("record_id", salt(42, "endpoint:src"))
    + " * 255) AS INTEGER) AS src, '192.168.1.' || CAST(floor(" + draw_sql("record_id", salt(42, "endpoint:dst"))
    + " * 255) AS INTEGER) AS dst FROM flow_records"
)


def assign_pseudo_endpoints(spark: SparkSession, data_dir: str, layout: str = "one", hosts: int = 255,
                            seed: int = 42) -> DataFrame:
    """Stand-in source and destination addresses for graph jobs on anonymised flows."""
    out = sampling.assign_endpoints(flows(spark, data_dir).select("record_id"), layout, hosts, seed)
    return out.select("record_id", "src", "dst")


ROLE_ENDPOINTS_SQL = (
    "WITH f AS (SELECT record_id, trim(label) AS t FROM flow_records WHERE trim(label) IS NOT NULL)\n"
    "SELECT record_id,\n"
    "  CASE WHEN t <> 'BENIGN' THEN '203.0.' || CAST(1 + floor(" + draw_sql("record_id", salt(42, "role:a"))
    + " * 113) AS INTEGER) || '.' || CAST(1 + floor(" + draw_sql("record_id", salt(42, "role:b"))
    + " * 255) AS INTEGER)\n"
    "       ELSE '192.168.1.' || CAST(2 + floor(" + draw_sql("record_id", salt(42, "role:s")) + " * 253) AS INTEGER) END AS src,\n"
    "  CASE WHEN t <> 'BENIGN' THEN '192.168.10.50'\n"
    "       ELSE '192.168.1.' || CAST(2 + floor(" + draw_sql("record_id", salt(42, "role:d")) + " * 253) AS INTEGER) END AS dst,\n"
    "  CASE WHEN t <> 'BENIGN' THEN 'Attacker' ELSE 'User' END AS role,\n"
    "  CASE WHEN t <> 'BENIGN' THEN 'red' ELSE 'green' END AS color\n"
    "FROM f"
)


def role_endpoints(spark: SparkSession, data_dir: str, victim: str = "192.168.10.50", seed: int = 42) -> DataFrame:
    """Role-based stand-in addresses for labelled flows: benign flows join two hosts of
    192.168.1.2-254, attacks come from 203.0.1-113.1-255 and all hit one victim.  For graph
    views of anonymised exports; the addresses encode the label and are never features."""
    from flowlens.operators.roles import assign_role_endpoints

    out = assign_role_endpoints(flows(spark, data_dir).select("record_id", "label"), victim, seed)
    return out.select("record_id", "src", "dst", "role", "color")


def refresh_flow_table(delivered: DataFrame, table: str, delivery: str, report: Report = report_to_log) -> bool:
    """Load a delivery of capture files into the cleaned flow table in the folder ``table``.

    Each file replaces the rows that the table held for it, and other files stay.  Rows sent twice in a
    file load once.  Reports the rows added and replaced for each file; a delivery that was loaded before
    is skipped, and gives false.  ``flowlens.sources.versions.read_versioned`` reads the table."""
    start(delivered.sparkSession)
    changed = load_delivery(clean_table(dedup.dedup_records(delivered)), table, delivery)
    report(f"delivery {delivery}: " + ("loaded before, skipped" if changed is None else show_text(changed.orderBy("capture_file"), None)))
    return changed is not None
