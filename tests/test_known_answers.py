"""Small inputs with known answers: cleaning, rules, PageRank, metrics, sealing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowlens.operators import cleaning, envelope, rules
from flowlens.operators.features import feature_pipeline

INF = float("inf")


def test_cleaning_table(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, float("nan")), (4, INF), (5, -INF)], "k int, x double")
    got = {r.k: r for r in cleaning.replace_non_finite(df, ["x"]).collect()}
    assert got[1].x == 1.0 and got[2].x is None and got[3].x == 0.0 and got[4].x == 0.0 and got[5].x == 0.0
    got = {r.k: r.x for r in cleaning.fill_missing(df, ["x"]).collect()}
    assert got[1] == 1.0 and got[2] == 0.0 and got[3] == 0.0 and got[4] == INF
    kept = {r.k for r in cleaning.drop_incomplete(df, ["x"]).collect()}
    assert kept == {1, 4, 5}
    got = {r.k: r.x for r in cleaning.clean_flows(df, ["x"], "zero").collect()}
    assert got == {1: 1.0, 2: 0.0, 3: 0.0, 4: 0.0, 5: 0.0}
    assert {r.k for r in cleaning.clean_flows(df, ["x"], "drop").collect()} == {1}


def test_unparsable_text_becomes_zero(spark):
    df = spark.createDataFrame([("12.5",), ("abc",), ("",), ("Infinity",), ("NaN",)], "x string")
    assert [r.x for r in cleaning.clean_flows(df, ["x"]).collect()] == [12.5, 0.0, 0.0, 0.0, 0.0]


def test_header_normalisation_and_collision(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["  Flow   Duration ", "Total Fwd\tPackets", "Flow Bytes/s"])
    assert cleaning.normalize_headers(df).columns == ["Flow_Duration", "Total_Fwd_Packets", "Flow_Bytes/s"]
    assert cleaning.normalize_headers(df, "trim").columns == ["Flow   Duration", "Total Fwd\tPackets", "Flow Bytes/s"]
    clash = spark.createDataFrame([(1, 2)], ["Flow Duration", " Flow  Duration"])
    with pytest.raises(ValueError):
        cleaning.normalize_headers(clash)


@pytest.mark.parametrize(
    "duration,packets,long_flow,slow_dos",
    [(12000, 3, "alert", "alert"), (9999, 3, "benign", "benign"), (10000, 3, "benign", "benign"),
     (12000, 5, "alert", "benign"), (10001, 4, "alert", "alert")],
)
def test_rules(spark, duration, packets, long_flow, slow_dos):
    df = spark.createDataFrame([(duration, packets)], "flow_duration long, total_fwd_packets long")
    assert rules.rule_long_flow(df).first().verdict == long_flow
    assert rules.rule_slow_dos(df).first().verdict == slow_dos


def _edges(spark, pairs):
    return spark.createDataFrame([(str(a), str(b)) for a, b in pairs], "src string, dst string")


def _plain_rank(pairs, rounds, converged=False):
    """The rank recurrence over (source, target) pairs, written out for small graphs."""
    hosts = sorted({h for pair in pairs for h in pair})
    out = {h: sum(a == h for a, _ in pairs) for h in hosts}
    n = len(hosts)
    rank = {h: 1 / n if converged else 1.0 for h in hosts}
    for _ in range(rounds):
        idle = sum(r for h, r in rank.items() if not out[h]) / n if converged else 0.0
        rank = {h: (0.15 / n if converged else 0.15)
                + 0.85 * (idle + sum(rank[a] / out[a] for a, b in pairs if b == h)) for h in hosts}
    total = sum(rank.values())
    return {h: r if converged else r * n / total for h, r in rank.items()}


WHEEL = [("hub", f"r{i}") for i in range(3)] + [(f"r{i}", f"r{(i + 1) % 3}") for i in range(3)] + [
    ("r0", "hub"), ("r1", "sink"), ("in", "hub")]


# Rows are actual classes, columns predicted ones.
CONFUSION = [[8, 1, 1], [3, 5, 0], [0, 1, 3]]


def test_label_index_and_scaling(spark):
    labels = spark.createDataFrame([("z", 1.0), ("z", 2.0), ("b", 3.0), ("a", 2.0)], "label string, x double")
    indexer, _, _ = feature_pipeline(labels, ["x"], center=True)
    assert list(indexer.labels) == ["z", "a", "b"]
    df = spark.createDataFrame([("a", 1.0, 5.0), ("a", 2.0, 5.0), ("a", 3.0, 5.0)], "label string, x double, c double")
    _, _, centred = feature_pipeline(df, ["x", "c"], center=True)
    assert sorted(tuple(r.features.toArray()) for r in centred.collect()) == [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)]
    _, _, plain = feature_pipeline(df, ["x", "c"], center=False)
    assert sorted(tuple(r.features.toArray()) for r in plain.collect()) == [(1.0, 0.0), (2.0, 0.0), (3.0, 0.0)]


# AES-256-GCM with an all-zero key and nonce over 16 zero bytes (a published test vector).
ZERO_CIPHERTEXT = bytes.fromhex("CEA7403D4D606B6E074EC5D3BAF39D18D0D1C8A799996BF0265B98B5D48AB919")


def test_aes_gcm_known_answer(spark):
    df = spark.createDataFrame([(bytes(12), ZERO_CIPHERTEXT)], "nonce binary, ciphertext binary")
    assert df.select(envelope.opened_payload(bytes(32))).first()[0] == bytes(16)
    enc = spark.range(1).select(
        F.aes_encrypt(F.lit(bytes(16)), F.lit(bytes(32)), F.lit("GCM"), F.lit("DEFAULT"), F.lit(bytes(12)))
    ).first()[0]
    assert enc[12:] == ZERO_CIPHERTEXT


def test_wrong_key_length_refused(spark):
    with pytest.raises(ValueError):
        envelope.validate_key(bytes(24))
    with pytest.raises(ValueError):
        envelope.seal_records(spark.range(1).withColumnRenamed("id", "record_id"), b"short")


def _flip(b: bytes) -> bytes:
    return b[:-1] + bytes([b[-1] ^ 1])


def test_packet_sequence(spark):
    key = bytes(range(32))  # made up for the test
    flows = spark.createDataFrame(
        [(1, None, "10.0.0.1", 443, 500, "BENIGN"), (2, None, "10.0.0.2", 80, 50000, "DoS Hulk"),
         (3, None, "10.0.0.3", 443, 500, "BENIGN")],
        "record_id long, ts timestamp, source_ip string, destination_port int, flow_duration long, label string",
    )
    sealed = {r.record_id: (bytes(r.nonce), bytes(r.ciphertext)) for r in envelope.seal_records(flows, key).collect()}
    a, b, c = sealed[1], sealed[2], sealed[3]
    arrivals = spark.createDataFrame(
        [(1, a[0], a[1]), (2, a[0], a[1]), (3, a[0], _flip(a[1])), (4, b[0], b[1]), (5, c[0], _flip(c[1])),
         (6, c[0], c[1])],
        "arrival long, nonce binary, ciphertext binary",
    )
    default = {r.arrival: r.verdict for r in envelope.layered_verdicts(arrivals, key).collect()}
    assert default == {1: "benign", 2: "replay", 3: "replay", 4: "alert", 5: "tampered", 6: "replay"}
    auth = {r.arrival: r.verdict for r in envelope.layered_verdicts(arrivals, key, authenticate_first=True).collect()}
    assert auth == {1: "benign", 2: "replay", 3: "tampered", 4: "alert", 5: "tampered", 6: "benign"}


def test_sealing_laws(spark):
    key = bytes(16)  # made up for the test
    flows = spark.createDataFrame(
        [(i, None, "10.0.0.1", 443, 500, "BENIGN") for i in range(50)],
        "record_id long, ts timestamp, source_ip string, destination_port int, flow_duration long, label string",
    )
    sealed = envelope.seal_records(flows, key).checkpoint()
    opened = envelope.open_records(sealed.withColumn("arrival", F.col("record_id")), key)
    rows = opened.select("record_id", "ok", F.col("payload.record_id").alias("inner"),
                         F.length("ciphertext").alias("n")).orderBy("record_id").collect()
    assert all(r.ok and r.inner == r.record_id for r in rows)
    nonces = {bytes(r.nonce) for r in sealed.collect()}
    assert len(nonces) == 50
    lengths = flows.orderBy("record_id").select(F.length(F.encode(envelope.payload_json(), "UTF-8")).alias("p")).collect()
    assert [r.n for r in rows] == [p.p + 16 for p in lengths]
    content = [f for f in envelope.PAYLOAD_FIELDS if f[0] not in ("record_id", "ts")]
    same = envelope.seal_records(flows, key, envelope.payload_json(content), keep=()).checkpoint()
    audit = envelope.unlinkability_audit(same, key).collect()
    assert len(audit) == 1 and audit[0].copies == 50 and audit[0].distinct_ciphertexts == 50 and not audit[0].linked
