"""Column names and types of the flow tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 31 numeric flow features, in table order: destination_port, protocol, then
# flow_duration through idle_mean.  Every model, profile and cleaning job uses this list.
FEATURES: tuple[str, ...] = (
    "destination_port",
    "protocol",
    "flow_duration",
    "total_fwd_packets",
    "total_backward_packets",
    "total_length_fwd_packets",
    "total_length_bwd_packets",
    "fwd_packet_length_max",
    "fwd_packet_length_mean",
    "bwd_packet_length_max",
    "bwd_packet_length_mean",
    "flow_bytes_s",
    "flow_packets_s",
    "flow_iat_mean",
    "flow_iat_std",
    "flow_iat_max",
    "flow_iat_min",
    "fwd_iat_total",
    "bwd_iat_total",
    "fin_flag_count",
    "syn_flag_count",
    "rst_flag_count",
    "psh_flag_count",
    "ack_flag_count",
    "down_up_ratio",
    "average_packet_size",
    "init_win_bytes_forward",
    "init_win_bytes_backward",
    "act_data_pkt_fwd",
    "active_mean",
    "idle_mean",
)

# Identity columns are carried through cleaning and are never model features.
IDENTITY_COLUMNS: tuple[str, ...] = (
    "record_id",
    "flow_id",
    "source_ip",
    "source_port",
    "destination_ip",
    "ts",
    "capture_file",
    "label",
)

LABEL = "label"
BENIGN = "BENIGN"

# flow_records as the exporter writes it, in table order.
FLOW_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("flow_id", T.StringType()),
        T.StructField("source_ip", T.StringType()),
        T.StructField("source_port", T.IntegerType()),
        T.StructField("destination_ip", T.StringType()),
        T.StructField("destination_port", T.IntegerType()),
        T.StructField("protocol", T.IntegerType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("capture_file", T.StringType()),
        T.StructField("flow_duration", T.LongType()),
        T.StructField("total_fwd_packets", T.LongType()),
        T.StructField("total_backward_packets", T.LongType()),
        T.StructField("total_length_fwd_packets", T.LongType()),
        T.StructField("total_length_bwd_packets", T.LongType()),
        T.StructField("fwd_packet_length_max", T.DoubleType()),
        T.StructField("fwd_packet_length_mean", T.DoubleType()),
        T.StructField("bwd_packet_length_max", T.DoubleType()),
        T.StructField("bwd_packet_length_mean", T.DoubleType()),
        T.StructField("flow_bytes_s", T.DoubleType()),
        T.StructField("flow_packets_s", T.DoubleType()),
        T.StructField("flow_iat_mean", T.DoubleType()),
        T.StructField("flow_iat_std", T.DoubleType()),
        T.StructField("flow_iat_max", T.DoubleType()),
        T.StructField("flow_iat_min", T.DoubleType()),
        T.StructField("fwd_iat_total", T.DoubleType()),
        T.StructField("bwd_iat_total", T.DoubleType()),
        T.StructField("fin_flag_count", T.IntegerType()),
        T.StructField("syn_flag_count", T.IntegerType()),
        T.StructField("rst_flag_count", T.IntegerType()),
        T.StructField("psh_flag_count", T.IntegerType()),
        T.StructField("ack_flag_count", T.IntegerType()),
        T.StructField("down_up_ratio", T.DoubleType()),
        T.StructField("average_packet_size", T.DoubleType()),
        T.StructField("init_win_bytes_forward", T.IntegerType()),
        T.StructField("init_win_bytes_backward", T.IntegerType()),
        T.StructField("act_data_pkt_fwd", T.LongType()),
        T.StructField("active_mean", T.DoubleType()),
        T.StructField("idle_mean", T.DoubleType()),
        T.StructField("label", T.StringType()),
    ]
)

FLOW_COLUMNS: tuple[str, ...] = tuple(f.name for f in FLOW_RECORDS_SCHEMA.fields)

# The flow topic as a consumer receives it.
FLOW_MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Stored predictions of scoring runs.
MODEL_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("predicted_label", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("run_id", T.StringType()),
    ]
)

# Keys of a flow message value, as the traffic producer writes them (trimmed exporter headers).
MESSAGE_KEYS: tuple[str, ...] = (
    "Flow ID",
    "Source IP",
    "Source Port",
    "Destination IP",
    "Destination Port",
    "Protocol",
    "Timestamp",
    "Flow Duration",
    "Total Fwd Packets",
    "Total Backward Packets",
    "Total Length of Fwd Packets",
    "Total Length of Bwd Packets",
    "Flow Bytes/s",
    "Flow Packets/s",
    "Flow IAT Mean",
    "SYN Flag Count",
    "Init_Win_bytes_forward",
    "Label",
)

# The numeric message fields and the flow-table feature each one carries.
MESSAGE_FEATURES: tuple[tuple[str, str], ...] = (
    ("Destination Port", "destination_port"),
    ("Protocol", "protocol"),
    ("Flow Duration", "flow_duration"),
    ("Total Fwd Packets", "total_fwd_packets"),
    ("Total Backward Packets", "total_backward_packets"),
    ("Total Length of Fwd Packets", "total_length_fwd_packets"),
    ("Total Length of Bwd Packets", "total_length_bwd_packets"),
    ("Flow Bytes/s", "flow_bytes_s"),
    ("Flow Packets/s", "flow_packets_s"),
    ("Flow IAT Mean", "flow_iat_mean"),
    ("SYN Flag Count", "syn_flag_count"),
    ("Init_Win_bytes_forward", "init_win_bytes_forward"),
)

TOPIC = "network-flows"
