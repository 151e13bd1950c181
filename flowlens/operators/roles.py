"""Role graphs: hosts typed by the traffic they first appear in.

For a labelled graph view, each flow gets a role and a colour from its label (attacks are
``Attacker`` / red, benign flows ``User`` / green; unlabelled flows are left out).  A host
takes its type from its first appearance: attacks come before benign flows, then flows by
time and record id, and within a flow the source before the destination.  A host first
seen as a source takes that flow's role; one first seen as a destination has no type.
Relationships are the distinct (src, dst, label, port, colour) combinations.

Typing is one ``min_by`` aggregation per host over its appearances, so a host with a third
of all flows is resolved with map-side partial aggregates, not a sort in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.draws import keyed_uniform, salt
from flowlens.functions.labels import is_attack, is_benign, trimmed_label
from flowlens.schema import LABEL

ATTACKER, USER = "Attacker", "User"
RED, GREEN = "red", "green"
DEFAULT_VICTIM = "192.168.10.50"


def _role(label: str) -> tuple[Column, Column]:
    role = F.when(is_attack(label), F.lit(ATTACKER)).when(is_benign(label), F.lit(USER))
    color = F.when(is_attack(label), F.lit(RED)).when(is_benign(label), F.lit(GREEN))
    return role, color


def assign_role_endpoints(df: DataFrame, victim: str = DEFAULT_VICTIM, seed: int = 42, key: str = "record_id",
                          label: str = LABEL) -> DataFrame:
    """Stand-in addresses for anonymised flows by role: benign flows join two hosts of
    192.168.1.2-254; attacks go from 203.0.1-113.1-255 to the victim.  Adds src, dst, role
    and color.  Role addresses encode the label, so they must never be model features."""

    def draw(name: str, low: int, high: int) -> Column:
        u = keyed_uniform(key, salt(seed, f"role:{name}"))
        return (F.lit(low) + F.floor(u * F.lit(high - low + 1))).cast("int").cast("string")

    role, color = _role(label)
    attack = is_attack(label)
    src = F.when(attack, F.concat(F.lit("203.0."), draw("a", 1, 113), F.lit("."), draw("b", 1, 255))).otherwise(
        F.concat(F.lit("192.168.1."), draw("s", 2, 254))
    )
    dst = F.when(attack, F.lit(victim)).otherwise(F.concat(F.lit("192.168.1."), draw("d", 2, 254)))
    out = df.withColumns({"src": src, "dst": dst, "role": role, "color": color})
    return out.filter(F.col("role").isNotNull())


def role_graph(df: DataFrame, src: str = "source_ip", dst: str = "destination_ip", port: str = "destination_port",
               label: str = LABEL, ts: str = "ts", key: str = "record_id",
               victim: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed host nodes ``(ip, type)`` and distinct relationships
    ``(src, dst, label, port, color)``.  With ``victim`` that host is in the graph, with
    type 'Victim', even if it has no flows."""
    role, color = _role(label)
    flows = df.select(
        F.col(src).alias("src"), F.col(dst).alias("dst"), trimmed_label(label).alias("label"),
        F.col(port).alias("port"), F.col(ts).alias("ts"), F.col(key).alias("key"),
        role.alias("role"), color.alias("color"), is_benign(label).cast("int").alias("benign"),
    ).filter(F.col("role").isNotNull())
    order = [F.col("benign"), F.col("ts"), F.col("key")]
    appearances = flows.select(
        F.inline(F.array(
            F.struct(F.col("src").alias("ip"), F.struct(*order, F.lit(0).alias("side")).alias("o"),
                     F.col("role").alias("type")),
            F.struct(F.col("dst").alias("ip"), F.struct(*order, F.lit(1).alias("side")).alias("o"),
                     F.lit(None).cast("string").alias("type")),
        ))
    )
    nodes = appearances.groupBy("ip").agg(F.min_by("type", "o").alias("type"))
    if victim is not None:
        node = df.sparkSession.range(1).select(F.lit(victim).alias("ip"), F.lit("Victim").alias("type"))
        nodes = nodes.filter(~F.col("ip").eqNullSafe(F.lit(victim))).union(node)
    rels = flows.select("src", "dst", "label", "port", "color").distinct()
    return nodes, rels
