"""Column expressions shared by the operators; all are built-in Spark functions."""

from flowlens.functions.draws import keyed_uniform
from flowlens.functions.labels import is_attack, is_benign, trimmed_label
from flowlens.functions.rules import long_flow_verdict, slow_dos_verdict

__all__ = [
    "keyed_uniform",
    "is_attack",
    "is_benign",
    "trimmed_label",
    "long_flow_verdict",
    "slow_dos_verdict",
]
