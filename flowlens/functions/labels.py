"""Traffic labels: trimming and the attack / benign split.

A flow is an attack when its label, trimmed of outer spaces, is present and is not
``BENIGN`` (case kept).  A null label is neither attack nor benign.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.schema import BENIGN, LABEL


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed_label(label: str | Column = LABEL) -> Column:
    """The stored label without outer spaces; inner characters and case are kept."""
    return F.trim(_col(label))


def is_attack(label: str | Column = LABEL, benign: str = BENIGN) -> Column:
    """True for attack flows, false for benign and unlabelled ones (never null)."""
    t = trimmed_label(label)
    return F.coalesce(t.isNotNull() & (t != F.lit(benign)), F.lit(False))


def is_benign(label: str | Column = LABEL, benign: str = BENIGN) -> Column:
    """True for benign flows, false for attacks and unlabelled ones (never null)."""
    return F.coalesce(trimmed_label(label) == F.lit(benign), F.lit(False))
