"""Header normalisation, casting and invalid-value handling for flow tables.

Every function is one projection (or one filter), so Spark fuses a whole cleaning chain
into a single whole-stage-codegen step next to the scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.schema import FEATURES, IDENTITY_COLUMNS

_WHITESPACE_RUN = re.compile(r"\s+")
INF = float("inf")


def normalized_name(name: str, style: str = "underscore") -> str:
    """``trim`` strips outer white space; ``underscore`` also turns inner runs into '_'."""
    stripped = name.strip()
    if style == "trim":
        return stripped
    if style == "underscore":
        return _WHITESPACE_RUN.sub("_", stripped)
    raise ValueError(f"unknown header style {style!r}")


def normalize_headers(df: DataFrame, style: str = "underscore") -> DataFrame:
    """Rename columns to normalised names; fail if two names become equal."""
    names = [normalized_name(c, style) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"headers {seen[new]!r} and {original!r} both normalise to {new!r}")
        seen[new] = original
    return df.toDF(*names)


def select_features(df: DataFrame, exclude: Iterable[str] = IDENTITY_COLUMNS,
                    numeric_only: bool = True) -> list[str]:
    """Feature columns: every column not excluded (names compared after normalising)."""
    excluded = {normalized_name(c) for c in exclude}
    numeric = {"byte", "short", "integer", "long", "float", "double", "decimal"}
    out = []
    for field in df.schema.fields:
        if normalized_name(field.name) in excluded:
            continue
        if numeric_only and field.dataType.typeName() not in numeric:
            continue
        out.append(field.name)
    return out


def cast_features(df: DataFrame, cols: Sequence[str] = FEATURES, dtype: str = "double") -> DataFrame:
    """Cast to ``dtype``; text that is no number becomes null instead of failing."""
    return df.withColumns({c: F.col(c).try_cast(dtype) for c in cols})


def finite_or(col: Column, value: float | None = 0.0) -> Column:
    """The value as double, with null, NaN and infinities replaced by ``value``."""
    x = col.try_cast("double")
    bad = x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(INF))
    return F.when(bad, F.lit(value).cast("double")).otherwise(x)


def is_finite(col: Column) -> Column:
    """True when the value is a non-null finite number."""
    x = col.try_cast("double")
    return F.coalesce(~(F.isnan(x) | (F.abs(x) == F.lit(INF))), F.lit(False))


def replace_non_finite(df: DataFrame, cols: Sequence[str] = FEATURES, value: float = 0.0) -> DataFrame:
    """Replace NaN, +Infinity and -Infinity; nulls stay null."""
    out = {}
    for c in cols:
        x = F.col(c)
        bad = F.isnan(x) | (F.abs(x) == F.lit(INF))
        out[c] = F.when(bad, F.lit(value)).otherwise(x)
    return df.withColumns(out)


def fill_missing(df: DataFrame, cols: Sequence[str] = FEATURES, value: float = 0.0) -> DataFrame:
    """Fill null and NaN in numeric columns; infinities stay."""
    return df.na.fill(value, subset=list(cols))


def drop_incomplete(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Drop rows with a null or NaN value in any of ``cols``; infinities stay."""
    return df.na.drop(subset=list(cols))


def clean_flows(df: DataFrame, features: Sequence[str] = FEATURES, policy: str = "zero") -> DataFrame:
    """The cleaning job as one projection.

    ``zero``: every feature becomes double, with null, NaN, infinities and unparsable
    text set to 0.0.  ``drop``: rows with any such feature are removed and the rest cast.
    """
    if policy == "zero":
        return df.withColumns({c: finite_or(F.col(c), 0.0) for c in features})
    if policy == "drop":
        keep = F.lit(True)
        for c in features:
            keep = keep & is_finite(F.col(c))
        return df.filter(keep).withColumns({c: F.col(c).try_cast("double") for c in features})
    raise ValueError(f"unknown cleaning policy {policy!r}")


def filter_traffic(df: DataFrame, attacks: bool, label: str = "label", benign: str = "BENIGN") -> DataFrame:
    """Keep attack rows (``attacks=True``) or benign rows; unlabelled rows are in neither."""
    from flowlens.functions.labels import is_attack, is_benign

    return df.filter(is_attack(label, benign) if attacks else is_benign(label, benign))
