"""A scaled training and test matrix of flows, for learners outside Spark as well."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.draws import keyed_uniform, salt
from flowlens.functions.labels import trimmed_label
from flowlens.operators.cleaning import is_finite
from flowlens.operators.dedup import dedup_records
from flowlens.operators.profile import label_index_table
from flowlens.plans.common import Report, flows, output_path, report_to_log, start
from flowlens.schema import FEATURES
from flowlens.session import materialize, remove_own_folder


def export_matrix(raw: DataFrame, output: str, train_share: float = 0.8, seed: int = 42,
                  report: Report = report_to_log) -> DataFrame:
    """Write ``record_id, part, label_index, features`` of every usable flow to ``<output>/matrix``, train and
    test apart.

    Flows without a label or with a null, NaN or infinite feature are skipped, and so are test flows whose
    label no train flow has; the report counts them by reason.  Flows that are equal in all features share
    a part: the draw depends on a fingerprint of their values, in which 0.0 and -0.0 are one value.
    Features are scaled by mean and sample standard deviation of the train part, and are 0 where it is 0.
    ``<output>/scaling`` and ``<output>/labels`` keep what scoring jobs need to do the same."""
    spark = raw.sparkSession
    start(spark)
    values = F.array(*(F.col(c).cast("double") + F.lit(0.0) for c in FEATURES))
    complete = F.lit(True)
    for c in FEATURES:
        complete = complete & is_finite(F.col(c))
    reason = F.when(trimmed_label("label").isNull(), "no label").when(~complete, "invalid feature")
    rows = dedup_records(raw.select("record_id", "label", *FEATURES)).select(
        "record_id", trimmed_label("label").alias("label"), values.alias("x"), reason.alias("reason"))
    print_of = F.concat_ws(":", F.xxhash64("x"), F.hash("x"))
    part = F.when(keyed_uniform(print_of, salt(seed, "matrix")) < train_share, "train").otherwise("test")
    rows, path, seen = materialize(rows.withColumn("part", part), "matrix-rows", observe=[
        F.count_if(F.col("reason") == why).alias(why) for why in ("no label", "invalid feature")])

    usable = rows.where("reason IS NULL").drop("reason")
    train = usable.where("part = 'train'")
    labels = label_index_table(train).select("label", "label_index")
    labels.write.mode("overwrite").parquet(f"{output}/labels")
    each = train.select(F.posexplode("x").alias("position", "value")).groupBy("position").agg(
        F.avg("value").alias("mean"), F.coalesce(F.stddev_samp("value"), F.lit(0.0)).alias("deviation"))
    names = F.array(*map(F.lit, FEATURES))
    each.select(names[F.col("position")].alias("feature"), "position", "mean", "deviation").write.mode("overwrite").parquet(
        f"{output}/scaling")
    scaling = spark.read.parquet(f"{output}/scaling").orderBy("position").collect()  # a row for each feature
    known = spark.read.parquet(f"{output}/labels")

    scaled = [(F.col("x")[r["position"]] - r["mean"]) / r["deviation"] if r["deviation"] else F.lit(0.0) for r in scaling]
    matrix = usable.join(F.broadcast(known), "label").select(  # a row for each label
        "record_id", "part", "label_index", F.array(*scaled).cast("array<double>").alias("features"))
    matrix.write.mode("overwrite").partitionBy("part").parquet(f"{output}/matrix")
    unknown = usable.join(known, "label", "left_anti").count()
    report(f"flows skipped: {seen | {'label only in test': unknown}}")
    remove_own_folder(spark, path)
    return spark.read.schema("record_id long, label_index double, features array<double>, part string").parquet(
        f"{output}/matrix").select("record_id", "part", "label_index", "features")


def training_matrix_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Turn all flows into a scaled training and test matrix, and save its scaling and label indexes."""
    return export_matrix(flows(spark, data_dir), output_path(spark, output, "training_matrix"))
