"""Model jobs: training, comparison, cross-validation, drift, robustness, scoring.

All jobs start from the cleaned flow table (31 features as double, invalid values 0.0)
with labels trimmed and unlabelled rows dropped, and draw samples, splits and folds with
keyed draws on ``record_id``, so a job picks the same rows on any cluster.  Models are
MLlib pipelines; only model-sized results (metrics, a handful of rows) reach the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.labels import trimmed_label
from flowlens.operators import graph, metrics, sampling
from flowlens.operators.cleaning import clean_flows
from flowlens.operators.features import feature_pipeline, features_array
from flowlens.operators.models import (
    MODEL_NAMES,
    compare_models,
    cross_validate,
    cross_validate_models,
    evaluate_predictions,
    feature_importance,
    fit_flow_model,
    gaussian_nb_parameters as nb_parameters,
    make_classifier,
    prepare_training,
    score,
)
from flowlens.operators.profile import class_weights
from flowlens.plans.common import Report, flows, output_path, report_to_log, show_text
from flowlens.plans.flow_tables import clean_table
from flowlens.schema import FEATURES
from flowlens.session import cut_lineage
from flowlens.sources.sinks import read_metrics_json, write_metrics_json

SEED = 42
PROBE_FACTOR = 9999 / 12000


def labelled_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned flow table, labels trimmed, unlabelled rows dropped."""
    return prepare_training(clean_table(flows(spark, data_dir)))


def _label_indexer(labels: list[str], invalid: str = "skip") -> StringIndexerModel:
    return StringIndexerModel.from_labels(labels, inputCol="label", outputCol="label_index", handleInvalid=invalid)


def feature_sample_export(spark: SparkSession, data_dir: str, output: str | None = None, n: int = 100,
                          report: Report = report_to_log) -> DataFrame:
    """Clean strictly (drop rows with a null label or any null, NaN or infinite feature),
    index labels, standardise features with centring, and save the ``n`` kept rows with
    the smallest record_id as (record_id, label, label_index, features array)."""
    raw = flows(spark, data_dir)
    kept = clean_flows(raw, FEATURES, policy="drop").withColumn("label", trimmed_label("label"))
    kept = kept.filter(F.col("label").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _, _, scaled = feature_pipeline(kept, FEATURES, center=True)
        sample = scaled.orderBy("record_id").limit(n).select(
            "record_id", "label", "label_index", features_array("features").alias("features")
        )
        path = output_path(spark, output, "feature_sample")
        sample.write.mode("overwrite").parquet(path)
        report(f"rows read: {raw.count()}, rows kept: {kept.count()}")
    finally:
        kept.unpersist()
    return spark.read.parquet(path)


def _feature_sample_sql(n: int = 100) -> str:
    from flowlens.plans.profiling import _DOUBLE_FEATURES

    finite = " AND ".join(
        f"({c} IS NOT NULL AND NOT isnan({c}) AND NOT isinf({c}))" if c in _DOUBLE_FEATURES else f"{c} IS NOT NULL"
        for c in FEATURES
    )
    cols = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in FEATURES)
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in FEATURES)
    scaled = ", ".join(f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END" for c in FEATURES)
    return (
        f"WITH k AS (SELECT record_id, trim(label) AS label, {cols} FROM flow_records"
        f" WHERE label IS NOT NULL AND {finite}),\n"
        "li AS (SELECT label, CAST(row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS DOUBLE) AS label_index"
        " FROM k GROUP BY label),\n"
        f"st AS (SELECT {stats} FROM k)\n"
        f"SELECT record_id, label, label_index, [{scaled}] AS features FROM k JOIN li USING (label), st"
        f" ORDER BY record_id LIMIT {n}"
    )


# The first 100 strictly cleaned rows by record_id, labels indexed by falling count and
# features centred and scaled by the sample standard deviation of all kept rows.
FEATURE_SAMPLE_EXPORT_SQL = _feature_sample_sql(100)


def _split(df: DataFrame, fraction: float, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    return sampling.train_test_split(sampling.sample_flows(df, fraction, seed), (0.8, 0.2), seed)


def forest_train_evaluate(spark: SparkSession, data_dir: str, report: Report = report_to_log) -> DataFrame:
    """Train a 20-tree, depth-10 forest on a 10% sample (80% of it) and return per-row
    held-out predictions; test rows whose label was not seen in training are dropped."""
    train, test = _split(labelled_flows(spark, data_dir), 0.1)
    fitted = fit_flow_model(train, make_classifier("random_forest", trees=20, depth=10, seed=SEED), center=True)
    pred = score(fitted.model, _label_indexer(fitted.labels).transform(test))
    out = pred.select("record_id", "label", "label_index", "prediction").persist(StorageLevel.MEMORY_AND_DISK)
    f1 = metrics.evaluate_local(out, actual="label_index", predicted="prediction").get((), {}).get("weighted_f1")
    report("no test row was left" if f1 is None else f"held-out weighted F1: {f1:.4f}")
    report("sample predictions:\n" + show_text(out, 10))
    return out


def model_comparison(spark: SparkSession, data_dir: str, report: Report = report_to_log,
                     detected_output: str | None = None) -> DataFrame:
    """Train four classifiers on one split of a 10% sample and compare held-out accuracy
    and weighted F1; report the best model's confusion matrix and write all attack flows that it
    detected, with their record ids, as a Parquet table."""
    train, test = _split(labelled_flows(spark, data_dir), 0.1)
    params = {
        "logistic_regression": {"iterations": 10},
        "decision_tree": {"depth": 5},
        "random_forest": {"trees": 50, "depth": 10},
        "naive_bayes": {},
    }
    results = compare_models(train, test, MODEL_NAMES, FEATURES, True, params, keep=["record_id"])
    ok = [r for r in results if r["weighted_f1"] is not None]
    ranked = sorted(ok, key=lambda r: (-r["weighted_f1"], r["model"]))
    ranks = {r["model"]: i + 1 for i, r in enumerate(ranked)}
    if ranked:
        best = ranked[0]["predictions"].select("record_id", trimmed_label("label").alias("actual"),
                                               F.col("predicted_label").alias("predicted"))
        cells = metrics.confusion(best).orderBy("actual", "predicted")
        report(f"confusion matrix of {ranked[0]['model']}:\n" + show_text(cells, None))
        hits = best.filter((F.col("actual") != "BENIGN") & (F.col("actual") == F.col("predicted")))
        path = output_path(spark, detected_output, "detected_attacks")
        hits.write.mode("overwrite").parquet(path)
        report(f"correctly detected attack flows, all in {path}:\n" + show_text(spark.read.parquet(path)))
    rows = [(r["model"], r["accuracy"], r["weighted_f1"], ranks.get(r["model"]), r["error"]) for r in results]
    schema = "model string, accuracy double, weighted_f1 double, f1_rank int, error string"
    return spark.createDataFrame(rows, schema)


CV_SCHEMA = "fold int, train_rows bigint, test_rows bigint, weighted_f1 double, passed boolean"


def _cv_frame(spark: SparkSession, folds: list[dict], target: float, report: Report) -> DataFrame:
    scores = [f["weighted_f1"] for f in folds if f["weighted_f1"] is not None]
    mean = sum(scores) / len(scores) if scores else float("nan")
    passed = bool(scores) and mean > target
    report(f"mean cross-validated weighted F1: {mean:.4f} ({'pass' if passed else 'fail'} against {target})")
    rows = [(f["fold"], f["train_rows"], f["test_rows"], f["weighted_f1"], passed) for f in folds]
    return spark.createDataFrame(rows, CV_SCHEMA)


def graph_enhanced_cross_validation(spark: SparkSession, data_dir: str, target: float = 0.96,
                                    report: Report = report_to_log) -> DataFrame:
    """Add the sender's PageRank (over the sampled flows, computed once before folding) as
    a feature and cross-validate a 20-tree, depth-5 forest over five folds."""
    sample = sampling.sample_flows(labelled_flows(spark, data_dir), 0.05, SEED)
    sample = sample.persist(StorageLevel.MEMORY_AND_DISK)
    ranks = graph.pagerank(graph.graph_edges(sample), iterations=5)
    enriched = graph.join_source_rank(sample, ranks).withColumn("fold", sampling.fold_column(5, SEED))
    feats = (*FEATURES, "src_pagerank")
    folds = cross_validate(
        enriched, "fold", 5, lambda: make_classifier("random_forest", trees=20, depth=5, seed=SEED), feats, center=False
    )
    sample.unpersist()
    return _cv_frame(spark, folds, target, report)


def forest_cross_validation(spark: SparkSession, data_dir: str, target: float = 0.96,
                            report: Report = report_to_log) -> DataFrame:
    """Report rows per class and class weights of a 5% sample, then five-fold
    cross-validated weighted F1 of a 50-tree, depth-5 forest."""
    sample = sampling.sample_flows(labelled_flows(spark, data_dir), 0.05, SEED)
    report("rows per class and class weights:\n" + show_text(class_weights(sample).orderBy(F.desc("flows")), None))
    folded = sample.withColumn("fold", sampling.fold_column(5, SEED))
    folds = cross_validate(
        folded, "fold", 5, lambda: make_classifier("random_forest", trees=50, depth=5, seed=SEED), FEATURES,
        center=False,
    )
    return _cv_frame(spark, folds, target, report)


def model_cross_validation_comparison(spark: SparkSession, data_dir: str,
                                      report: Report = report_to_log) -> DataFrame:
    """Cross-validate four classifiers over five folds of a 10% sample; one row per
    (model, fold).  Labels are indexed and features centred and scaled once per fold on
    the other four folds.  A failing model gets null metrics and the others go on."""
    sample = sampling.sample_flows(labelled_flows(spark, data_dir), 0.1, SEED)
    folded = sample.withColumn("fold", sampling.fold_column(5, SEED))
    params = {"logistic_regression": {"iterations": 10}, "decision_tree": {"depth": 5},
              "random_forest": {"trees": 50, "depth": 10}, "naive_bayes": {}}
    makers = {name: (lambda n=name: make_classifier(n, seed=SEED, **params[n])) for name in MODEL_NAMES}
    rows = cross_validate_models(folded, "fold", 5, makers, FEATURES, center=True)
    for r in rows:
        if r["error"]:
            report(f"{r['model']} failed on fold {r['fold']}: {r['error']}")
    out = spark.createDataFrame(
        [(r["model"], r["fold"], r["test_rows"], r["accuracy"], r["weighted_f1"]) for r in rows],
        "model string, fold int, test_rows bigint, accuracy double, weighted_f1 double",
    )
    report("fold summary:\n" + show_text(metrics.fold_summary(out), 10))
    return out


def drift_evaluation(spark: SparkSession, data_dir: str, output: str | None = None,
                     report: Report = report_to_log) -> DataFrame:
    """Fit a forest once on a 5% sample's training rows, then score the held-out rows
    unchanged, under moderate drift and under heavy drift, without refitting; save the
    results as JSON parallel lists and read them back."""
    train, test = _split(labelled_flows(spark, data_dir), 0.05)
    fitted = fit_flow_model(train, make_classifier("random_forest", trees=50, depth=10, seed=SEED), center=True)
    # The held-out rows are read three times and perturbed with 93 keyed draws.  Both
    # checkpoints keep the optimizer's constraint inference away from those expressions
    # (it grows combinatorially with them) and read the source only once.
    test = cut_lineage(sampling.number_copies(test))
    scenarios = (
        test.withColumn("scenario", F.lit("in_domain")).withColumn("order", F.lit(0))
        .unionByName(sampling.drift_scale(test, FEATURES, seed=99, key="copy_key").withColumn("scenario", F.lit("moderate_drift"))
                     .withColumn("order", F.lit(1)))
        .unionByName(sampling.drift_scale_noise(test, FEATURES, seed=77, key="copy_key").withColumn("scenario", F.lit("heavy_drift"))
                     .withColumn("order", F.lit(2)))
    )
    scenarios = cut_lineage(scenarios)
    results = evaluate_predictions(score(fitted.model, scenarios), by=["scenario", "order"]).persist()
    path = output_path(spark, output, "drift_results")
    write_metrics_json(results, path)
    saved = read_metrics_json(spark, path)
    report("saved drift results:\n" + show_text(saved, 10))
    out = saved.join(results.select("scenario", F.col("scored").alias("rows")), "scenario")
    return out.select("scenario", "rows", "accuracy", "weighted_f1")


def forest_feature_importance(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The top 15 features of a 50-tree, depth-10 forest on a 10% sample, by impurity importance."""
    sample = sampling.sample_flows(labelled_flows(spark, data_dir), 0.1, SEED)
    fitted = fit_flow_model(sample, make_classifier("random_forest", trees=50, depth=10, seed=SEED), center=True)
    forest = fitted.model.stages[2]
    rows = feature_importance(forest, FEATURES, k)
    return spark.createDataFrame(rows, "position int, feature string, importance double")


def _forest_model(spark: SparkSession, data_dir: str):
    train, _ = _split(labelled_flows(spark, data_dir), 0.1)
    return fit_flow_model(train, make_classifier("random_forest", trees=20, depth=10, seed=SEED), center=True)


def save_flow_model(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """Fit the forest of ``forest_train_evaluate``, save it and return its folder."""
    path = path or output_path(spark, None, "flow_model")
    _forest_model(spark, data_dir).model.write().overwrite().save(path)
    return path


def score_flows_batch(spark: SparkSession, data_dir: str, model_path: str | None = None,
                      output: str | None = None) -> DataFrame:
    """Score every cleaned flow, labelled or not, with a saved forest and write the
    predictions.  Without ``model_path`` the forest of forest_train_evaluate is fitted
    and saved first."""
    model = PipelineModel.load(model_path or save_flow_model(spark, data_dir))
    scored = score(model, clean_table(flows(spark, data_dir))).select("record_id", "predicted_label", "confidence")
    path = output_path(spark, output, "flow_predictions")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def model_save_reload(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Save a fitted forest (replacing an earlier save), reload it, and count flows whose
    predicted label or confidence differ between the two models."""
    fitted = _forest_model(spark, data_dir)
    path = model_path or output_path(spark, None, "flow_model")
    fitted.model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    first = score(fitted.model, clean_table(flows(spark, data_dir))).select(
        *["record_id", *FEATURES], F.col("predicted_label").alias("p1"), F.col("confidence").alias("c1")
    )
    both = score(reloaded, first)
    differ = ~(F.col("p1").eqNullSafe(F.col("predicted_label")) & F.col("c1").eqNullSafe(F.col("confidence")))
    return both.agg(F.count(F.lit(1)).alias("rows_scored"), F.count_if(differ).alias("mismatches"))


def _fit_together(fits: dict) -> dict:
    """Run independent model fits as concurrent Spark jobs; returns name -> fitted model."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=len(fits)) as pool:
        futures = {name: pool.submit(fit) for name, fit in fits.items()}
        return {name: future.result() for name, future in futures.items()}


def adversarial_retrain(spark: SparkSession, data_dir: str, report: Report = report_to_log) -> DataFrame:
    """Retrain the forest on train rows plus perturbed copies and compare both models on
    clean and probed held-out flows."""
    train, test = _split(labelled_flows(spark, data_dir), 0.1)
    augmented = sampling.augment_adversarial(train, 0.05, 1.0, SEED).drop("augmented")
    models = _fit_together({
        "original": lambda: fit_flow_model(train, make_classifier("random_forest", trees=50, depth=5, seed=SEED),
                                           center=False),
        "retrained": lambda: fit_flow_model(augmented, make_classifier("random_forest", trees=50, depth=5, seed=SEED),
                                            center=False),
    })
    frames = []
    for name, fitted in models.items():
        clean = score(fitted.model, test).withColumnRenamed("predicted_label", "clean_label").drop(
            "prediction", "confidence"
        )
        probed = score(fitted.model, clean.withColumn("flow_duration", F.col("flow_duration") * F.lit(PROBE_FACTOR)))
        both = probed.select(
            F.lit(name).alias("model"), trimmed_label("label").alias("actual"), "clean_label",
            F.col("predicted_label").alias("probed_label"),
        )
        frames.append(both)
    paired = frames[0].unionByName(frames[1])
    long = paired.select(
        "model", "actual",
        F.inline(F.array(
            F.struct(F.lit("clean").alias("test_set"), F.col("clean_label").alias("predicted"), F.lit(False).alias("changed")),
            F.struct(F.lit("probed").alias("test_set"), F.col("probed_label").alias("predicted"),
                     (~F.col("probed_label").eqNullSafe(F.col("clean_label"))).alias("changed")),
        )),
    )
    long = cut_lineage(long)
    evals = metrics.evaluate(long, by=["model", "test_set"])
    changed = long.groupBy("model", "test_set").agg(F.count_if("changed").alias("changed"))
    out = evals.join(changed, ["model", "test_set"]).select(
        "model", "test_set", F.col("scored").alias("rows"), "accuracy", "weighted_f1", "changed"
    )
    probe = out.filter(F.col("test_set") == "probed").select("model", "changed").collect()
    report("probe still changes verdicts: " + ", ".join(f"{r['model']}={r['changed']}" for r in probe))
    return out


def weighted_forest_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 50-tree, depth-5 forest with and without class-balancing row weights on a 5%
    sample's training rows and compare per-class recall on its test rows.  Every class of either part is listed; the recall
    of a class without test rows is null."""
    train, test = _split(labelled_flows(spark, data_dir), 0.05)
    weights = class_weights(train).select("label", F.col("weight").alias("row_weight"))
    weighted_train = train.join(F.broadcast(weights), "label")
    fits = _fit_together({
        "unweighted": lambda: fit_flow_model(train, make_classifier("random_forest", trees=50, depth=5, seed=SEED),
                                             center=False),
        "weighted": lambda: fit_flow_model(weighted_train, make_classifier("random_forest", trees=50, depth=5,
                                                                           seed=SEED, weight_col="row_weight"),
                                           center=False),
    })
    frames = [
        score(f.model, test).select(F.lit(name).alias("model"), F.col("label").alias("actual"),
                                    F.col("predicted_label").alias("predicted"))
        for name, f in fits.items()
    ]
    rows = frames[0].unionByName(frames[1])
    per_class = metrics.per_class_from_confusion(metrics.materialized_confusion(rows, by=["model"]), by=["model"])
    classes = train.select("label").union(test.select("label")).distinct()
    every = classes.crossJoin(spark.createDataFrame([(name,) for name in fits], "model string"))
    return every.join(per_class, ["model", "label"], "left").select(
        "model", "label", F.coalesce("support", F.lit(0)).alias("support"), "recall")


def _nb_sql() -> str:
    def clean(c: str) -> str:
        x = f"CAST({c} AS DOUBLE)"
        return f"CASE WHEN {x} IS NULL OR isnan({x}) OR isinf({x}) THEN 0.0 ELSE {x} END AS {c}"

    head = (
        "WITH c AS (SELECT trim(label) AS label, " + ", ".join(clean(c) for c in FEATURES)
        + " FROM flow_records WHERE label IS NOT NULL),\n"
        + "e AS (SELECT 1e-9 * greatest(" + ", ".join(f"var_pop({c})" for c in FEATURES) + ") AS eps FROM c),\n"
        + "n AS (SELECT count(*) AS n FROM c)\n"
    )
    parts = [
        f"SELECT label, '{c}' AS feature, count(*)::DOUBLE / any_value(n.n) AS prior, avg({c}) AS mean,"
        f" var_pop({c}) + any_value(e.eps) AS variance FROM c, e, n GROUP BY label"
        for c in FEATURES
    ]
    return head + "\nUNION ALL\n".join(parts)


# Gaussian naive Bayes in closed form: priors, class means, class variances plus
# 1e-9 x the largest overall feature variance.
GAUSSIAN_NB_PARAMETERS_SQL = _nb_sql()


def gaussian_nb_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes fitted on all cleaned, labelled flows: class priors and
    per-feature class means and smoothed variances."""
    return nb_parameters(clean_table(flows(spark, data_dir)), FEATURES)
