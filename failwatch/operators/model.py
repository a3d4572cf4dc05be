"""Breach prediction: features, split, weights, boosted trees and evaluation.

The label is ``slo_breach``. Settlement lag defines the label, so it is never
a feature. Category columns become integer codes in sorted order, and the
model splits on them as numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failwatch.schema import FAIL_KEY
from failwatch.session import DEFAULT_BROADCAST_ROWS, scratch_path
from failwatch.sources.sinks import write_table
from failwatch.functions.numeric import safe_div
from failwatch.functions.ordering import running_sums

LABEL = "slo_breach"

# Category columns coded for the model, with the name of each code feature.
ENCODED = [("fail_reason", "fail_reason_enc"), ("counterparty_id", "counterparty_enc"),
           ("sector", "sector_enc"), ("counterparty_type", "cp_type_enc")]

# The twelve model features, in model order.
FEATURES = ["fail_rate_pct", "log_fail_value", "log_quantity", "days_failed_consecutive", "price_usd",
            "fail_reason_enc", "counterparty_enc", "cp_type_enc", "sector_enc", "is_large_cap",
            "is_post_t1", "regime_base_mult"]

# Their names for readers, in the same order.
FEATURE_LABELS = ["Fail Rate (%)", "Log(Fail Value)", "Log(Shares Failed)", "Consecutive Fail Days", "Security Price ($)",
                  "Fail Reason", "Counterparty ID", "Counterparty Type", "Sector", "Large Cap Flag", "Post-T+1 Regime", "Market Regime"]

# Shares of the breaches that an alert cut-off must catch, in percent.
RECALL_TARGETS = (50, 60, 70, 80, 90, 95)

# What traces a row back to its fail record. Never a feature.
TRADE_KEYS = [*FAIL_KEY, "received_at"]

# Number of hash ranges the exact stratified split works in.
SPLIT_RANGE_BITS = 16


def encode_labels(clean: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Codes 0..n-1 for the distinct non-NULL values of each column, in code-point order.

    Spark compares strings by their UTF-8 bytes, which is code-point order.
    Codes are running counts over range-partitioned distinct values, so a
    column with very many distinct values (free-text reasons) is coded by
    many tasks.
    """
    columns = columns or [c for c, _ in ENCODED]
    pairs = None
    for c in columns:
        part = clean.select(F.lit(c).alias("column_name"), F.col(c).alias("value")).where(F.col("value").isNotNull())
        pairs = part if pairs is None else pairs.unionByName(part)
    pairs = pairs.distinct().withColumn("_one", F.lit(1))
    coded = running_sums(pairs, ["column_name"], "value", ["_one"])
    return coded.select("column_name", "value", (F.col("cum__one") - 1).cast("int").alias("code"))


def breach_features(clean: DataFrame, codes: DataFrame | None = None, keys: list[str] | None = None) -> DataFrame:
    """The twelve features and the label for every clean row with a label, after the columns in ``keys``."""
    if codes is None:
        codes = write_table(encode_labels(clean), scratch_path(clean.sparkSession, "label-codes"))
    return feature_rows(clean.where(F.col(LABEL).isNotNull()), codes, keys)


def feature_rows(rows: DataFrame, codes: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The twelve features and the label, which may be NULL, of every row, after the columns in ``keys``.

    Values that have no code, such as reasons first seen after the codes were made, count as missing.
    """
    small = codes.count() <= DEFAULT_BROADCAST_ROWS
    for col, feat in ENCODED:
        lookup = codes.where(F.col("column_name") == col).select(
            F.col("value").alias(col), F.col("code").alias(feat))
        rows = rows.join(F.broadcast(lookup) if small else lookup, col, "left")
    return rows.select(
        *(keys or []),
        F.col("fail_rate_pct").cast("double"),
        F.log1p(F.col("fail_value_usd")).alias("log_fail_value"),
        F.log1p(F.col("quantity_failed").cast("double")).alias("log_quantity"),
        F.col("days_failed_consecutive").cast("int"),
        F.col("price_usd").cast("double"),
        "fail_reason_enc", "counterparty_enc", "cp_type_enc", "sector_enc",
        F.when(F.col("market_cap_tier") == "large", 1).otherwise(0).cast("int").alias("is_large_cap"),
        F.col("is_post_t1").cast("int"),
        F.col("regime_base_mult").cast("double"),
        F.col(LABEL).cast("int"),
    )


def stratified_split(rows: DataFrame, test_share: float = 0.2, seed: int = 42,
                     label: str = LABEL, out: str = "is_test", keys: list[str] | None = None) -> DataFrame:
    """Mark exactly floor(test_share x n + 0.5) rows of each class as test.

    Rows are ordered by a seeded hash of their values, those in ``keys`` aside. The hash space is cut
    into 2^16 ranges whose per-class counts (a small table) give each range's
    offset; only the single range per class that straddles the cut needs a
    row number, so no task ever ranks a whole class.
    """
    cols = [c for c in rows.columns if c != out]
    h = F.xxhash64(*[F.col(c) for c in cols if c not in (keys or [])], F.lit(seed))
    df = rows.withColumn("_h", h).withColumn("_b", F.shiftrightunsigned("_h", 64 - SPLIT_RANGE_BITS))
    counts = df.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        label, "_b", "_cnt",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_before"),
        F.floor(F.lit(test_share) * F.sum("_cnt").over(Window.partitionBy(label)) + F.lit(0.5)).alias("_k"))
    counts = counts.withColumn("_take", F.least(F.greatest(F.col("_k") - F.col("_before"), F.lit(0)), F.col("_cnt")))
    # At most (classes x 2^16) rows by construction, so the broadcast is bounded.
    marked = df.join(F.broadcast(counts.select(label, "_b", "_take", "_cnt")), [label, "_b"])
    whole = marked.where((F.col("_take") == 0) | (F.col("_take") == F.col("_cnt"))).withColumn(
        out, (F.col("_take") > 0).cast("int"))
    part = marked.where((F.col("_take") > 0) & (F.col("_take") < F.col("_cnt")))
    part = part.withColumn(
        out, (F.row_number().over(Window.partitionBy(label, "_b").orderBy("_h", *cols)) <= F.col("_take")).cast("int"))
    return whole.unionByName(part).select(*cols, out)


def split_summary(marked: DataFrame, label: str = LABEL, flag: str = "is_test") -> DataFrame:
    return marked.groupBy(label).agg(F.count(F.lit(1)).alias("rows"), F.sum(flag).cast("bigint").alias("test_rows"))


def class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Positive-class weight = training negatives / positives (negatives weigh 1)."""
    return train.agg(F.count_if(F.col(label) == 0).alias("train_negatives"),
                     F.count_if(F.col(label) == 1).alias("train_positives")).withColumn(
        "positive_weight", safe_div(F.col("train_negatives"), F.when(F.col("train_positives") > 0,
                                                                      F.col("train_positives"))))


def standin_scores(features: DataFrame) -> DataFrame:
    """A fixed monotone score (rate / (1 + rate)) used to check the evaluators."""
    rate = F.col("fail_rate_pct")
    return features.where(rate.isNotNull()).select(
        F.col(LABEL).cast("int").alias("label"), (rate / (F.lit(1.0) + rate)).alias("score"))


def _score_counts(scored: DataFrame, score: str) -> DataFrame:
    return scored.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))


def roc_curve(scored: DataFrame, score: str = "score") -> DataFrame:
    """(threshold, fpr, tpr) at every distinct score, highest threshold first.

    Running counts come from range-partitioned windows, so the number of
    distinct scores may grow with the data.
    """
    counts = running_sums(_score_counts(scored, score), [], "threshold", ["pos", "neg"], descending=True)
    totals = scored.agg(F.count_if(F.col("label") == 1).alias("P"), F.count_if(F.col("label") == 0).alias("N"))
    out = counts.withColumn("_one", F.lit(1)).join(F.broadcast(totals.withColumn("_one", F.lit(1))), "_one")
    return out.select("threshold",
                      safe_div(F.col("cum_neg"), F.when(F.col("N") > 0, F.col("N"))).alias("fpr"),
                      safe_div(F.col("cum_pos"), F.when(F.col("P") > 0, F.col("P"))).alias("tpr"))


def roc_auc(scored: DataFrame, score: str = "score") -> DataFrame:
    """Exact area under the ROC curve, tied scores counting one half.

    AUC = sum over scores s of neg(s) x (positives above s + pos(s) / 2) / (P x N).
    """
    counts = running_sums(_score_counts(scored, score), [], "threshold", ["pos"], descending=True)
    part = counts.agg(
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") + F.col("pos") * F.lit(0.5))).alias("_num"),
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    pn = F.col("positives").cast("double") * F.col("negatives").cast("double")  # a product of counts can leave 64 bits
    return part.select(
        safe_div(F.col("_num"), F.when(pn > 0, pn)).alias("auc"),
        F.coalesce(F.col("positives"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("bigint").alias("negatives"))


def _cells(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(0, 0), (0, 1), (1, 0), (1, 1)], "label int, prediction int")


def confusion_matrix(predicted: DataFrame) -> DataFrame:
    """Counts of (label, prediction), all four cells present."""
    counts = predicted.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("rows"))
    grid = F.broadcast(_cells(predicted.sparkSession))
    return grid.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def classification_report(predicted: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class; 0 where a divisor is 0."""
    cm = confusion_matrix(predicted)
    per = cm.agg(*[F.sum(F.when((F.col("label") == a) & (F.col("prediction") == b), F.col("rows"))).alias(f"c{a}{b}")
                   for a in (0, 1) for b in (0, 1)])
    rows = []
    for c in (0, 1):
        o = 1 - c
        tp, fp, fn = F.col(f"c{c}{c}"), F.col(f"c{o}{c}"), F.col(f"c{c}{o}")
        prec = F.coalesce(safe_div(tp, F.when(tp + fp > 0, tp + fp)), F.lit(0.0))
        rec = F.coalesce(safe_div(tp, F.when(tp + fn > 0, tp + fn)), F.lit(0.0))
        rows.append(per.select(F.lit(c).alias("class"), prec.alias("precision"), rec.alias("recall"),
                               (tp + fn).cast("bigint").alias("support")))
    out = rows[0].unionByName(rows[1])
    p, r = F.col("precision"), F.col("recall")
    return out.select("class", "precision", "recall",
                      F.coalesce(safe_div(2 * p * r, F.when(p + r > 0, p + r)), F.lit(0.0)).alias("f1"), "support")


def predicted_from_scores(scored: DataFrame, score: str = "score", cut: float = 0.5) -> DataFrame:
    return scored.select("label", (F.col(score) >= cut).cast("int").alias("prediction"))


def recall_cutoffs(scored: DataFrame, targets: tuple[int, ...] = RECALL_TARGETS, score: str = "score") -> DataFrame:
    """Per recall target, the highest cut-off that catches that percentage of the breaches, and what it costs.

    Rows at the cut-off itself all raise an alert. Without breaches there is no cut-off, and the columns after it are NULL.
    """
    size = scored.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("breaches")).first()
    counts = running_sums(_score_counts(scored, score).withColumn("rows", F.col("pos") + F.col("neg")), [], "threshold", ["pos", "rows"], descending=True)
    enough = lambda target: (F.col("cum_pos") * 100 >= target * size["breaches"]) & F.lit(size["breaches"] > 0)
    reached = [F.struct(F.lit(t).alias("min_recall_pct"), F.max(F.when(enough(t), F.struct("threshold", "cum_rows", "cum_pos"))).alias("at")) for t in targets]
    return counts.agg(F.array(*reached).alias("targets")).select(F.inline("targets")).select(
        "min_recall_pct", F.lit(size["rows"]).cast("bigint").alias("scored_rows"), F.lit(size["breaches"]).cast("bigint").alias("breaches"),
        F.col("at.threshold").alias("cutoff"), F.col("at.cum_rows").alias("alerts"), F.col("at.cum_pos").alias("caught"),
        safe_div(F.col("at.cum_pos"), F.lit(size["breaches"] or None)).alias("recall"), safe_div(F.col("at.cum_pos"), F.col("at.cum_rows")).alias("precision"))


# Features whose values are measured; the others are categories.
MEASURES = ("fail_rate_pct", "log_fail_value", "log_quantity", "days_failed_consecutive", "price_usd")


def feature_drift(features: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """How far each month's feature values have moved from those of all months before it.

    ``features`` holds the model features and each row's ``settlement_date``. Drift of a measure is the largest gap
    between the two cumulative distributions (Kolmogorov-Smirnov), that of a category half the summed
    gaps between its shares (total variation). NULL is a value below all others. Rows are first counted by value;
    running counts over values are spread over many tasks.
    """
    month = F.trunc("settlement_date", "month")
    sizes = {r["month"]: r["rows"] for r in features.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("rows")).collect()}  # one row per month
    months = sorted(sizes)
    spark = features.sparkSession
    if len(months) < 2:
        return spark.createDataFrame([], "month_start date, feature string, month_rows bigint, earlier_rows bigint, drift double")
    entry = lambda f: F.struct(F.lit(f).alias("feature"), F.coalesce(F.col(f).cast("double"), F.lit(float("-inf"))).alias("value"))
    by_value = (features.select(month.alias("month"), F.explode(F.array(*map(entry, FEATURES))).alias("e")).groupBy("e.feature", "e.value")
                .agg(*[F.count_if(F.col("month") == F.lit(m)).alias(f"m{i}") for i, m in enumerate(months)]))
    by_value = write_table(by_value, scratch_path(spark, "feature-values"))
    counts = [f"m{i}" for i in range(len(months))]

    def gap(prefix: str, i: int):
        earlier = sum(sizes[m] for m in months[:i])
        return F.abs(F.col(f"{prefix}m{i}") / sizes[months[i]] - sum(F.col(f"{prefix}{c}") for c in counts[:i]) / earlier)

    later = range(1, len(months))
    measured = running_sums(by_value.where(F.col("feature").isin(*measures)), ["feature"], "value", counts)
    found = measured.groupBy("feature").agg(*[F.max(gap("cum_", i)).alias(f"d{i}") for i in later]).unionByName(
        by_value.where(~F.col("feature").isin(*measures)).groupBy("feature").agg(*[(F.sum(gap("", i)) / 2).alias(f"d{i}") for i in later]))
    rows = [F.struct(F.lit(months[i]).alias("month_start"), "feature", F.lit(sizes[months[i]]).cast("bigint").alias("month_rows"),
                     F.lit(sum(sizes[m] for m in months[:i])).cast("bigint").alias("earlier_rows"), F.col(f"d{i}").alias("drift")) for i in later]
    return found.select(F.inline(F.array(*rows)))
