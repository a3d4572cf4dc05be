"""Early warning: learn from past months which fails breach their SLO, and flag the newest month's.

The history is split by time. The model learns from its older part; the alert
cut-off is chosen on the newest part, which the model has not seen. Nothing is
taken from the labels of the month that is scored.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failwatch.operators import boosting, explain, model
from failwatch.operators.clean import clean_rows
from failwatch.schema import FAIL_KEY
from failwatch.sources.sinks import write_table

MIN_RECALL_PCT = 80
# Share of the past settlement dates, the newest ones, on which the cut-off is chosen.
CUTOFF_SHARE = 0.2
# What a scored row shows of its fail record.
RECORD = [*FAIL_KEY, "fail_value_usd", "received_at"]


@dataclass
class WarningModel:
    """A trained model with the codes of its categories and its alert cut-off (None: no breach was there to choose it by)."""

    trees: GBTClassificationModel
    codes: DataFrame
    cutoff: float | None

    def save(self, folder: str) -> None:
        spark = self.codes.sparkSession
        self.trees.write().overwrite().save(os.path.join(folder, "model"))
        write_table(spark.createDataFrame([(self.cutoff,)], "cutoff double"), os.path.join(folder, "cutoff"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> WarningModel:
        """The model saved by an earlier run, to score rows that arrive later."""
        return cls(GBTClassificationModel.load(os.path.join(folder, "model")), spark.read.parquet(os.path.join(folder, "label_codes")),
                   spark.read.parquet(os.path.join(folder, "cutoff")).first()["cutoff"])

    def warn(self, clean: DataFrame) -> DataFrame:
        """Probability, alert and main reason of every valid fail record, whatever its label; repeats are kept."""
        rows = boosting.with_probability(self.trees, model.feature_rows(clean, self.codes, RECORD))
        explained = explain.shap_values(self.trees, rows, keep=("fail_value_usd", "probability"))
        cutoff = F.lit(self.cutoff).cast("double")
        alert = F.coalesce(F.col("probability") >= cutoff, F.lit(False)).cast("int")
        return explained.select(*RECORD, "probability", cutoff.alias("cutoff"), alert.alias("alert"), explain.main_reason().alias("main_reason"))


def split_by_time(clean: DataFrame, cutoff_share: float = CUTOFF_SHARE) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows to learn from, later ones to choose the cut-off on, and the newest calendar month to score."""
    dates = sorted(r[0] for r in clean.select("settlement_date").distinct().collect())  # one row per day
    if not dates:
        raise ValueError("there are no valid fail records to score")
    month = dates[-1].replace(day=1)
    past = [d for d in dates if d < month]
    if len(past) < 2:
        raise ValueError("early warning needs fail records of at least two days before the month it scores")
    choose_from = past[min(len(past) - 1, max(1, round(len(past) * (1 - cutoff_share))))]
    day = F.col("settlement_date")
    return clean.where(day < F.lit(choose_from)), clean.where((day >= F.lit(choose_from)) & (day < F.lit(month))), clean.where(day >= F.lit(month))


def run_early_warning(raw: DataFrame, out_dir: str, min_recall_pct: int = MIN_RECALL_PCT, params: boosting.BoostParams | None = None) -> DataFrame:
    """Train, choose the cut-off, save both below ``out_dir`` and write the newest month's warnings."""
    past, later, newest = split_by_time(clean_rows(raw))
    codes = write_table(model.encode_labels(past), os.path.join(out_dir, "label_codes"))
    train = write_table(model.breach_features(past, codes), os.path.join(out_dir, "training"))
    weight = model.class_weights(train).first()["positive_weight"] or 1.0
    trees = boosting.train_breach_model(train, weight, params)
    unseen = write_table(boosting.score_breach(trees, model.breach_features(later, codes)), os.path.join(out_dir, "cutoff_rows"))
    cutoff = model.recall_cutoffs(unseen, (min_recall_pct,), "probability").first()["cutoff"]
    warning = WarningModel(trees, codes, cutoff)
    warning.save(out_dir)
    return write_table(warning.warn(newest), os.path.join(out_dir, "warnings"))
