"""Estimate the probability that a newly delivered rate will be corrected later.

A logistic regression scores each move relative to the typical move of its currency. This flags a
3 percent error in a low-volatility currency, which the fixed extreme-move threshold would miss.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.operators.gold import currency_date_window, with_returns
from ratehouse.operators.silver import (
    first_and_final_rates,
    get_first_and_latest_records,
)
from ratehouse.settings import EXTREME_MOVE, VOLATILITY_WINDOW
from ratehouse.sources.scratch import materialize

log = logging.getLogger(__name__)

# Avoids division by zero in the relative move when a currency's recent returns are all zero.
_MIN_TYPICAL_MOVE = 1e-5
# Bin width used to discretise each feature for training.
_FEATURE_BIN_WIDTHS = (0.02, 0.0005, 1, 1)


@dataclass(frozen=True)
class CorrectionRisk:
    """Test set predictions, with the ROC AUC of the model and of the move-size baseline."""

    predictions: DataFrame
    model_auc: float | None
    move_auc: float | None


def score_correction_risk(
    records: DataFrame, test_from: date, today: date
) -> CorrectionRisk:
    """Train on dates before ``test_from`` and assign a ``risk`` to the first rate of each remaining date."""
    examples = materialize(_build_examples(records, today), "examples")
    is_test = F.col("rate_date") >= test_from
    n_classes = [
        F.size(F.collect_set(F.when(in_split, F.col("label"))))
        for in_split in (~is_test, is_test)
    ]
    can_train, can_evaluate = (count == 2 for count in examples.agg(*n_classes).first())

    # Fall back to ranking by move size unless the training set contains both classes.
    risk = _fit_risk_model(examples.filter(~is_test)) if can_train else F.tanh("move")
    scored = examples.filter(is_test).withColumn("risk", risk)

    aucs = [
        (
            BinaryClassificationEvaluator(rawPredictionCol=score_column).evaluate(
                scored
            )
            if can_evaluate
            else None
        )
        for score_column in ("risk", "move")
    ]
    log.info(
        "area under the ROC curve on the test rows: %s by the model, %s by move size",
        *aucs,
    )
    predictions = scored.select(
        "currency", "rate_date", "first_rate", "corrected", "risk"
    )
    return CorrectionRisk(predictions, *aucs)


def _fit_risk_model(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Examples are binned and counted first, so each optimiser iteration scans a table of bounded size.
    """
    binned = [
        F.rint(F.col("features")[i] / width) * width
        for i, width in enumerate(_FEATURE_BIN_WIDTHS)
    ]
    bin_counts = train_df.groupBy("label", F.array(*binned).alias("features")).count()
    vectors = materialize(bin_counts, "counted").withColumn(
        "features", array_to_vector("features")
    )
    model = LogisticRegression(weightCol="count", regParam=1e-5, tol=1e-4).fit(vectors)
    terms = [
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    ]
    return 1 / (1 + F.exp(-(sum(terms) + model.intercept)))


def _build_examples(records: DataFrame, today: date) -> DataFrame:
    """Build labelled examples whose features use only a date's first rate and the rates of earlier dates."""
    rates = first_and_final_rates(get_first_and_latest_records(records), today)
    rates = rates.withColumnRenamed("final_rate", "units_per_eur").filter(
        F.isnotnull("units_per_eur")
    )
    lookback = currency_date_window().rowsBetween(-VOLATILITY_WINDOW, -1)
    typical_move = F.avg(
        F.when(F.abs("log_return") <= EXTREME_MOVE, F.abs("log_return"))
    ).over(lookback)

    move = F.col("move")
    log_relative_move = F.log1p(
        move / (F.coalesce("usual", "move") + _MIN_TYPICAL_MOVE)
    )
    features = [
        F.least(log_relative_move, F.lit(3.0)),
        F.least(move, F.lit(EXTREME_MOVE)),
        (move > EXTREME_MOVE).cast("double"),
        (move == 0).cast("double"),
    ]
    return (
        with_returns(rates)
        .withColumns(
            {
                "usual": typical_move,
                "move": F.abs(F.log("first_rate") - F.log("prev_units_per_eur")),
                "corrected": F.col("first_rate") != F.col("units_per_eur"),
            }
        )
        .filter(move.isNotNull())
        .select(
            "currency",
            "rate_date",
            "first_rate",
            "corrected",
            "move",
            F.col("corrected").cast("double").alias("label"),
            F.array(*features).alias("features"),
        )
    )
