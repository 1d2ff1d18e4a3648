"""What the model would have earned, and how its judged weights compare with fitted ones.

Both look back over scored rows, each with the date on which its 20-row forward window
closed (``fwd_end_date``). A return is only used for dates after that.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalmart import config
from signalmart.functions.numeric import ratio
from signalmart.operators.edge import RET, kelly
from signalmart.operators.factors import WINDOW_END
from signalmart.operators.sizing import capped_weight


def backtest_sizing(scores: DataFrame, edge_then: DataFrame, sizing: config.SizingConfig = config.SizingConfig()) -> DataFrame:
    """Size every scored ticker-day with the edge known that day; report what each day's positions earned.

    ``edge_then`` is the walk-forward edge. It has at most one row per session and label, so it is
    broadcast. A label without any closed window yet gets weight 0.
    """
    payoff = ratio("avg_win", "avg_loss")
    known = edge_then.select(F.col("as_of_date").alias("trade_date"), "signal_label", "n_obs", kelly(payoff, F.col("win_rate")).alias("_kelly"))
    rows = scores.where(F.col(RET).isNotNull()).select("trade_date", "signal_label", "vol_20d", RET)
    rows = rows.join(F.broadcast(known), ["trade_date", "signal_label"], "left")
    rows = rows.withColumn("_w", capped_weight(F.col("_kelly"), F.col("n_obs"), F.col("vol_20d"), sizing))
    return rows.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count(F.when(F.col("_w") > 0, F.lit(1))).alias("n_sized"),
        F.sum("_w").alias("gross_weight"),
        ratio(F.sum(F.col("_w") * F.col(RET)), F.sum("_w")).alias("sized_return"),
        F.avg(RET).alias("peer_return"),
    )


def _blend(names: list[str], weights: list[float]) -> Column:
    total = F.lit(0.0)
    for name, weight in zip(names, weights):
        total = total + F.lit(float(weight)) * F.col(name)
    return total


def fit_factor_weights(scores: DataFrame, score: config.ScoreConfig = config.FACTOR_SCORE) -> DataFrame:
    """Fit factor weights to forward returns on the first half of all dates; compare them with the judged ones on the rest.

    ``scores`` has the factors' rank columns. The fit is ordinary least squares with a constant. It needs only means and
    covariances of a few columns, which Spark aggregates; rows whose window closes on a test date or later
    take no part. Without training rows, fitted weights are 0.
    """
    names = [f.name for f in score.factors]
    rows = scores.where(F.col(RET).isNotNull())
    order = Window.orderBy("trade_date")  # one row per session, so this window stays small at any size
    dates = rows.select("trade_date").distinct().select("trade_date", F.row_number().over(order).alias("_i"))
    half = F.floor(F.max("_i").over(Window.partitionBy()) / 2)
    split = dates.select("trade_date", "_i", half.alias("_half")).where(F.col("_i") > F.col("_half")).agg(F.min("trade_date")).first()[0]
    train = rows.where((F.col("trade_date") < F.lit(split)) & (F.col(WINDOW_END) < F.lit(split)))
    columns = [*names, RET]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    sums = train.agg(F.count(F.lit(1)), *[F.covar_pop(columns[i], columns[j]) for i, j in pairs]).first()
    spread = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, sums[1:]):
        spread[i, j] = spread[j, i] = value or 0.0
    fitted = np.linalg.lstsq(spread[:-1, :-1], spread[:-1, -1], rcond=1e-12)[0].tolist()

    weights = {"judged": [f.weight for f in score.factors], "fitted": fitted}
    test = rows.where(F.col("trade_date") >= F.lit(split)).agg(
        F.count(F.lit(1)).alias("n_test"), *[F.corr(F.col(RET), _blend(names, w)).alias(kind) for kind, w in weights.items()]
    )
    one = [
        F.struct(
            F.lit(kind).alias("weights"),
            *[F.lit(float(w)).alias(f"w_{name.removeprefix('r_')}") for name, w in zip(names, own)],
            F.lit(sums[0]).cast("bigint").alias("n_train"),
            "n_test",
            F.when(~F.isnan(kind), F.col(kind)).alias("test_corr"),
        )
        for kind, own in weights.items()
    ]
    return test.select(F.explode(F.array(*one)).alias("_row")).select("_row.*")
