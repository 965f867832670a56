"""A least-squares model for every plant, fitted side by side.

Each task folds the rows that it meets into one small triangular factor per plant (the R of a
QR decomposition), and the factors of a plant are folded again in two steps. A factor never has
more rows than columns, so a plant of any size fits, and the normal equations, which square the
design's condition number, are never formed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliokit import schemas

#: The inputs of a plant's own model: all of the pooled model's but the plant indicator.
OWN_FEATURES = tuple(schemas.MODEL_FEATURES[:-1])

# Directions whose spread is below this share of the widest one count as collinear.
RELATIVE_CUTOFF = 1e-11

# Factors that a task holds before it passes them on, and the groups of a plant's factors in the first step.
PLANTS_HELD = 4096
GROUPS = 64


def fold(blocks: Iterable[np.ndarray]) -> np.ndarray:
    """The triangular factor of all blocks' rows together."""
    return np.linalg.qr(np.vstack(list(blocks)), mode="r")


def solve(factor: np.ndarray) -> np.ndarray:
    """Intercept and coefficients from the factor of rows (1, features, target).

    The first row holds the means, so what lies below it is the factor of the centred
    features. Where several solutions fit equally well, the coefficients with the
    smallest sum of squares are taken, the intercept aside.
    """
    inner = factor[1:, 1:]
    if len(inner):
        slopes = np.linalg.lstsq(inner[:, :-1], inner[:, -1], rcond=RELATIVE_CUTOFF)[0]
    else:
        slopes = np.zeros(factor.shape[1] - 2)
    return np.concatenate([[(factor[0, -1] - factor[0, 1:-1] @ slopes) / factor[0, 0]], slopes])


def fit_plants(train: DataFrame, features: tuple[str, ...] = OWN_FEATURES, target: str = "AC_POWER") -> DataFrame:
    """Per PLANT_ID, ``intercept`` and a coefficient named after each feature.

    Fits target = intercept + sum(coefficient x feature) over the plant's rows alone. Rows with a
    null or NaN among these columns are left out, and so is a plant without other rows.
    """
    width = len(features) + 2
    state = "PLANT_ID long, part int, factor array<double>"

    def factor_rows(held: dict[int, np.ndarray], part: int) -> pd.DataFrame:
        return pd.DataFrame({"PLANT_ID": list(held), "part": part, "factor": [f.ravel() for f in held.values()]})

    def fold_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, np.ndarray] = {}
        part = 0
        for batch in batches:
            if len(batch):
                part = int(batch["part"].iloc[0])
            for plant, rows in batch.groupby("PLANT_ID"):
                values = rows[[*features, target]].to_numpy(dtype=float)
                block = np.column_stack([np.ones(len(values)), values])
                held[plant] = fold([held[plant], block] if plant in held else [block])
            if len(held) > PLANTS_HELD:
                yield factor_rows(held, part)
                held = {}
        yield factor_rows(held, part)

    def fold_factors(group: pd.DataFrame) -> pd.DataFrame:
        factor = fold(f.reshape(-1, width) for f in group["factor"])
        return pd.DataFrame({"PLANT_ID": group["PLANT_ID"].iloc[:1], "part": 0, "factor": [factor.ravel()]})

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        terms = solve(fold(f.reshape(-1, width) for f in group["factor"]))
        return pd.DataFrame([[group["PLANT_ID"].iloc[0], *terms]], columns=["PLANT_ID", "intercept", *features])

    columns = [F.col(c).cast("double").alias(c) for c in (*features, target)]
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() & ~F.isnan(c) for c in (*features, target)])
    rows = train.select("PLANT_ID", *columns).where(F.col("PLANT_ID").isNotNull() & complete)
    factors = rows.withColumn("part", F.spark_partition_id() % GROUPS).mapInPandas(fold_rows, state)
    fitted = ", ".join(["PLANT_ID long", *(f"`{c}` double" for c in ("intercept", *features))])
    return (factors.groupBy("PLANT_ID", "part").applyInPandas(fold_factors, state)
            .groupBy("PLANT_ID").applyInPandas(fit, fitted))


def predict_plants(rows: DataFrame, terms: DataFrame, features: tuple[str, ...] = OWN_FEATURES,
                   out: str = "own_AC_POWER") -> DataFrame:
    """Add the prediction of each row's own plant's model, floored at 0; null where the plant has no model."""
    named = terms.select("PLANT_ID", F.struct("intercept", *features).alias("own_terms"))
    score = reduce(lambda a, b: a + b, [F.col(c) * F.col(f"own_terms.{c}") for c in features]) + F.col("own_terms.intercept")
    floored = F.when(score < 0, F.lit(0.0)).otherwise(score)
    return rows.join(named, "PLANT_ID", "left").withColumn(out, floored).drop("own_terms")


def compare_models(scored: DataFrame) -> DataFrame:
    """Per plant with train rows: rows of each split, and both models' errors over its test rows."""
    test = F.col("split") == "test"
    errors = []
    for name, column in (("own", "own_AC_POWER"), ("pooled", "predicted_AC_POWER")):
        error = F.when(test, F.abs(F.col("AC_POWER") - F.col(column)))
        errors += [F.avg(error).alias(f"{name}_MAE"), F.sqrt(F.avg(error * error)).alias(f"{name}_RMSE")]
    return (scored.groupBy("PLANT_ID")
            .agg(F.count_if(~test).alias("train_rows"), F.count_if(test).alias("test_rows"), *errors)
            .where("train_rows > 0"))
