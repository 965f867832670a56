"""Pooled ordinary least squares and linear scoring.

The fit aggregates the centred cross-product matrix of the sixteen
regressors and the target in distributed passes; only that 16 x 16
matrix reaches the driver, where a pseudo-inverse over columns of equal
variance solves it even for a singular design. The intercept then follows
from the means.
"""

from __future__ import annotations

import logging
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliokit import schemas

log = logging.getLogger(__name__)

# Relative eigenvalue cut-off below which a direction of the design is
# treated as exactly collinear.
RELATIVE_EIGEN_CUTOFF = 1e-12


def ols_fit(spark: SparkSession, train: DataFrame, features=tuple(schemas.MODEL_FEATURES),
            target: str = "AC_POWER") -> DataFrame:
    """Fit target = intercept + sum(b_i x_i); return (term, coefficient) rows.

    Pass one takes the means; pass two sums the centred cross-products
    (plain double sums with map-side partial aggregation). Centring on the
    exact means keeps the normal equations well conditioned.
    """
    cols = list(features)
    k = len(cols)
    first = train.agg(F.count(F.lit(1)).alias("n"), F.avg(target).alias("m_y"),
                      *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
                      *[(F.min(c) < F.max(c)).alias(f"varies_{i}") for i, c in enumerate(cols)]).first()
    if not first or not first["n"]:
        raise ValueError("no training rows to fit the model on")
    means = np.array([first[f"m_{i}"] for i in range(k)])
    centred = [F.col(c) - F.lit(float(means[i])) for i, c in enumerate(cols)]
    y = F.col(target) - F.lit(float(first["m_y"]))
    sums = []
    for i in range(k):
        sums.append(F.sum(centred[i] * y).alias(f"cy_{i}"))
        for j in range(i, k):
            sums.append(F.sum(centred[i] * centred[j]).alias(f"c_{i}_{j}"))
    row = train.agg(*sums).first()
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = row[f"c_{i}_{j}"]
    cy = np.array([row[f"cy_{i}"] for i in range(k)])
    varies = np.array([bool(first[f"varies_{i}"]) for i in range(k)])
    beta = _solve_scaled(cov, cy, varies)
    intercept = float(first["m_y"] - means @ beta)
    terms = [("intercept", intercept)] + [(c, float(b)) for c, b in zip(cols, beta)]
    return spark.createDataFrame(terms, schemas.MODEL_TERMS)


def _solve_scaled(cov: np.ndarray, cy: np.ndarray, varies: np.ndarray) -> np.ndarray:
    """Solve cov @ b = cy with every column at unit variance, so that no column's
    units decide which directions count as collinear. Constant columns get 0."""
    beta = np.zeros(len(cy))
    spread = np.sqrt(np.diag(cov)[varies])
    beta[varies] = _min_norm_solve(cov[np.ix_(varies, varies)] / np.outer(spread, spread), cy[varies] / spread) / spread
    return beta


def _min_norm_solve(cov: np.ndarray, cy: np.ndarray) -> np.ndarray:
    """Minimum-norm solution of cov @ b = cy through its eigen-decomposition."""
    vals, vecs = np.linalg.eigh(cov)
    top = vals.max() if vals.size else 0.0
    keep = vals > top * RELATIVE_EIGEN_CUTOFF if top > 0 else np.zeros_like(vals, dtype=bool)
    inv = np.where(keep, 1.0 / np.where(keep, vals, 1.0), 0.0)
    return vecs @ (inv * (vecs.T @ cy))


def load_terms(terms: DataFrame, features=tuple(schemas.MODEL_FEATURES)) -> dict[str, float]:
    """Collect a model's coefficients (17 rows), failing clearly when any is missing."""
    got = {r["term"]: r["coefficient"] for r in terms.collect()}
    missing = [t for t in ["intercept", *features] if t not in got]
    if missing:
        raise ValueError(f"model state is missing terms: {missing}")
    return got


def linear_score(coefficients: dict[str, float], features=tuple(schemas.MODEL_FEATURES),
                 values: dict[str, Column] | None = None) -> Column:
    """intercept + sum(coefficient x value), summed in feature order. Values are the columns of that name by default."""
    values = values or {c: F.col(c) for c in features}
    total = reduce(lambda a, b: a + b,
                   [values[c] * F.lit(float(coefficients[c])) for c in features])
    return total + F.lit(float(coefficients["intercept"]))


def ols_predict(df: DataFrame, coefficients: dict[str, float], out: str = "predicted_AC_POWER",
                floor: float = 0.0) -> DataFrame:
    """Add the clipped prediction max(floor, linear score)."""
    return df.withColumn(out, F.greatest(F.lit(floor), linear_score(coefficients)))
