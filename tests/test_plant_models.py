"""Each plant's own model equals an exact fit over its rows, whatever other plants hold."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from heliokit import schemas
from heliokit.operators import plant_models
from heliokit.plans import modeling


def exact_fit(rows: pd.DataFrame, features, target) -> np.ndarray:
    """Intercept and smallest coefficients by centred least squares over all rows at once."""
    x, y = rows[list(features)].to_numpy(float), rows[target].to_numpy(float)
    slopes = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-11)[0]
    return np.concatenate([[y.mean() - x.mean(axis=0) @ slopes], slopes])


def test_fits_equal_exact_ones_for_repeated_constant_and_few_rows(spark):
    rng = np.random.default_rng(5)
    frames = []
    for plant, n in ((1, 600), (2, 40), (3, 2), (4, 1)):
        a = rng.normal(size=n)
        frames.append(pd.DataFrame({"PLANT_ID": plant, "a": a, "b": 2 * a, "c": 7.0, "d": rng.normal(size=n) * 1000 + 5e4,
                                    "y": 3 * a + rng.normal(size=n) + plant}))
    rows = pd.concat(frames, ignore_index=True)
    missing = pd.DataFrame({"PLANT_ID": [1, 5], "a": [np.nan, np.nan], "b": 1.0, "c": 1.0, "d": 1.0, "y": 1e9})
    table = spark.createDataFrame(pd.concat([rows, missing])).repartition(7)
    fitted = plant_models.fit_plants(table, ("a", "b", "c", "d"), "y").toPandas().set_index("PLANT_ID")
    assert sorted(fitted.index) == [1, 2, 3, 4]
    for plant, group in rows.groupby("PLANT_ID"):
        np.testing.assert_allclose(fitted.loc[plant], exact_fit(group, "abcd", "y"), rtol=1e-7, atol=1e-9)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_errors_of_both_models_equal_exact_fits(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    scaled = modeling.scale_split_features(spark, tables_dir).toPandas()
    scaled["is_plant_2"] = (scaled["PLANT_ID"] == 7310001).astype(int)
    train = scaled[scaled["split"] == "train"]
    got = modeling.train_plant_models(spark, tables_dir).toPandas().set_index("PLANT_ID")
    assert sorted(got.index) == sorted(train["PLANT_ID"].unique())
    pooled = exact_fit(train, schemas.MODEL_FEATURES, "AC_POWER")
    for plant, rows in train.groupby("PLANT_ID"):
        test = scaled[(scaled["split"] == "test") & (scaled["PLANT_ID"] == plant)]
        assert (got.loc[plant, "train_rows"], got.loc[plant, "test_rows"]) == (len(rows), len(test))
        own = exact_fit(rows, plant_models.OWN_FEATURES, "AC_POWER")
        for name, terms, features in (("own", own, plant_models.OWN_FEATURES), ("pooled", pooled, schemas.MODEL_FEATURES)):
            error = test["AC_POWER"] - np.maximum(0, terms[0] + test[list(features)].to_numpy(float) @ terms[1:])
            expected = [error.abs().mean(), np.sqrt((error ** 2).mean())]
            np.testing.assert_allclose(got.loc[plant, [f"{name}_MAE", f"{name}_RMSE"]].astype(float), expected, rtol=1e-5)
