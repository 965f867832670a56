"""Score text quality with an ensemble of sparse rules.

Shallow trees are grown on statistics of labelled texts. Every path in a tree is
a rule, such as ``upper_share > 0.4 and word_chars <= 3.1``. A logistic model with
a lasso penalty picks few of them and weights them; what is left compiles into one
Spark column expression over the statistics.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType

from heliokit.llm.storage import stored
from heliokit.llm.windows import mix, split_words, text_slices

TREES = 12
DEPTH = 3
LASSO = 0.0005
ACCEPT = 0.3
STATISTICS = ["words", "word_chars", "upper_share", "digit_share", "mark_share", "sign_share", "break_share",
              "distinct_share", "echo_share", "capital_share", "stop_share", "top_share"]
SIGNS = np.isin(np.arange(256), list(b"#$%&*+/<=>@[\\]^_`{|}~"))
MARKS = np.isin(np.arange(256), list(b"!\"'(),-.:;?"))


def describe(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of STATISTICS for each text of a slice; an empty text has zeros."""
    words = split_words(data, starts)
    n = np.diff(words.starts)
    size = np.diff(starts)

    def total(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][at])

    share = lambda part, whole: part / np.maximum(whole, 1)
    row = np.repeat(np.arange(len(n)), n)
    values = words.values
    order = np.argsort(mix(values + mix(row.astype(np.uint64) + np.uint64(1))), kind="stable")
    ordered, owner = values[order], row[order]
    new = np.flatnonzero(np.r_[True, (ordered[1:] != ordered[:-1]) | (owner[1:] != owner[:-1])]) if len(row) else row
    top = np.zeros(len(n), np.int64)
    np.maximum.at(top, owner[new], np.diff(np.r_[new, len(row)]))
    echo = np.r_[False, (values[1:] == values[:-1]) & (row[1:] == row[:-1])][:len(row)]
    first = data[words.begin]
    last = data[words.end - 1]
    upper = (data >= 65) & (data <= 90)
    letters = upper | ((data >= 97) & (data <= 122))
    return np.stack([
        n, share(total((data & 0xC0) != 0x80, starts) - total(data <= 32, starts), n),
        share(total(upper, starts), total(letters, starts)), share(total((data >= 48) & (data <= 57), starts), size),
        share(total(MARKS[data], starts), size), share(total(SIGNS[data], starts), size), share(total(data == 10, starts), n),
        share(np.bincount(owner[new], minlength=len(n)), n), share(total(echo, words.starts), n),
        share(total((first >= 65) & (first <= 90), words.starts), n),
        share(total(np.isin(last, list(b".!?")), words.starts), n), share(top, n)], axis=1).astype(np.float64)


@arrow_udf(ArrayType(DoubleType()))
def statistics(text: pa.Array) -> pa.Array:
    """STATISTICS of whole texts; null texts are empty."""
    batch = pa.RecordBatch.from_arrays([text], names=["text"])
    rows = [describe(part.data, part.starts) for part in text_slices(batch)]
    values = np.concatenate(rows) if rows else np.zeros((0, len(STATISTICS)))
    ends = np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))


@dataclass(frozen=True)
class Condition:
    """A statistic's place in STATISTICS, at most or above a bound."""
    statistic: int
    above: bool
    bound: float

    def holds(self, values: Column) -> Column:
        value = values[self.statistic]
        return value > self.bound if self.above else value <= self.bound


Rule = frozenset[Condition]
BRANCH = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", re.M)


def rules_of(tree: str) -> set[Rule]:
    """The rules of a tree, given as Spark's indented text: each path from the root to a node."""
    path, rules = [], set()
    for indent, feature, sign, bound in BRANCH.findall(tree):
        while path and path[-1][0] >= len(indent):
            path.pop()
        path.append((len(indent), Condition(int(feature), sign == ">", float(bound))))
        rules.add(frozenset(c for _, c in path))
    return rules


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of the weights that hold."""
    intercept: float
    weights: dict[Rule, float]

    def score(self, values: Column) -> Column:
        """The score, 0 to 1, as a column expression over a column of statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(holds(rule, values), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule, values: Column) -> Column:
    return reduce(Column.__and__, (c.holds(values) for c in sorted(rule, key=lambda c: (c.statistic, c.above, c.bound))))


def fit_rules(labelled: DataFrame) -> RuleEnsemble:
    """Fit the ensemble to ``values`` (STATISTICS) and ``label`` (0 or 1), over all rows.

    Without labels of both kinds there is nothing to tell apart: the score is then
    the share of label 1, or 1 if there are no labels.
    """
    share = labelled.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        share = min(max(1.0 if share is None else share, 1e-6), 1 - 1e-6)
        return RuleEnsemble(float(np.log(share / (1 - share))), {})
    columns = labelled.select(F.col("label").cast("double").alias("label"), "values",
                              *(F.col("values")[i].alias(name) for i, name in enumerate(STATISTICS)))
    forest = RandomForestClassifier(labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=1, subsamplingRate=0.8,
                                    minInstancesPerNode=5, featureSubsetStrategy="onethird").fit(
        VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(columns).select("label", "features"))
    rules = sorted(set().union(*(rules_of(tree.toDebugString) for tree in forest.trees)),
                   key=lambda r: sorted((c.statistic, c.above, c.bound) for c in r))
    names = [f"rule{i}" for i in range(len(rules))]
    marked = columns.select("label", *(holds(rule, F.col("values")).cast("double").alias(name) for name, rule in zip(names, rules)))
    model = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=LASSO, maxIter=60).fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(marked).select("label", "features"))
    weights = {rule: float(w) for rule, w in zip(rules, model.coefficients) if w}
    return RuleEnsemble(float(model.intercept), weights)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is set aside for measuring; about one in five is."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(documents: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Learn from the documents whose ``labels.quality`` is known and not held out."""
    known = (labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("quality").alias("label")))
    texts = documents.where(~held_out(F.col("doc_id"))).select("doc_id", statistics("text").alias("values"))
    return fit_rules(stored(texts.join(known, "doc_id").select("label", "values"), "labelled-statistics"))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document's whole text.

    ``documents`` needs doc_id and text and may have any other columns; only the
    text is an input of the score. Null and empty texts are scored like any other.
    Returns the input's columns in the struct ``document``, and score (0 to 1,
    higher if label 1 is likelier).
    """
    model = fit_quality(documents, labels)
    rows = documents.select(F.struct(*(documents[f"`{c}`"] for c in documents.columns)).alias("document"),
                            statistics(documents["text"]).alias("values"))
    return rows.select("document", model.score(F.col("values")).alias("score"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of each document, and whether its label was held out."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    scored = score_quality(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return scored.select("document.doc_id", held_out(F.col("document.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
