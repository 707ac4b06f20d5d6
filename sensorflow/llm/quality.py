"""Text quality by a sparse ensemble of rules.

Shallow trees are grown on statistics of labelled texts; every path from a root to a node is a rule,
the conjunction of its conditions.  A lasso-penalised logistic regression weighs the rules and drops
most of them (Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008).  The rest compile
into one column expression, so scoring runs inside the scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.tables import WorkTables, labelled_sample
from sensorflow.llm.text import whole

# A condition: statistic, threshold, and whether the statistic lies above it.
Condition = tuple[str, float, bool]


def with_statistics(texts: DataFrame) -> tuple[DataFrame, list[str]]:
    """Replace the column ``text`` by statistics of its characters, words and lines."""
    parts = texts.withColumns({
        "chars": F.greatest(F.char_length("text"), F.lit(1)), "words": F.split(F.trim("text"), r"\s+"),
        "lines": F.split("text", "\n")})
    words = F.size("words")
    share = lambda pattern: F.regexp_count("text", F.lit(pattern)) / F.col("chars")
    statistics = {
        "log_words": F.log(words + F.lit(1.0)),
        "upper_share": share(r"\p{Lu}"),
        "symbol_share": share(r"[^\p{L}\p{N}\s.,]"),
        "digit_share": share(r"\p{N}"),
        "stop_share": share(r"[.,]"),
        "word_length": F.col("chars") / words,
        "distinct_words": F.size(F.array_distinct("words")) / words,
        "distinct_lines": F.size(F.array_distinct("lines")) / F.size("lines"),
        "line_words": words / F.size("lines"),
    }
    kept = [c for c in texts.columns if c != "text"]
    return parts.select(*kept, *[F.round(v.cast("double"), 6).alias(k) for k, v in statistics.items()]), [*statistics]


@dataclass
class QualityModel:
    """Weighted rules; the score is the logistic function of the weights of the rules that hold."""

    bias: float
    rules: list[tuple[list[Condition], float]]

    def score(self) -> Column:
        """The probability of good quality, over the columns that ``with_statistics`` gives."""
        terms = [F.when(_holds(rule), weight).otherwise(0.0) for rule, weight in self.rules]
        return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(self.bias))))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
                text_col: str = "text", sample_rows: int = 20_000, trees: int = 20, depth: int = 3,
                penalty: float = 0.002) -> QualityModel:
    """Learn the rules from at most about ``sample_rows`` labelled documents, drawn at random.

    Null labels are left out.  With labels of one kind only, or none, the model has no rules and scores
    every text with the smoothed share of good ones.
    """
    tables = WorkTables(docs.sparkSession, "quality")
    sample = labelled_sample(tables, docs, labels, id_col, text_col, label_col, sample_rows)
    sample, names = with_statistics(sample)
    sample = tables.keep(sample.repartition(8), "statistics")
    n, good = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        return QualityModel(_logit((good + 1) / (n + 2)), [])

    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, seed=1, minInstancesPerNode=5).fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(sample))
    rules = _distinct_rules(forest, names)
    held = sample.select("label", array_to_vector(F.array(*[_holds(r).cast("double") for r in rules])).alias("features"))
    lasso = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(held)
    weighted = [(rule, float(w)) for rule, w in zip(rules, lasso.coefficients) if w]
    return QualityModel(float(lasso.intercept), weighted)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score`` for every row; null and empty texts are scored by their statistics like others."""
    texts, _ = with_statistics(docs.select(F.col(id_col).alias(id_col), whole(text_col).alias("text")))
    return texts.select(id_col, model.score().alias("score"))


def _logit(p: float) -> float:
    return log(p / (1 - p))


def _holds(rule: list[Condition]) -> Column:
    return reduce(Column.__and__, [F.col(c) > t if above else F.col(c) <= t for c, t, above in rule])


def _distinct_rules(forest, names: list[str]) -> list[list[Condition]]:
    """The path to each node below the roots, with the tightest bounds on each statistic."""
    found: set[tuple[Condition, ...]] = set()

    def walk(node, bounds: dict[tuple[str, bool], float]) -> None:
        if bounds:
            found.add(tuple(sorted((name, limit, above) for (name, above), limit in bounds.items())))
        if node.subtreeDepth():
            name, limit = names[node.split().featureIndex()], node.split().threshold()
            below, above = (name, False), (name, True)
            walk(node.leftChild(), bounds | {below: min(limit, bounds.get(below, limit))})
            walk(node.rightChild(), bounds | {above: max(limit, bounds.get(above, limit))})

    for tree in forest.trees:
        walk(tree._call_java("rootNode"), {})
    return [list(rule) for rule in sorted(found)]
