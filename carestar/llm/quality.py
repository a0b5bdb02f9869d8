"""Quality scores from a sparse ensemble of rules.

Small decision trees are grown on statistics of labelled texts.  Every path into
a tree is a rule: a few conditions that hold together.  A logistic model with a
lasso penalty gives most rules no weight, and the others make up the score, as
one Spark column expression over the statistics.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.frames import hash_sample, id_remainder, read_table, staged, word_count

#: A condition: the statistic, whether it is at most the bound (else above it), and the bound.
Condition = tuple[str, bool, float]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text, as shares of its size so that long and short texts compare; null is empty."""
    text = F.coalesce(text, F.lit(""))
    size = F.length(text) + F.lit(1.0)

    def share(characters: str) -> Column:
        return (F.length(text) - F.length(F.regexp_replace(text, f"[{characters}]++", ""))) / size

    return {
        "chars": size,
        "distinct_words": F.size(F.array_distinct(F.split(text, " "))) / F.size(F.split(text, " ")),
        "distinct_lines": F.size(F.array_distinct(F.split(text, "\n"))) / F.size(F.split(text, "\n")),
        "word_length": size / (word_count(text) + 1),
        "capitals": share(r"\p{Lu}"),
        "symbols": share(r"#*$%&<>"),
        "bars": share(r"|"),
        "marks": share(r"!?"),
        "stops": share(r".,"),
        "digits": share(r"0-9"),
        "lines": share(r"\n"),
    }


def _holds(rule: tuple[Condition, ...]) -> Column:
    """1.0 where all conditions of ``rule`` hold, else 0.0."""
    held = F.lit(True)
    for name, at_most, bound in rule:
        held &= (F.col(name) <= bound) if at_most else (F.col(name) > bound)
    return held.cast("double")


def tree_rules(tree: str, names: list[str]) -> set[tuple[Condition, ...]]:
    """All paths from the root of a printed tree to one of its nodes."""
    rules, path = set(), []
    for depth, feature, sign, bound in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)", tree, re.M):
        level = len(depth)
        path = [step for step in path if step[0] < level] + [(level, (names[int(feature)], sign == "<=", float(bound)))]
        rules.add(tuple(sorted(condition for _, condition in path)))
    return rules


def learn_quality(labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.0005, seed: int = 5) -> Column:
    """A score from 0 to 1 as a column over the names of :func:`text_statistics`.

    ``labelled`` has those columns and ``label`` (0.0 or 1.0).  With labels of
    one kind only, the score is that label; without any, 0.5.
    """
    kinds = [row[0] for row in labelled.select("label").distinct().collect()]
    if len(kinds) < 2:
        return F.lit(float(kinds[0]) if kinds else 0.5)
    names = [c for c in labelled.columns if c != "label"]
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(labelled)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", minInstancesPerNode=5, seed=seed)
    rules = sorted(set().union(*(tree_rules(t.toDebugString, names) for t in forest.fit(rows).trees)))
    if not rules:
        return F.lit(labelled.agg(F.avg("label")).first()[0])
    held = labelled.select("label", *[_holds(rule).alias(f"r{n}") for n, rule in enumerate(rules)])
    rows = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held)
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(rows)
    total = F.lit(float(model.intercept))
    for rule, weight in zip(rules, model.coefficients.toArray()):
        if weight:
            total += _holds(rule) * float(weight)
    return 1 / (1 + F.exp(-total))


def scored_documents(spark: SparkSession, sf_dir: str, sample_rows: int = 20_000) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones.

    About ``sample_rows`` labelled documents are learned from, chosen by a
    hash of their id; every document is scored.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").where(F.col("quality").isNotNull() & (id_remainder(F.col("doc_id"), 5) != 0))
    chosen = hash_sample(labels.select("doc_id", F.col("quality").cast("double").alias("label")), "doc_id", sample_rows)
    chosen = staged(chosen, "quality-labels")
    statistics = text_statistics(F.col("text"))
    learned = docs.join(F.broadcast(chosen), "doc_id").select("label", *[s.alias(n) for n, s in statistics.items()])
    score = learn_quality(staged(learned, "quality-statistics"))
    measured = docs.select("doc_id", *[s.alias(n) for n, s in statistics.items()])
    return measured.select("doc_id", (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )
