"""Shared helpers for tree classifiers: bounded training samples and conversion of trees to SQL."""

import re
from collections.abc import Iterator

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from placard.runtime.scratch import materialize


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Materialize a deterministic, hash-based sample of at most ``max_rows`` distinct rows."""
    return materialize(df.distinct().orderBy(xxhash64(*df.columns)).limit(max_rows))


def _subtree_sql(lines: Iterator[str], features: str) -> str:
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{line.removeprefix('Predict: ')}D"
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _subtree_sql(lines, features)
    next(lines)
    return f"if({features}[{feature_index}] <= {threshold}D, {left_sql}, {_subtree_sql(lines, features)})"


def boosted_margin_sql(model: GBTClassificationModel, features: str) -> str:
    """Build a SQL expression for the weighted sum of the model's trees over the numeric array ``features``.

    Unlike the model's ``transform``, an expression can score the elements of an array without exploding it.
    """
    trees = [
        _subtree_sql(iter(tree.toDebugString.splitlines()[1:]), features)
        for tree in model.trees
    ]
    return " + ".join(
        f"{weight}D * {tree}" for weight, tree in zip(model.treeWeights, trees)
    )
