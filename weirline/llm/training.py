"""Shared training utilities for the learned filters: bounded sampling and gradient descent."""

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.session import ship_with_tasks
from weirline.storage.scratch import materialize

ship_with_tasks(__name__)


@dataclass(frozen=True)
class SampleLimit:
    """Per-label limits on the number of rows and bytes of text in a training sample."""

    max_rows: int = 5000
    max_bytes: int = 32 << 20


def draw_stratified_sample(
    texts: DataFrame, strata: Mapping[int, DataFrame], limit: SampleLimit
) -> DataFrame:
    """Sample whole texts for each ``label``, selecting ids from its stratum by hash.

    ``texts`` has an id column and a text column, and each stratum has the same id column.
    Duplicate ids are sampled once, with their maximum text value. Null ids are never sampled.
    """
    id_col, text_col = texts.columns
    sample_hash = F.xxhash64(id_col, "label")
    sampled_ids = (
        stratum.join(texts, id_col, "left_semi")
        .select(id_col, F.lit(label).alias("label"))
        .distinct()
        .orderBy(sample_hash, id_col)
        .limit(limit.max_rows)
        for label, stratum in strata.items()
    )
    joined = texts.join(F.broadcast(reduce(DataFrame.union, sampled_ids)), id_col)
    sample = materialize(
        joined.groupBy(id_col, "label").agg(F.max(text_col).alias(text_col)), "sample"
    )

    bytes_by_label, excluded_hashes = Counter(), []
    sizes = sample.select(sample_hash, "label", F.octet_length(text_col)).collect()
    for row_hash, label, size in sorted(sizes):
        if bytes_by_label[label] + size <= limit.max_bytes:
            bytes_by_label[label] += size
        else:
            excluded_hashes.append(row_hash)
    return (
        sample.withColumn("lot", sample_hash)
        .filter(~is_in_values("lot", excluded_hashes))
        .drop("lot")
    )


def is_in_values(column: str, values: list[int]) -> Column:
    """Build a SQL ``IN`` predicate, avoiding the JVM call that ``isin`` makes for each value."""
    return (
        F.expr(f"{column} IN ({', '.join(map(str, values))})")
        if values
        else F.lit(False)
    )


def minimise_adam(
    gradient: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
    floor: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) with linear learning rate decay and lower bound ``floor``."""
    params = initial_params
    avg_grad = 0.0
    avg_sq_grad = 0.0
    for step in range(1, steps + 1):
        grad = gradient(params)
        avg_grad = 0.9 * avg_grad + 0.1 * grad
        avg_sq_grad = 0.99 * avg_sq_grad + 0.01 * grad**2
        direction = (
            avg_grad
            / (1 - 0.9**step)
            / (np.sqrt(avg_sq_grad / (1 - 0.99**step)) + 1e-8)
        )
        params = np.maximum(params - rate * (1 - step / (steps + 1)) * direction, floor)
    return params


def softplus(logits: np.ndarray) -> np.ndarray:
    """Return ``-log(1 - p)``, where ``p`` is the sigmoid of each logit."""
    return np.logaddexp(0, logits)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return np.exp(-softplus(-logits))
