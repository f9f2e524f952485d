"""Connected components of link tables too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from hoopscope.llm.storage import stored


def group_labels(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest reachable index of each of ``n`` points under the links ``left[i] - right[i]``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, before[left], low)
        np.minimum.at(label, before[right], low)
        while True:
            jumped = label[label]
            if np.array_equal(jumped, label):
                break
            label = jumped
        if np.array_equal(label, before):
            return label


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: columns ``node``, ``root``.

    ``links`` has two bigint columns, ``a`` and ``b``.  ``root`` is the
    smallest node of the component.  Nodes without a link to another node do
    not appear; null ends and self-links are ignored.

    Two steps alternate until the links form stars: every node hands its
    larger neighbours to its smallest neighbour, then every node hands its
    smaller neighbours to the smallest of them.  Minima are aggregated before
    the shuffle and joined back, so a node with very many links is split like
    any skewed join key.  Each pass is written to the shared folder.
    """
    stars = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    stars = stored(stars, "links")
    state = None
    while True:
        both = stars.unionAll(stars.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = stored(both.groupBy("high").agg(F.min("low").alias("least"))
                       .select(F.col("high").alias("at"), F.least("high", "least").alias("least")), "minima")
        wide = (stars.select(F.col("low").alias("at"), F.col("high").alias("far"))
                .join(least, "at").select(F.col("far").alias("high"), F.col("least").alias("low")))
        # The smallest neighbour of a node is also linked to the node itself.
        wide = (wide.unionAll(least.select(F.col("at").alias("high"), F.col("least").alias("low")))
                .where("high <> low").distinct())
        wide = stored(wide, "links")
        floor = stored(wide.groupBy("high").agg(F.min("low").alias("least")), "minima")
        near = wide.join(floor, "high")
        narrow = (near.select(F.col("low").alias("high"), F.col("least").alias("low"))
                  .unionAll(floor.select("high", F.col("least").alias("low")))
                  .where("high <> low").distinct())
        stars = stored(narrow, "links")
        seen = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if seen == state:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state = seen
