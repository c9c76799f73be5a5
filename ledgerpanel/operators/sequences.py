"""Features of quarter sequences in which the order of the quarters counts.

A recurrent state with fixed random weights takes in one quarter after the
other; what it holds at the end depends on their order. Only the linear model
that reads it is trained, so no gradient runs through time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

STATE = 96
#: How much of the state survives a quarter: below 1, so that the start of a long history fades.
MEMORY = 0.9


def recurrent_weights(width: int, size: int = STATE, seed: int = 17) -> tuple[np.ndarray, np.ndarray]:
    """Random weights of the inputs and of the state; those of the state are scaled to the memory."""
    rng = np.random.default_rng(seed)
    inside = rng.normal(size=(size, size))
    return rng.normal(0, 0.5 / width ** 0.5, (width, size)), inside * MEMORY / np.abs(np.linalg.eigvals(inside)).max()


def final_states(sequences: np.ndarray, weights: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The state after the last step of each sequence; ``sequences`` has the shape (rows, steps, features).

    Inputs pass through arcsinh first, so single huge figures do not drown the rest.
    """
    state = np.zeros((len(sequences), len(weights[1])))
    for step in np.arcsinh(sequences).transpose(1, 0, 2):
        state = np.tanh(step @ weights[0] + state @ weights[1])
    return state


def with_recurrent_state(df: DataFrame, keep: list[str], seed: int = 17) -> DataFrame:
    """The ``keep`` columns and ``features``: the final state in place of each row's sequence of feature arrays.

    All sequences must have one length. Rows are taken in whole Arrow batches.
    """
    schema = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keep) + ", features array<double>"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = None
        for batch in batches:
            if len(batch):
                found = np.array([np.stack(list(s)) for s in batch["features"]], float)
                weights = weights or recurrent_weights(found.shape[2], seed=seed)
                yield batch[keep].assign(features=list(final_states(found, weights)))

    return df.select(*keep, "features").mapInPandas(run, schema)
