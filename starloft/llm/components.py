"""Connected components for graphs with mostly redundant edges, such as near-duplicate graphs."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloft.operators.graphs import connected_components
from starloft.operators.skew import rows_per_task


def compute_components(edges: DataFrame) -> DataFrame:
    """Run `connected_components` on a materialized edge list with long columns `a` and `b`.

    Each bounded-size partition is first contracted to star graphs with the same connectivity. This leaves fewer edges
    and shorter paths, so fewer iterations are needed.
    """
    num_partitions = max(ceil(edges.count() / rows_per_task(edges.sparkSession)), 1)
    return connected_components(
        edges.select("a", "b")
        .repartition(num_partitions)
        .mapInArrow(_contract_to_stars, "a long, b long")
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    edges = np.hstack([np.zeros((2, 0), np.int64), *edge_arrays])
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    yield pa.record_batch({"a": nodes, "b": nodes[roots]})
