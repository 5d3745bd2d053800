"""In-memory k-core peeling: cascade node removals through a bounded subgraph."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors need numpy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def doomed_nodes(links: pa.Table) -> pa.Table:
    """Return each ``node`` removed by peeling distinct ``src, dst, src_spare, dst_spare`` edges.

    The ``*_spare`` columns hold a node's slack: its degree minus the required minimum. A node with
    negative slack is removed, which decrements the slack of each of its neighbours.
    """
    endpoints = pa.concat_arrays(
        [*links["src"].chunks, *links["dst"].chunks]
    ).dictionary_encode()
    node_idx = endpoints.indices.to_numpy()
    slack = np.zeros(len(endpoints.dictionary), np.int64)
    slack[node_idx] = np.append(links["src_spare"], links["dst_spare"])
    adjacency = np.roll(node_idx, len(links))[np.argsort(node_idx)]
    offsets = np.append(0, np.bincount(node_idx).cumsum())

    removal_queue = np.flatnonzero(slack < 0).tolist()
    for node in removal_queue:
        neighbours = adjacency[offsets[node] : offsets[node + 1]]
        slack[neighbours] -= 1
        removal_queue.extend(neighbours[slack[neighbours] == -1].tolist())
    return pa.table({"node": endpoints.dictionary.filter(slack < 0)})
