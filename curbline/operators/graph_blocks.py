"""Graph algorithms that run on one block within a single task. See `curbline.operators.graph` for the partitioning."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle these functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNREACHED = np.iinfo(np.int64).max


def find_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run union-find on a block's edges (`a`, `b`, `place`). Each `node`'s `root` is its component's minimum node."""
    if not (edge_batches := list(batches)):
        return
    edges = pd.concat(edge_batches)
    nodes, first_index, endpoints = np.unique(
        np.concatenate([edges.a, edges.b]), return_index=True, return_inverse=True
    )
    a, b = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (unmerged := root[a] != root[b]).any():
        a, b = root[a[unmerged]], root[b[unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    yield pd.DataFrame(
        {
            "node": nodes,
            "root": nodes[root],
            "place": np.tile(edges.place, 2)[first_index],
        }
    )


def spread_labels(memberships: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """Propagate the `known` labels to a block's members and groups, keeping each node's minimum (`steps`, `source`)."""
    members, member_indices = np.unique(memberships.member, return_inverse=True)
    groups, group_indices = np.unique(memberships.group, return_inverse=True)
    nodes = pd.DataFrame(
        {"block": memberships.block.iloc[0], "node": np.concatenate([members, groups])}
    )
    nodes = nodes.assign(
        is_group=nodes.index >= len(members), steps=UNREACHED, source=0
    )
    if known.empty:
        return nodes

    # Encode each label as steps * len(sources) + source_rank, so labels are ordered by steps and then by source.
    sources, source_rank = np.unique(known.source, return_inverse=True)
    seed_indices = np.where(
        known.is_group,
        len(members) + groups.searchsorted(known.node),
        members.searchsorted(known.node),
    )
    labels = np.full(len(nodes), UNREACHED)
    labels[seed_indices] = known.steps * len(sources) + source_rank
    _relax_labels(
        labels, member_indices, group_indices + len(members), step=len(sources)
    )

    reached = labels != UNREACHED
    nodes.loc[reached, "steps"] = labels[reached] // len(sources)
    nodes.loc[reached, "source"] = sources[labels[reached] % len(sources)]
    return nodes


def _relax_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray, step: int) -> None:
    """Relax `labels` in place over the undirected edges (`a`, `b`) until neighbors differ by at most `step`."""
    edge_sources = np.concatenate([a, b])
    neighbors = np.concatenate([b, a])[np.argsort(edge_sources)]
    degree = np.bincount(edge_sources)
    neighbor_offsets = np.cumsum(degree) - degree

    frontier = np.flatnonzero(labels != UNREACHED)
    while frontier.size:
        out_degree = degree[frontier]
        local_offsets = np.arange(out_degree.sum()) - np.repeat(
            np.cumsum(out_degree) - out_degree, out_degree
        )
        targets = neighbors[
            np.repeat(neighbor_offsets[frontier], out_degree) + local_offsets
        ]
        candidate_labels = np.repeat(labels[frontier], out_degree) + step
        improved = candidate_labels < labels[targets]
        np.minimum.at(labels, targets[improved], candidate_labels[improved])
        frontier = np.unique(targets[improved])
