"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

import csv
from collections import defaultdict

import numpy as np

from ordermill.functions.cells import WHITESPACE


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, start=1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def components(edges) -> dict:
    """Map each node in ``edges`` to the smallest node of its connected component."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def pagerank(weights: np.ndarray, damping: float = 0.85) -> np.ndarray:
    """Solve the PageRank equations exactly for a weighted adjacency matrix."""
    num_nodes = len(weights)
    transition_matrix = np.array(
        [
            row / row.sum() if row.any() else np.full(num_nodes, 1 / num_nodes)
            for row in weights
        ]
    )
    return np.linalg.solve(
        np.eye(num_nodes) - damping * transition_matrix.T,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )


def parse_csv_records(content: str) -> list[list[str]] | None:
    """Parse records with the standard library, skipping blank lines. Return ``None`` if a quote is unterminated."""
    lines = (content.removeprefix("\ufeff") + "\nend of file").split("\n")
    reader = csv.reader(line + "\n" for line in lines)
    records = [
        record for record in reader if lines[reader.line_num - 1].strip(WHITESPACE)
    ]
    return records[:-1] if records[-1] == ["end of file"] else None
