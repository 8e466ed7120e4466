"""An inverted index for exact top-k search over sparse vectors that skips most postings.

Rows are split into blocks, and each term stores its maximum weight per block (Ding and Suel, "Faster Top-k Document
Retrieval Using Block-Max Indexes", SIGIR 2011). These maxima give an upper bound on every score in a block. Blocks are
scored in descending order of upper bound, until all remaining bounds are below the k-th best score.
"""

import numpy as np

from ordermill.llm.documents import concat_ranges

_INITIAL_BATCH_SIZE = 4
# Prevents floating-point rounding from pushing an upper bound below a score it should equal.
_UPPER_BOUND_SLACK = 1 + 1e-9


class BlockMaxIndex:
    """An index of ``(row, term, weight)`` postings with positive weights.

    Pruning works best when similar rows have nearby row numbers.
    """

    def __init__(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        num_terms: int,
        block_size: int = 32,
    ):
        order = np.lexsort((rows, terms))
        terms = terms[order]
        self._rows = rows[order]
        self._weights = weights[order]
        blocks = self._rows // block_size
        # A run holds the postings of one term in one block.
        starts = np.flatnonzero(
            (np.diff(terms, prepend=-1) != 0) | (np.diff(blocks, prepend=-1) != 0)
        )
        self._run_start = starts
        self._run_length = np.diff(starts, append=len(terms))
        self._run_block, self._run_max = blocks[starts], np.maximum.reduceat(
            self._weights, starts
        )
        self._first_run = np.searchsorted(terms[starts], np.arange(num_terms + 1))
        self.postings_read = 0

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``k`` rows with the highest positive inner product, and their scores. Lower rows win ties."""
        num_runs = self._first_run[terms + 1] - self._first_run[terms]
        runs = concat_ranges(self._first_run[terms], num_runs)
        query_weights = weights.repeat(num_runs)
        blocks = self._run_block[runs]
        upper_bounds = (
            np.bincount(blocks, query_weights * self._run_max[runs])
            * _UPPER_BOUND_SLACK
        )
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        rows = np.empty(0, int)
        scores = np.empty(0)
        batch_size = _INITIAL_BATCH_SIZE
        while len(pending):
            block_mask = np.zeros(len(upper_bounds), bool)
            block_mask[pending[:batch_size]] = True
            run_mask = block_mask[blocks]
            new_rows, new_scores = self._score(runs[run_mask], query_weights[run_mask])
            rows = np.concatenate([rows, new_rows])
            scores = np.concatenate([scores, new_scores])
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(rows) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return rows, scores

    def _score(
        self, runs: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._run_length[runs]
        postings = concat_ranges(self._run_start[runs], lengths)
        self.postings_read += len(postings)
        rows, row_indices = np.unique(self._rows[postings], return_inverse=True)
        return rows, np.bincount(
            row_indices, query_weights.repeat(lengths) * self._weights[postings]
        )
