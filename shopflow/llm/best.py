"""The best few results of many queries, kept while candidates stream by."""

from __future__ import annotations

import numpy as np


class Best:
    """Per query, numbered from 0, the size best candidates: higher scores first, then smaller ids."""

    def __init__(self, least: np.ndarray, size: int):
        #: What a score must reach to count: a start value, then that of the last of the best.
        self.least, self.size = least.astype(np.int64), size
        self.query, self.id, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, *found: np.ndarray) -> None:
        """Take candidates (query, id, score) and drop those beyond each query's best."""
        good = found[2] >= self.least[found[0]]
        query, ids, score = (np.concatenate((old, new[good])) for old, new in zip((self.query, self.id, self.score), found, strict=True))
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last, kept = place == self.size - 1, place < self.size
        self.least[query[last]] = score[last]
        self.query, self.id, self.score = query[kept], ids[kept], score[kept]
