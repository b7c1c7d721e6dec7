"""A minimal perfect hash: n known keys fall on n slots, one each."""

from __future__ import annotations

import numpy as np

from meterline.llm.text_arrays import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)
_TRIES = 64


class PerfectHash:
    """Finds the slot of distinct 64-bit keys by hash and displace.

    Keys fall into small buckets. Each bucket has a displacement, chosen so that its
    keys hit slots of their own; buckets of one key name a slot left over.
    A key that was not given hits some slot too, so callers compare what lies there.
    """

    def __init__(self, keys: np.ndarray):
        self.n = len(keys)
        self.displacements = np.zeros(self.n // 4 + 1, np.int64)
        bucket = self._bucket(keys)
        order = np.argsort(bucket, kind="stable")
        starts = np.searchsorted(bucket[order], np.arange(len(self.displacements) + 1))
        sizes, free = np.diff(starts), np.ones(self.n, bool)
        for b in np.argsort(-sizes, kind="stable"):
            group = keys[order[starts[b]:starts[b + 1]]]
            if len(group) < 2:
                break
            slots, self.displacements[b] = self._fitting(group, free)
            free[slots] = False
        alone = np.flatnonzero(sizes == 1)
        self.displacements[alone] = -1 - np.flatnonzero(free)

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> np.uint64(32)) % np.uint64(len(self.displacements))).astype(np.int64)

    def _moved(self, keys: np.ndarray, displacement: np.ndarray) -> np.ndarray:
        return (mix(keys + displacement.astype(np.uint64) * _STEP) % np.uint64(self.n)).astype(np.int64)

    def _fitting(self, group: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, int]:
        """The bucket's slots under the first displacement that gives free and distinct ones."""
        if len(set(group.tolist())) < len(group):
            raise ValueError("two keys are equal")
        start = 0
        while True:
            slots = self._moved(group[:, None], np.arange(start, start + _TRIES)[None, :])
            for k in np.flatnonzero(free[slots].all(axis=0)):
                if len(set(slots[:, k].tolist())) == len(group):
                    return slots[:, k], start + int(k)
            start += _TRIES

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """A slot for each key, that key's own if it was among the given ones."""
        displacement = self.displacements[self._bucket(keys)]
        return np.where(displacement < 0, -1 - displacement, self._moved(keys, np.maximum(displacement, 0)))
