"""Compact integer codes and counts for a bounded set of frequent words, shared by all tasks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from searchlens.llm.lookups import HashIndex

COMMON_WORDS = pa.schema([(name, pa.int64()) for name in ("hash", "tail", "count")])


@dataclass(frozen=True)
class Codebook:
    """Word keys and counts, indexed by code. Code zero is reserved for words not in the codebook."""

    hashes: np.ndarray
    tails: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, words: pa.Table) -> Codebook:
        words = words.sort_by(
            [(name, "descending") for name in ("count", "hash", "tail")]
        )
        return cls(
            *(np.append(0, words[name].to_numpy()) for name in COMMON_WORDS.names)
        )

    def codes_of(self, hashes: np.ndarray) -> np.ndarray:
        codes = self._lookup.find(hashes)
        codes += 1
        return codes

    @cached_property
    def _lookup(self) -> HashIndex:
        return HashIndex(self.hashes[1:])
