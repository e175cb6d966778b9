"""Shared helpers for byte-pair encoding (BPE) tokenizers: file path resolution and merge rules."""

from __future__ import annotations

import math
import os
from collections.abc import Mapping
from itertools import pairwise
from pathlib import Path
from typing import AnyStr

import numpy as np

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# SentencePiece's marker for a space.
SPACE_MARK = "▁"


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Resolve a relative filename against ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), filename)


def find_last_merge(
    token: AnyStr, token_ranks: Mapping[AnyStr, int]
) -> tuple[AnyStr, AnyStr] | None:
    """Return the final pair merged to form ``token``, or None. The leftmost lowest-rank pair always merges first.

    Merges within a token happen in the same order regardless of context, so no other pair can produce it.
    """
    parts = [token[index : index + 1] for index in range(len(token))]
    while len(parts) > 2:
        ranks = [
            token_ranks.get(left + right, math.inf) for left, right in pairwise(parts)
        ]
        index = ranks.index(min(ranks))
        if ranks[index] == math.inf:
            return None
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


def without_overlaps(lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
    """Return the left positions of non-overlapping merges, given position pairs in ascending order.

    In a run of overlapping pairs such as ``aaaa``, every other pair is kept.
    """
    indices = np.arange(len(lefts))
    run_starts = indices.copy()
    run_starts[1:][lefts[1:] == rights[:-1]] = 0
    return lefts[(indices - np.maximum.accumulate(run_starts)) % 2 == 0]
