"""SHA-256 digests for comparing large results across runs and implementations."""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc

from wardlens.llm.ragged import Ragged


def _sha256(sequences: Ragged) -> pa.Array:
    return pa.array(
        [hashlib.sha256(sequences[row]).hexdigest() for row in range(len(sequences))],
        pa.string(),
    )


def of_ids(id_lists: pa.Array) -> pa.Array:
    """Hash each list of token ids, serialized as little-endian 32-bit integers."""
    ids = Ragged.of_lists(id_lists)
    return _sha256(Ragged(ids.values.astype("<i4", copy=False), ids.offsets))


def of_groups(groups: pa.ListArray) -> pa.Array:
    """Hash each text's aligned groups, serialized as ``a1,a2|b1;a3|b2,b3``. Texts with no groups get an empty string."""
    sides = (
        pc.binary_join(side.cast(pa.list_(pa.string())), ",")
        for side in groups.values.flatten()
    )
    serialized = pc.binary_join(
        pa.ListArray.from_arrays(
            groups.offsets, pc.binary_join_element_wise(*sides, "|")
        ),
        ";",
    )
    return pc.if_else(
        pc.equal(serialized, ""), "", _sha256(Ragged.of_bytes(serialized))
    )
