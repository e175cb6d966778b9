"""Byte-level token alignment between two tokenizers, for cross-tokenizer model distillation.

Tokenizer A is a byte-level BPE and tokenizer B is a SentencePiece model. Both encode text with a leading space. A group
ends at each token boundary they share, and two tokens are linked if their byte ranges overlap. The document frequency
of each linked id pair then measures how typical a document's links are.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wardlens.llm import pair_counts
from wardlens.llm.documents import document_id
from wardlens.llm.merges import SPACE_MARK, resolve_tokenizer_path
from wardlens.llm.pair_counts import build_spill_runs
from wardlens.llm.ragged import Ragged, lengths_to_offsets
from wardlens.llm.tasks import shards, to_struct_array, sanitize_text
from wardlens.operators.joins import force_sort_merge_join
from wardlens.sources.scratch import materialize

SHARD_BYTES = 4 << 20

COUNT_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]

# Lookup table of the byte values that can end a UTF-8 whitespace character.
_IS_WHITESPACE_LAST_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)
_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class Alignment:
    """Token ids from both tokenizers for a batch of texts, and the links between them.

    Link ``i`` connects the tokens at indices ``link_a[i]`` and ``link_b[i]`` of the flattened ids. Each link array
    ends with a sentinel equal to that tokenizer's total token count.
    """

    a: Ragged
    b: Ragged
    link_a: np.ndarray
    link_b: np.ndarray

    @classmethod
    def of(
        cls,
        a: Ragged,
        b: Ragged,
        a_byte_lengths: np.ndarray,
        b_byte_lengths: np.ndarray,
    ) -> Alignment:
        """Build an alignment from token ids and byte lengths. A link ends at every token boundary in A or B."""
        boundary_flags = np.zeros(a_byte_lengths.sum() + 1, np.uint8)
        boundary_flags[np.cumsum(a_byte_lengths)] = 1
        boundary_flags[np.cumsum(b_byte_lengths)] += 2
        boundary_flags = boundary_flags[boundary_flags > 0]
        return cls(
            a,
            b,
            lengths_to_offsets(boundary_flags & 1),
            lengths_to_offsets(boundary_flags >> 1),
        )

    def linked_ids(self) -> tuple[Ragged, np.ndarray]:
        """Return the A id of each link, grouped by text, and a flat array of the corresponding B ids."""
        link_offsets = np.searchsorted(self.link_a, self.a.offsets)
        return (
            Ragged(self.a.values[self.link_a[:-1]], link_offsets),
            self.b.values[self.link_b[:-1]],
        )

    def groups(self) -> pa.ListArray:
        """Return each text's groups in order, as structs of ``a`` and ``b`` token ids."""
        is_boundary = np.append(
            True,
            (self.link_a[1:] > self.link_a[:-1]) & (self.link_b[1:] > self.link_b[:-1]),
        )
        a = Ragged(self.a.values, self.link_a[is_boundary])
        b = Ragged(self.b.values, self.link_b[is_boundary])
        group_offsets = np.searchsorted(a.offsets, self.a.offsets).astype(np.int32)
        return pa.ListArray.from_arrays(
            group_offsets, to_struct_array(a=a.to_lists(), b=b.to_lists())
        )


class TokenizerPair:
    """A byte-level ``.json`` tokenizer (A) paired with a SentencePiece ``.model`` (B).

    Relative paths resolve against ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``. No token may span a word
    and the space after it, so that each distinct word in a shard only needs to be encoded once.
    """

    def __init__(
        self, a_file: str, b_file: str, tokenizer_dir: str | None = None
    ) -> None:
        self._a = Tokenizer.from_file(
            str(resolve_tokenizer_path(a_file, tokenizer_dir))
        )
        self._b = SentencePieceProcessor(
            model_file=str(resolve_tokenizer_path(b_file, tokenizer_dir))
        )
        self._a.no_truncation()
        self._a.no_padding()
        self._a_bytes = _get_token_byte_lengths(self._a)
        self._b_spelling = _get_piece_bytes(self._b)
        if max(len(self._a_bytes), len(self._b_spelling)) > 1 << pair_counts.ID_BITS:
            raise ValueError(f"Token ids must fit {pair_counts.ID_BITS} bits")

    def align(self, texts: pa.Array) -> Alignment:
        """Tokenize and align texts, which must be non-null. Texts that are empty or don't round-trip get no tokens."""
        words, word_offsets = _split_space_prefixed_words(texts)
        dict_encoded = words.dictionary_encode()
        a, (b, is_lossy) = self._encode_a(dict_encoded.dictionary), self._encode_b(
            dict_encoded.dictionary
        )
        word_ids = Ragged(dict_encoded.indices.to_numpy(), word_offsets)
        is_valid_text = Ragged(is_lossy[word_ids.values], word_offsets).sums() == 0
        word_ids = word_ids.where(np.repeat(is_valid_text, word_ids.lengths))
        a, b = (
            token_ids.take(word_ids.values).joined(word_ids.offsets)
            for token_ids in (a, b)
        )
        return Alignment.of(
            a, b, self._a_bytes[a.values], self._b_spelling.lengths[b.values]
        )

    def _encode_a(self, words: pa.Array) -> Ragged:
        """Encode words with A. To reduce per-call overhead, concatenate words that the pre-tokenizer will re-split."""
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a.encode_special_tokens = True
        word_bytes = Ragged.of_bytes(words)
        is_chunk_end = _IS_WHITESPACE_LAST_BYTE[
            word_bytes.values[word_bytes.offsets[1:] - 1]
        ]
        is_chunk_end[::-_WORDS_PER_CALL] = True
        chunks = (
            word_bytes.joined(np.append(0, np.flatnonzero(is_chunk_end) + 1))
            .to_strings()
            .to_pylist()
        )
        encoded = (
            self._a.encode_batch_fast([chunk], add_special_tokens=False)[0].ids
            for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return Ragged(
            ids,
            np.searchsorted(lengths_to_offsets(self._a_bytes[ids]), word_bytes.offsets),
        )

    def _encode_b(self, words: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Encode words with B and flag those that don't round-trip. SentencePiece adds the leading space itself."""
        stripped = [word[1:] for word in np.asarray(words)]
        ids = Ragged.of_lists(
            pa.array(
                self._b.encode(stripped, num_threads=1) if stripped else [],
                pa.list_(pa.int32()),
            )
        )
        decoded = self._b_spelling.take(ids.values).joined(ids.offsets).to_binaries()
        return ids, np.asarray(pc.not_equal(decoded, words.cast(pa.large_binary())))


@dataclass(frozen=True)
class GroupColumn:
    """Output column for a text's groups, which are several times its size. ``derive`` transforms their Arrow array."""

    name: str = "groups"
    sql_type: str = "array<struct<a: array<int>, b: array<int>>>"
    derive: Callable[[pa.ListArray], pa.Array] = lambda groups: groups


def align_tokenizers(
    documents: DataFrame,
    tokenizers: TokenizerPair,
    group_column: GroupColumn = GroupColumn(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Align each document and return its ``doc_id``, ``COUNT_COLUMNS``, two link scores and its groups.

    ``COUNT_COLUMNS`` hold the token, group and link counts. An id pair's count is the number of rows in which it is
    linked. ``count_sum`` sums these counts over the row's links, and ``n_best`` is the number of links whose count is
    the maximum for their A id, including ties.

    Special token strings are treated as plain text. Text that is null, empty or does not round-trip through B (e.g.
    U+2581) gets no tokens and zero counts. Long text is not truncated; a task needs memory of about 80 times
    ``shard_bytes`` or the longest text, whichever is larger. Duplicate rows and rows with a null id are counted. Other
    columns are dropped, and empty input produces empty output. Texts are read once and never shuffled.
    """
    counts_ddl = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    ddl = f"shard long, slot int, doc_id long, {counts_ddl}, kept {group_column.sql_type}, {pair_counts.RUN_SCHEMA}"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard in enumerate(
            shards(batches, shard_bytes), TaskContext.get().partitionId() << 32
        ):
            for batch in _align_shard(shard, tokenizers, group_column):
                arrays = dict(
                    zip(batch.schema.names, batch.columns),
                    shard=pa.repeat(shard_id, len(batch)),
                )
                yield pa.record_batch(
                    [arrays.get(name, pa.nulls(len(batch))) for name in schema.names],
                    schema=schema,
                )

    aligned = materialize(
        documents.select(document_id(), sanitize_text().alias("text")).mapInArrow(
            align_partition, ddl
        )
    )
    is_run = F.col("radix").isNotNull()
    run_columns = StructType.fromDDL(pair_counts.RUN_SCHEMA).names
    scores = pair_counts.score_documents(
        aligned.where(is_run).select("shard", *run_columns)
    )
    score_columns = (F.zeroifnull(name).alias(name) for name in ("n_best", "count_sum"))
    scored = aligned.where(~is_run).join(
        force_sort_merge_join(scores), ["shard", "slot"], "left"
    )
    return scored.select(
        "doc_id", *COUNT_COLUMNS, *score_columns, F.col("kept").alias(group_column.name)
    )


def _align_shard(
    shard: pa.RecordBatch, tokenizers: TokenizerPair, group_column: GroupColumn
) -> list[pa.RecordBatch]:
    alignment = tokenizers.align(shard["text"])
    groups, (a_ids, b_ids) = alignment.groups(), alignment.linked_ids()
    counts = (
        alignment.a.lengths,
        alignment.b.lengths,
        groups.value_lengths(),
        a_ids.lengths,
    )
    summaries = {
        "slot": np.arange(len(shard)),
        "doc_id": shard["doc_id"],
        "kept": group_column.derive(groups),
    }
    return [
        pa.record_batch(summaries | dict(zip(COUNT_COLUMNS, counts))),
        build_spill_runs(a_ids, b_ids),
    ]


def _split_space_prefixed_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prepend a space to each text and split before every space that follows a word, unless it ends the text.

    Returns the words and the offset of each text's first word.
    """
    text_bytes = Ragged.of_bytes(texts)
    has_text = text_bytes.lengths > 0
    data = np.insert(text_bytes.values, text_bytes.starts[has_text], ord(" "))
    offsets = lengths_to_offsets(text_bytes.lengths + has_text)
    is_start = data == ord(" ")
    is_start[1:] &= ~_IS_WHITESPACE_LAST_BYTE[data[:-1]]
    is_start[offsets[1:][has_text] - 1], is_start[offsets[:-1][has_text]] = False, True
    starts = np.flatnonzero(is_start)
    return Ragged(data, np.append(starts, len(data))).to_strings(), np.searchsorted(
        starts, offsets
    )


def _get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Validate that the tokenizer is byte-level and lossless, and return the byte length of each token."""
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    vocabulary = tokenizer.get_vocab()
    if (
        config["normalizer"]
        or [pre_tokenizer.get(key) for key in ("type", "use_regex", "add_prefix_space")]
        != ["ByteLevel", True, False]
        or not all(token["special"] for token in config["added_tokens"])
        or not vocabulary.keys() >= set(tokenizer.pre_tokenizer.alphabet())
    ):
        raise ValueError(
            "Side A must be a byte-level tokenizer that leaves text as it is"
        )
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths


def _get_piece_bytes(model: SentencePieceProcessor) -> Ragged:
    pieces: Sequence[bytes] = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(piece_id)
            else piece.replace(SPACE_MARK, " ").encode()
        )
        for piece_id, piece in enumerate(map(model.id_to_piece, range(len(model))))
    ]
    if any(b" " in piece.lstrip(b" ") for piece in pieces):
        raise ValueError("Side B has pieces that span several words")
    return Ragged.of_bytes(pa.array(pieces))
