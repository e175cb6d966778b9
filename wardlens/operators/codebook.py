"""Dictionary encoding of frequently repeated strings to reduce shuffle size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.joins import join_null_safe
from wardlens.sources.scratch import materialize

# Together, these limits keep a codebook small enough to broadcast.
MAX_ENTRIES = 20_000
MAX_ENTRY_BYTES = 1_000

_ENTRY_COLUMN = "_entry"


class Codebook:
    """Maps the most frequent rows of ``sample_df``, whose columns must all be strings, to integer IDs.

    Values missing from the codebook pass through unchanged, so encoding is lossless for any input.
    """

    def __init__(self, sample_df: DataFrame) -> None:
        self.columns = sample_df.columns
        counts_df = sample_df.groupBy(self.columns).count()
        eligible_df = counts_df.where(
            F.octet_length(F.concat_ws("", *self.columns)) <= MAX_ENTRY_BYTES
        )
        top_df = eligible_df.orderBy(F.desc("count"), *self.columns).limit(MAX_ENTRIES)
        self.entries = materialize(
            top_df.select(
                *self.columns, F.monotonically_increasing_id().alias(_ENTRY_COLUMN)
            )
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the entry ID to rows found in the codebook and set their encoded columns to null."""
        joined_df = join_null_safe(df, F.broadcast(self.entries), self.columns)
        return joined_df.withColumns(
            {
                name: F.when(F.isnull(_ENTRY_COLUMN), F.col(name))
                for name in self.columns
            }
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Restore the original values, preserving partitioning and row order."""
        aliases = {name: f"_listed_{name}" for name in self.columns}
        return (
            df.join(
                F.broadcast(self.entries.withColumnsRenamed(aliases)),
                _ENTRY_COLUMN,
                "left",
            )
            .withColumns(
                {name: F.coalesce(name, alias) for name, alias in aliases.items()}
            )
            .drop(_ENTRY_COLUMN, *aliases.values())
        )
