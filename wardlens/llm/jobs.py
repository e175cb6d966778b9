"""Jobs that run each operator on a directory of ``documents``, ``pages``, ``conversations`` and ``benchmark`` tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm import digests
from wardlens.llm.alignment import GroupColumn, TokenizerPair, align_tokenizers
from wardlens.llm.byte_bpe import decode_ids, encode_texts, load_ranks
from wardlens.llm.chat_format import render_perspectives
from wardlens.llm.decontamination import flag_contaminated
from wardlens.llm.exact_dedup import find_exact_duplicates
from wardlens.llm.language_id import fit_language_model, identify_languages
from wardlens.llm.licenses import scan_licenses
from wardlens.llm.line_dedup import drop_repeated_lines
from wardlens.llm.mixing import mix_sources, compute_sampling_rates
from wardlens.llm.near_dedup import Similarity, find_near_duplicates
from wardlens.llm.prefix_trie import PrefixTrie, build_prefix_trie
from wardlens.llm.tasks import sanitize_text
from wardlens.llm.token_counts import count_tokens, load_vocabulary
from wardlens.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from wardlens.operators.reshape import constant_table
from wardlens.session import apply_defaults

# Each rule is (host, path, verdict).
URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]
NEAR_DUPLICATE_SIMILARITY = Similarity(shingle_words=3, min_percent=85)
TOKENIZER_MODEL = "piece_bpe_32k.model"
BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_BPE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 4096
FOLDS, HELD_OUT_FOLD = 4, 2


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet``, which may be a single file or a directory."""
    return apply_defaults(spark).read.parquet(f"{input_dir}/{name}.parquet")


def url_verdicts(
    spark: SparkSession,
    input_dir: str,
    rules: Iterable[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL. Pages with no matching rule are allowed."""
    verdicts = apply_url_rules(
        read_table(spark, input_dir, "pages"), constant_table(spark, RULE_SCHEMA, rules)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def chat_perspectives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Render each conversation once per participant, with that speaker as the assistant and a loss mask."""
    return render_perspectives(read_table(spark, input_dir, "conversations"))


def benchmark_overlaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing some word substitutions, and report the positions."""
    return flag_contaminated(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )


def near_duplicates(
    spark: SparkSession,
    input_dir: str,
    similarity: Similarity = NEAR_DUPLICATE_SIMILARITY,
) -> DataFrame:
    """Cluster near-duplicates (by default, 85% shared three-word shingles) and keep the first in each component."""
    components = find_near_duplicates(
        read_table(spark, input_dir, "documents"), similarity
    )
    return components.select("doc_id", "n_shingles", "component_id", "kept")


def source_mix(
    spark: SparkSession,
    input_dir: str,
    weights: Mapping[str | None, float] | None = None,
) -> DataFrame:
    """Sample a shuffled, corpus-sized mixture. By default, each source is weighted by the square root of its size."""
    documents = read_table(spark, input_dir, "documents")
    return mix_sources(documents, compute_sampling_rates(documents, weights))


def repeated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop lines that occur in three or more documents, and return line counts and a digest of the remaining text."""
    cleaned = drop_repeated_lines(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def token_counts(
    spark: SparkSession,
    input_dir: str,
    model_file: str = TOKENIZER_MODEL,
    limit: int = CONTEXT_TOKENS,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length."""
    counts = count_tokens(
        read_table(spark, input_dir, "documents"), load_vocabulary(model_file)
    )
    n_bytes = F.octet_length(sanitize_text()).cast("long").alias("n_bytes")
    return counts.select(
        "doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def exact_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and keep the longest in each group."""
    groups = find_exact_duplicates(read_table(spark, input_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def license_notices(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the licenses declared in each document and the locations of their notices."""
    return scan_licenses(read_table(spark, input_dir, "documents")).select(
        "doc_id", "licenses", "notices"
    )


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a language ID model on three quarters of the documents and predict on all, flagging the held-out rows."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    documents = read_table(spark, input_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    documents = documents.withColumn("held_out", fold.eqNullSafe(HELD_OUT_FOLD))
    model = fit_language_model(documents.where(~F.col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def byte_bpe_round_trip(
    spark: SparkSession, input_dir: str, rank_file: str = BYTE_BPE_RANKS
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of the token ids and decoded bytes."""
    vocabulary = load_ranks(rank_file)
    encoded = encode_texts(
        read_table(spark, input_dir, "documents").select("doc_id", "text"), vocabulary
    )
    return decode_ids(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.arrow_udf(digests.of_ids, "string")("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_alignment(
    spark: SparkSession,
    input_dir: str,
    a_file: str = BYTE_BPE_TOKENIZER,
    b_file: str = TOKENIZER_MODEL,
) -> DataFrame:
    """Align each document's tokens across two tokenizers, and report the corpus frequency of its alignment links."""
    digest = GroupColumn("groups_sha256", "string", digests.of_groups)
    return align_tokenizers(
        read_table(spark, input_dir, "documents"), TokenizerPair(a_file, b_file), digest
    )


def conversation_prefixes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every distinct conversation prefix, with its members and the potential savings from prefix sharing."""
    return build_prefix_report(
        build_prefix_trie(read_table(spark, input_dir, "conversations"))
    )


def build_prefix_report(trie: PrefixTrie) -> DataFrame:
    """Return one row per trie node, with a digest of the conversations ending there. Each text byte counts as a token."""
    counts = (
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
    )
    return trie.with_end_digests().select(
        "conv_id", "depth", "parent_conv_id", *counts, "ends_sha256"
    )
