"""Small test corpora. All words, names and passages are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WHITESPACE = " \t\n\v\f\r"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key count rows row document text_key kept rank rate copies copy score n_lines n_tokens notices seed "
    "node group part speaker host page shard entry _salt token_ids decoded depth digest position slot"
).split()

SYLLABLES = {
    "aa": "ka to mi ru na se",
    "bb": "ber gung sch lich tz ö",
    "cc": "eau oi que ç ain eux",
}


def lower_ascii(text: str) -> str:
    return text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def plain_words(text: str | None) -> list[str]:
    return re.findall(f"[^{WHITESPACE}]+", lower_ascii(text or ""))


def generate_words(seed: object, num_words: int, lang: str = "aa") -> list[str]:
    rng = random.Random(str(seed))
    syllables = SYLLABLES[lang].split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 6))) for _ in range(num_words)
    ]


def generate_text(seed: object, num_words: int, lang: str = "aa") -> str:
    return " ".join(generate_words(seed, num_words, lang))


def replace_words(text: str, positions: Iterable[int], seed: object = 0) -> str:
    """Replace the words at the given positions with unique placeholder words."""
    positions = set(positions)
    return " ".join(
        f"x{seed}y{pos}" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two\x0bWords",
    "two words\n",
    "É é\u00a0İ ß 漢字 😀 \x00 \u2028",
    "z" * 70_000,
    generate_text("very long", 150_000),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame from tuples that start with ``doc_id`` and ``text``."""
    return frame(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]}
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|InPandas|InArrow", get_physical_plan(df)))
