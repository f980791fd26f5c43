"""Small test corpora. All text defined here is synthetic."""

import os
import random
import re
import struct
import zlib
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "Two WORDS",
    "É é ß İ no\u00a0break wide\u3000space e\u0301 \u0301x \x85y",
    "😀 astral 𝒳 text 😀\n\n\n  indented,line.\nnext \n",
    "a <|endoftext|> b <|im_end|> \\ \x00 it's 'll 12345",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "size draw row score secrets start ids group budget threshold epochs copies count label rank "
    "shard region set_id target header place vector task"
).split()


def generate_text(seed: int, words: int, vocabulary: int = 5_000) -> str:
    """Generate lines of random synthetic words."""
    rng = random.Random(seed)
    sampled_words = (make_word(rng.randrange(vocabulary)) for _ in range(words))
    return "".join(word + rng.choice("      \n") for word in sampled_words)


def make_word(word_id: int) -> str:
    syllables = "ka lo mi ne su ta ri vo de pa".split()
    return "".join(syllables[int(digit)] for digit in str(word_id))


def documents(spark: SparkSession, texts, partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame with extra columns that conflict with internal names.

    ``texts`` holds either (id, text) pairs or plain texts, which are numbered from 0.
    """
    pairs = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return table(
        spark, [(*pair, "source") for pair in pairs], DOCUMENTS_SCHEMA, partitions
    )


def table(spark: SparkSession, rows, schema: str, partitions: int = 3) -> DataFrame:
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    return (
        spark.createDataFrame(rows, schema)
        .coalesce(partitions)
        .withColumns(extra_columns)
        .cache()
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return [word.encode().lower().decode() for word in words] if lower else words


def get_sample_dir(scale: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def read_sample_rows(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_sample_dir(scale)}/{name}.parquet").to_pylist()


def get_reference_token_ids(tokenizer_file: str, text: str | None) -> list[int]:
    """Encode the full text directly with the tokenizer and append the EOS token ID."""
    return [
        *_tokenizer(tokenizer_file).encode(text or "", add_special_tokens=False).ids,
        2,
    ]


def unpack_token_ids(content: bytes) -> list[int]:
    return list(struct.unpack(f"<{len(content) // 4}I", content))


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
