"""Predefined queries that each run one corpus operator over a full table in a data directory.

Queries return one compact row per document, piece or conversation. Large outputs such as token ids
and formatted text are read back and reported as checksums, so runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    format_string,
    inline,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from saltsieve.llm import chat, mixing, packing, quality, secret_scan
from saltsieve.llm.near_duplicates import find_near_duplicates
from saltsieve.llm.neighbours import build_index
from saltsieve.llm.ngram_counts import train_language_model
from saltsieve.llm.support.tokens import TextEncoder
from saltsieve.llm.tables import read_corpus_table
from saltsieve.llm.text_measures import text_statistics
from saltsieve.llm.token_store import write_token_store
from saltsieve.llm.toxicity import train_toxicity_model
from saltsieve.storage.scratch import make_scratch_path

# Tokenizer files in $TOKENIZER_DIR.
PACKING_TOKENIZER = "word_bpe_49k.json"
STORE_TOKENIZER = "byte_bpe_50k.json"

# Source weights cycle through 3, 1, 2. The budget is 1.5x the corpus, at most 2 epochs per source.
MIX_CONFIG = {"weights": (3, 1, 2), "budget": 1.5, "max_epochs": 2}

TOXICITY_THRESHOLD = 0.7


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five cosine nearest neighbours of each id divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return build_index(embeddings).search(
        embeddings.filter(col("vec_id") % 50 == 0), count=5
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 4,096-token sequences."""
    documents = read_corpus_table(spark, data_dir, "documents")
    sequences = packing.pack_documents(
        documents, TextEncoder.from_file(PACKING_TOKENIZER)
    )
    return packing.unpack_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained with one of five folds held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=5)
    model = train_language_model(
        documents.filter(~held_out), make_scratch_path(spark, "language-model")
    )
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Summarize each conversation's turns and trainable text, parsed back from its examples.

    ``formatted_chars`` is the total length of its examples, and ``n_examples`` is their count.
    """
    # Examples are much larger than turns, so parse each one before grouping.
    parsed = chat.expand_replies(turns, keep_unanswered=True).select(
        "conv_id",
        when(col("is_last"), chat.parse_turns("text")).alias("turns"),
        struct("n_turns", chat.trainable_text().alias("text")).alias("reply"),
        length("text").alias("chars"),
    )
    conversations = parsed.groupBy("conv_id").agg(
        any_value("turns", True).alias("turns"),
        concat_ws("", sort_array(collect_list("reply"))["text"]).alias("trainable"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    return conversations.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(concat_ws("", lines), 256).alias("turns_sha256"),
        length("trainable").cast("bigint").alias("loss_chars"),
        sha2("trainable", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules.

    ``base_failed`` flags documents that are too short or too repetitive. It is derived from the
    statistics, so the cascade only needs to evaluate the style rules.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    cascade = quality.plan_cascade(documents, quality.STYLE_RULES)
    with_stats = documents.select(
        "doc_id", "text", inline(array(text_statistics("text")))
    )
    return (
        with_stats.withColumn(
            "base_failed", quality.fails_content_rules("n_words", "n_repeat_words")
        )
        .withColumn(
            "kept", when(col("base_failed"), False).otherwise(cascade.keeps("text"))
        )
        .drop("text")
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store and read back each document's location and token id checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    encoder = TextEncoder.from_file(STORE_TOKENIZER)
    store = write_token_store(documents, encoder, make_scratch_path(spark, "tokens"))
    return store.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List secrets per document as ``kind:start:end``, with known-pattern counts and a digest."""
    scanned = secret_scan.find_secrets(read_corpus_table(spark, data_dir, "documents"))
    known_kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", parts)

    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the mix, with its source's size and target."""
    plan = mixing.plan_mix(
        read_corpus_table(spark, data_dir, "documents"), **MIX_CONFIG
    )
    sampled_words = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity model trained with one of three folds held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=3)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = train_toxicity_model(documents, labels).score(documents)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at 85% similarity of four-word shingle sets."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(documents, words=4, percent=85)


def _is_held_out(folds: int) -> Column:
    """Select one of ``folds`` folds by CRC32 of ``doc_id``, so other tools can reproduce it."""
    return crc32(col("doc_id").cast("string")) % folds == 1
