"""Per-text metrics as column expressions. Each runs in at most O(n log n) time."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    concat_ws,
    flatten,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from saltsieve.llm.support.columns import (
    WHITESPACE,
    WORD,
    count_matches,
    index_range,
    null_to_empty,
    evaluate_once,
)

SYMBOL = "[#*$%&|<>]"

_PHRASE_WORDS = 3


def words(text: Column) -> Column:
    """Split text into an array of words."""
    return regexp_extract_all(text, lit(WORD), 0)


def has_words(text: Column, min_words: int) -> Column:
    """Return whether text has at least ``min_words`` words, splitting only as far as needed."""
    return (
        size(array_remove(split(text, f"{WHITESPACE}+", min_words + 2), ""))
        >= min_words
    )


def lines(text: Column) -> Column:
    """Split text into an array of non-blank lines."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD))


def count_characters(texts: Column) -> Column:
    """Count the code points in an array of strings."""
    return length(concat_ws("", texts))


def repeats(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return size(values) - size(array_distinct(values))


def count_repeated_phrase_words(words: Column) -> Column:
    """Count the words covered by a word trigram that occurs more than once in the text.

    Sorting makes duplicate trigrams adjacent. ``words`` is referenced many times, so pass an
    already evaluated value.
    """

    def build_ngram(start: Column) -> Column:
        phrase = concat_ws(
            " ", *(words[start + offset] for offset in range(_PHRASE_WORDS))
        )
        return struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def get_pair_word_indices(i: Column) -> Column:
            starts = (sorted_ngrams[i]["start"], sorted_ngrams[i + 1]["start"])
            return array(
                *(start + offset for start in starts for offset in range(_PHRASE_WORDS))
            )

        duplicate_indices = F.filter(
            index_range(size(sorted_ngrams) - 1),
            lambda i: sorted_ngrams[i]["phrase"] == sorted_ngrams[i + 1]["phrase"],
        )
        return size(
            array_distinct(flatten(transform(duplicate_indices, get_pair_word_indices)))
        )

    ngrams = transform(index_range(size(words) - (_PHRASE_WORDS - 1)), build_ngram)
    return evaluate_once(sort_array(ngrams), count_covered_words)


def text_statistics(text: Column | str) -> Column:
    """Compute a struct of text metrics.

    The fields are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``. All are 0 for null or empty text.
    """
    text = null_to_empty(text)

    def compute_metrics(text_words: Column) -> Column:
        metrics = {
            "n_words": size(text_words),
            "word_chars": count_characters(text_words),
            "n_symbols": count_matches(text, SYMBOL),
            "n_dup_lines": evaluate_once(lines(text), repeats),
            "n_repeat_words": count_repeated_phrase_words(text_words),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in metrics.items())
        )

    return evaluate_once(words(text), compute_metrics)
