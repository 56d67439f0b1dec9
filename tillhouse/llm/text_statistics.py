"""Document-level text quality metrics, computed with native Spark expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import WORD_PATTERN

REPEAT_WINDOW = 8

# Metrics available to quality rules. All are non-null and non-negative.
FEATURES = (
    "n_words",
    "mean_word_length",
    "words_per_line",
    "symbols_per_word",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "distinct_word_share",
    "echoed_word_share",
    "repeat_word_share",
    "duplicate_line_share",
)


def compute_statistics(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return ``passthrough_cols``, ``FEATURES`` and the following counts for each row of ``docs``.

    * ``word_chars``: code points in words.
    * ``n_symbols``: characters among ``#*$%&|<>``.
    * ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    * ``n_repeat_words``: words covered by a repeated n-gram of ``REPEAT_WINDOW`` words.

    Only ``text`` is measured, and null is treated as empty. Ratios with a zero denominator are 0.
    No shuffle is required.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    input_df = docs.select(
        F.struct(*passthrough_cols).alias("carried"),
        F.ifnull(text, F.lit("")).alias("text"),
    )
    tokenized_df = input_df.withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
            # Strip a-z and spaces: they make up most of the text and match no character class below.
            "marks": F.array_join(F.regexp_extract_all(text, F.lit("[^a-z ]+"), 0), ""),
        }
    )
    count_exprs = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": _count_marks("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_covered_words(F.col("repeat_starts")),
        "n_lines": F.size(lines),
        "n_upper": _count_marks(r"\p{Lu}"),
        "n_digits": _count_marks(r"\p{Nd}"),
        "n_punctuation": _count_marks(r"\p{P}"),
        "n_distinct": F.size(F.array_distinct(words)),
        "n_echoed": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
    }
    counts_df = _with_repeat_starts(tokenized_df).select(
        "carried",
        *(expr.cast("long").alias(name) for name, expr in count_exprs.items())
    )
    return counts_df.select(
        "carried.*",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        _ratio("word_chars", "n_words").alias("mean_word_length"),
        _ratio("n_words", "n_lines").alias("words_per_line"),
        _ratio("n_symbols", "n_words").alias("symbols_per_word"),
        _ratio("n_upper", "word_chars").alias("upper_case_share"),
        _ratio("n_digits", "word_chars").alias("digit_share"),
        _ratio("n_punctuation", "word_chars").alias("punctuation_share"),
        _ratio("n_distinct", "n_words").alias("distinct_word_share"),
        _ratio("n_echoed", "n_words").alias("echoed_word_share"),
        _ratio("n_repeat_words", "n_words").alias("repeat_word_share"),
        _ratio("n_dup_lines", "n_lines").alias("duplicate_line_share"),
    )


def _count_marks(pattern: str) -> Column:
    return F.regexp_count("marks", F.lit(pattern))


def _ratio(numerator: str, denominator: str) -> Column:
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


def _with_repeat_starts(df: DataFrame) -> DataFrame:
    """Add ``repeat_starts``: the sorted positions of word n-grams that occur more than once."""
    ngrams = F.col("runs")
    sorted_ngrams = F.col("ranked")
    df = df.withColumn("runs", F.col("words"))
    width = 1
    while width < REPEAT_WINDOW:
        count = F.greatest(F.size(ngrams) - width, F.lit(0))
        halves = F.slice(ngrams, 1, count), F.slice(ngrams, width + 1, count)
        df = df.withColumn(
            "runs", F.zip_with(*halves, lambda a, b: F.concat(a, F.lit(" "), b))
        )
        width *= 2

    def is_duplicate(entry: Column, i: Column) -> Column:
        return entry["run"].isin(
            F.get(sorted_ngrams, i - 1)["run"], F.get(sorted_ngrams, i + 1)["run"]
        )

    # Sorting makes duplicate n-grams adjacent. Most texts have no duplicates and skip the sort.
    indexed_ngrams = F.transform(
        ngrams, lambda ngram, i: F.struct(ngram.alias("run"), i.alias("at"))
    )
    has_repeats = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
    df = df.withColumn("ranked", F.when(has_repeats, F.sort_array(indexed_ngrams)))
    return df.withColumn(
        "repeat_starts", F.sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])
    )


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, i: Column) -> Column:
        return F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW))

    total = F.aggregate(
        F.transform(starts, count_newly_covered), F.lit(0), lambda acc, x: acc + x
    )
    return F.coalesce(total, F.lit(0))
