"""Word counts, term totals and line search."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.term_totals import write_term_totals
from tallyhouse.operators import words
from tallyhouse.sources import text
from tallyhouse.sources.tables import read_table, repartition_small_table
from tallyhouse.storage.scratch import TemporaryFolder, scratch_folder
from tallyhouse.streaming.replay import Replay, play
from tallyhouse.streaming.summaries import WordCounts

# A common term, an uppercase accented term, and a term that should have no matches.
SEARCH_TERMS = ("the", "CIÓN", "qzxqzx")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to text files, then write their word counts to tab-separated files."""
    output_dir = scratch_folder(spark, "word_counts")
    with TemporaryFolder(spark, "texts") as corpus_dir:
        text.write_lines(_read_texts(spark, data_dir), corpus_dir, replace=True)
        text.write_counts(
            words.count_words(text.read_lines(spark, corpus_dir), "line"), output_dir
        )
    return text.read_counts(spark, output_dir)


def term_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the stored word counts for three search terms, and write each total to a file."""
    output_dir = scratch_folder(spark, "term_total")
    text.write_counts(_count_corpus_words(spark, data_dir), f"{output_dir}/counts")
    output_paths = {
        term: f"{output_dir}/total_{index}" for index, term in enumerate(SEARCH_TERMS)
    }
    return write_term_totals(spark, f"{output_dir}/counts", output_paths)


def text_line_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lines containing "the" (case-insensitive) to text files, and read them back."""
    output_dir = scratch_folder(spark, "matching_lines")
    text.write_lines(
        words.matching_lines(
            repartition_small_table(_read_texts(spark, data_dir)), "text", "the"
        ),
        output_dir,
    )
    return text.read_lines(spark, output_dir)


def word_frequency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full vocabulary by frequency, with the share of the corpus covered."""
    return words.rank_vocabulary(_count_corpus_words(spark, data_dir))


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that make up at least 0.1% of the corpus, using bounded memory."""
    return words.find_frequent_words(
        repartition_small_table(_read_texts(spark, data_dir)), "text", one_in=1000
    )


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update word counts incrementally as the corpus arrives in batches of text files."""
    job = WordCounts(spark, scratch_folder(spark, "word_counts"))
    play([job], Replay.of_texts(_read_texts(spark, data_dir), "text"))
    return job.read()


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("text")


def _count_corpus_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.count_words(
        repartition_small_table(_read_texts(spark, data_dir)), "text"
    )
