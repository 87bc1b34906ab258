"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

``sf_dir`` contains ``documents``, ``labels`` and ``benchmark`` as Parquet. Each stage processes the
full output of the previous stage, and all but the last preserve the input columns. Null text is
treated as empty throughout, duplicate rows are removed during near-deduplication, and empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    decontamination,
    line_dedup,
    packing,
    plans,
    simhash,
    toxicity,
)
from tallyhouse.llm.corpus import read, unique_column_name
from tallyhouse.session import build_session
from tallyhouse.sources.tables import repartition_small_table
from tallyhouse.storage.scratch import TemporaryFolder

# If this fraction of a text recurs, treat it as a duplicate rather than a page with boilerplate.
DUPLICATE_FRACTION = 0.5


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit the toxicity lexicon on labelled documents and drop any document the grammar rejects."""
    lexicon = toxicity.fit_lexicon(docs, plans.read_training_labels(spark, sf_dir))
    return toxicity.drop_toxic(repartition_small_table(docs), lexicon)


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring lines, drop documents left blank as a result, and update ``n_chars``.

    Near-duplicates count once toward a line's document frequency. When other documents consist
    mostly of the same lines, one of them retains those lines so that the content is not lost.
    """
    dropped_count_col = unique_column_name(docs, "lines_dropped")
    cleaned_df = line_dedup.drop_recurring_lines(
        repartition_small_table(docs),
        count_column=dropped_count_col,
        copy_share=DUPLICATE_FRACTION,
    )
    is_modified = F.col(dropped_count_col) > 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned_df = cleaned_df.withColumn(
            "n_chars", F.when(is_modified, length).otherwise(F.col("n_chars"))
        )
    return cleaned_df.filter(~is_modified | F.col("text").rlike(r"\S")).drop(
        dropped_count_col
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the smallest id in each group."""
    return simhash.drop_near_duplicates(
        repartition_small_table(docs), plans.NEAR_DUPLICATE_CONFIG
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item or a long line from one."""
    benchmark_df = decontamination.add_lines_as_items(read(spark, sf_dir, "benchmark"))
    return decontamination.drop_leaks(repartition_small_table(docs), benchmark_df)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return each piece with its token ids and position in a sequence."""
    return packing.pack_pieces(
        plans.tokenize_with_checksums(repartition_small_table(docs)),
        plans.SEQUENCE_TOKENS,
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, persisting each output until the next stage completes."""
    docs = read(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = TemporaryFolder(spark, name)
        docs = stage_dir.store(stage(spark, docs, sf_dir))
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument("tables", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the sequences")
    arguments = parser.parse_args()
    packing.build_sequences(run(build_session(), arguments.tables)).write.parquet(
        arguments.output
    )
