"""Predefined pipelines built on the corpus operators, each a function of ``(spark, data_dir)``.

``data_dir`` contains the Parquet datasets ``documents``, ``labels``, ``benchmark``, ``pages`` and
``embeddings``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    decontamination,
    hamming_search,
    line_dedup,
    packing,
    quality,
    secret_scan,
    sharding,
    simhash,
    tokenizing,
    toxicity,
    warc,
)
from tallyhouse.llm.corpus import is_holdout, read, read_documents, text_or_empty
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans import AS_OF, SEED
from tallyhouse.storage.scratch import TemporaryFolder, materialize

TOKENIZER_FILENAME = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 0

NUM_SHARDS = 40
NUM_NEIGHBORS = 10
QUERY_STRIDE = 20
NEAR_DUPLICATE_CONFIG = simhash.SimHashConfig(shingle_words=3, max_distance=3)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read(spark, data_dir, "labels").filter(~is_holdout())


def tokenize_with_checksums(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit one sequence, each with a CRC-32 of its token ids."""
    tokenizer_path = tokenizing.resolve_tokenizer_path(TOKENIZER_FILENAME)
    pieces = tokenizing.tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document piece a position in a sequence of at most 2048 tokens."""
    pieces = tokenize_with_checksums(read_documents(spark, data_dir))
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether it is likely to be well written.

    Labels map to three grades: 0 for low quality, 1 for high quality but toxic, 2 otherwise.
    """
    docs = read_documents(spark, data_dir)
    grade_sql = "CASE quality WHEN 0 THEN 0 WHEN 1 THEN 2 - toxic END AS grade"
    labels = read_training_labels(spark, data_dir).selectExpr("doc_id", grade_sql)
    predictions = quality.fit_quality_model(docs, labels).apply(docs, min_grade=1)
    return predictions.select("doc_id", "expected_grade", "tail_probability", "keep")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest embeddings by sign-bit Hamming distance for each id divisible by 20."""
    vectors = read(spark, data_dir, "embeddings")
    dimensions = vectors.agg(F.max(F.array_size("embedding"))).first()[0] or 0
    binary_code = hamming_search.binarize_vector("embedding", dimensions)
    codes = vectors.select(F.col("vec_id").alias("id"), binary_code.alias("code"))
    return hamming_search.find_nearest_codes(
        codes.filter(f"id % {QUERY_STRIDE} = 0"), codes, NUM_NEIGHBORS
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    components = simhash.find_near_duplicates(
        read_documents(spark, data_dir), NEAR_DUPLICATE_CONFIG
    )
    return components.withColumn(
        "fingerprint", F.expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 equal-count shards, with its size and checksum."""
    docs = read(spark, data_dir, "documents").select(
        "doc_id", text_or_empty().alias("text")
    )
    sharded = sharding.assign_shards(
        docs, NUM_SHARDS, SEED, order_by=["doc_id", F.xxhash64("text")]
    )
    return sharded.selectExpr(
        "doc_id",
        "octet_length(text) + 16L AS size",
        "crc32(text) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives and return each page's record metadata."""
    with TemporaryFolder(spark, "archives") as temp_dir:
        warc.write_archives(read(spark, data_dir, "pages"), temp_dir, AS_OF)
        metadata = warc.read_archives(spark, temp_dir).selectExpr(
            "bigint(fields['warc-page-id']) AS page_id",
            "bigint(length(payload)) AS own_bytes",
            "substring_index(fields['warc-payload-digest'], ':', -1) AS payload_digest",
            "if(error IS NULL, fields['warc-type'], raise_error(error)) AS record_type",
            "fields['warc-record-id'] AS record_id",
            "fields['warc-refers-to'] AS original",
        )
        records = materialize(metadata, "records")
    responses = records.filter("record_type = 'response'").selectExpr(
        "record_id AS original", "page_id AS refers_to", "own_bytes AS original_bytes"
    )
    return skew_join(records, responses.distinct(), "original", "left").selectExpr(
        "page_id",
        "coalesce(original_bytes, own_bytes) AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, plus base-rule counts and a digest."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return secret_scan.find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, allowing edits to up to 20% of its words."""
    benchmark = read(spark, data_dir, "benchmark")
    return decontamination.find_leaks(read_documents(spark, data_dir), benchmark)


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines whose template recurs across unrelated documents."""
    return line_dedup.drop_recurring_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon fitted without the holdout labels."""
    docs = read_documents(spark, data_dir)
    lexicon = toxicity.fit_lexicon(docs, read_training_labels(spark, data_dir))
    score = toxicity.toxicity_score(lexicon).alias("score")
    scored = docs.select("doc_id", is_holdout().alias("held_out"), score)
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    )


PLANS = (
    packed_pieces,
    quality_grades,
    nearest_embeddings,
    near_copy_components,
    shuffled_shards,
    archived_pages,
    secret_spans,
    benchmark_leaks,
    texts_without_boilerplate,
    toxicity_scores,
)
