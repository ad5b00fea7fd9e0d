"""Queries that run the corpus operators with production settings on the tables in a data directory.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic) and `benchmark`
(item_id, text). Queries that train a model reserve one fold of the documents for evaluation, flagged as `held_out`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    crc32,
    format_string,
    length,
    lit,
    log10,
    sha2,
    size,
    transform,
)

from forecourt.llm import (
    decontamination,
    language,
    likelihood,
    packing,
    ppm,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
    toxicity,
)
from forecourt.sources.folders import Folder
from forecourt.sources.scratch import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3
NUM_SHARDS = 8

# Typical Parquet row group size. A smaller table is likely a single row group, which only one task can read.
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single small file across all cores because per-row work is expensive."""
    docs = read_table(spark, data_dir, "documents")
    if (
        len(docs.inputFiles()) == 1
        and Folder(spark, f"{data_dir}/documents.parquet").size() < _ROW_GROUP_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the longest match for each."""
    return decontamination.flag_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_manifest(read_documents(spark, data_dir))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed chunks with a checksum in place of token ids. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    chunks = packing.chunk_documents(
        docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return packing.pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = toxicity.train(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return toxicity.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_clauses",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the PPM model and a unigram baseline."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=5)
    models = {
        "base": likelihood.train_unigram_model(docs.filter(~held_out)),
        "ppm": ppm.train(docs.filter(~held_out)),
    }
    return likelihood.score(docs, models).select(
        "doc_id",
        held_out.alias("held_out"),
        col("base.keys").alias("n_tokens"),
        col("base.seen").alias("n_known"),
        lit(models["base"].total).cast("long").alias("train_tokens"),
        col("base.log10p").alias("base_score"),
        col("ppm.log10p").alias("score"),
        (-col("ppm.log10p") / log10(lit(2)) / col("ppm.keys")).alias("bits_per_byte"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shards of equal row counts and return each document's position and its stored text's size and checksum."""
    written = sharding.write_shards(
        read_documents(spark, data_dir),
        f"{create_scratch_folder(spark, 'shards')}/rows",
        NUM_SHARDS,
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return written.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, based on its content, its metadata and both."""
    held_out = _in_fold(0, of=5)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scores = quality_classifier.classify(
        read_documents(spark, data_dir), labels, ["source", "lang"]
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "content_score",
        "metadata_score",
        "score",
        "kept",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    predictions = language.identify_languages(
        docs, language.train(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest of the base rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda s: format_string("%s:%d:%d", s.kind, s.start, s.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.scan(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it fails any base rule, and whether it passes all rules."""
    reported = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failures = array(
        *(rule.rejects(*map(col, rule.measures)) for rule in quality_rules.BASE_RULES)
    )
    results = quality_rules.evaluate_rules(
        read_documents(spark, data_dir), reported=reported
    )
    return results.select(
        "doc_id", *reported, array_contains(failures, True).alias("base_failed"), "kept"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of `doc_id` as a string, modulo `of`, equals `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
