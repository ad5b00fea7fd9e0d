"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the last return complete
rows with the input schema, including any extra columns. Empty input produces empty output. Long texts are not truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from forecourt.llm import decontamination, language, secret_scan, simhash
from forecourt.llm.queries import packing_manifest, read_documents, read_table
from forecourt.sources.scratch import create_scratch_folder, short_lived_scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop texts that match no known language.

    Null texts and texts without letters are always dropped; if no document is labelled, only those are dropped.
    A null `lang` is allowed.
    """
    return language.filter_identified(docs, language.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group (nulls last).

    Null and blank texts are treated as a single group.
    """
    return simhash.deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark passage, regardless of id. Null and empty texts are kept."""
    return decontamination.decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute `n_chars` for redacted rows.

    No rows are dropped, and null texts remain null.
    """
    return secret_scan.redact(
        docs, recount={"n_chars": lambda text: length(text).cast("long")}
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences. Null or empty text yields only an end token."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, until: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in `data_dir`, optionally stopping after the stage named `until`.

    Each stage's output is written as Parquet to shared scratch storage and read back. Its temporary files are deleted
    once the output is written.
    """
    if until is not None and until not in dict(STAGES):
        raise ValueError(
            f"There is no stage {until!r}; the stages are {', '.join(dict(STAGES))}"
        )
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        path = f"{create_scratch_folder(spark, name)}/rows"
        with short_lived_scratch():
            result_df = stage(spark, docs, data_dir)
            result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
        if name == until:
            break
    return docs
