"""Pipeline stages that turn raw documents into a clean, tokenized training corpus.

Each stage takes a Spark session, the previous stage's output and the table directory. All but the
last preserve their input columns, regardless of name. No stage truncates texts, and empty input
gives empty output.
"""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when, xxhash64

from seepwatch.llm import jobs, tables
from seepwatch.llm.decontamination import find_benchmark_passages
from seepwatch.llm.frames import without
from seepwatch.llm.secret_scan import find_secrets
from seepwatch.llm.simhash import drop_near_duplicates
from seepwatch.llm.toxicity import score_toxicity
from seepwatch.storage import release, materialize_with_cleanup

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labels in `sf_dir`.

    Null and empty texts are kept, and duplicate rows get the same result. Texts are scored by
    weight per word, regardless of length.
    """
    scored = score_toxicity(_pack_rows(docs), jobs.labelled_lexicon(spark, sf_dir))
    return scored.where("NOT rejected").select("document.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the minimum id in each group of exact and near duplicates.

    Near duplicates have fingerprints within Hamming distance 2. This covers case and whitespace
    changes, and edits to about 1% of the shingles, so longer texts may differ in more words. Null
    and empty texts form one group, duplicate rows are collapsed, and rows with a null id are kept.
    """
    return drop_near_duplicates(docs, jobs.SHINGLE_LENGTH, jobs.MAX_BIT_DISTANCE)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage anywhere in their text.

    Each row is evaluated on its own text, even if its id is null or duplicated, so duplicate rows
    get the same result. Null and empty texts are kept.
    """
    join_key = struct("doc_id", xxhash64("text").alias("text_hash"))
    matches = find_benchmark_passages(
        docs.select(join_key.alias("key"), "text"),
        tables.read(spark, sf_dir, "benchmark"),
        jobs.BENCHMARK_WINDOW,
        id_column="key",
    )
    return without(docs, join_key, matches.where("n_hit > 0").select("key"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all secrets in each text and recompute `n_chars`, if present, for redacted rows.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    redacted_doc = col("document").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        redacted_doc = redacted_doc.withField("n_chars", length)
    document = when(size("secrets") > 0, redacted_doc).otherwise(col("document"))
    return (
        find_secrets(_pack_rows(docs))
        .select(document.alias("document"))
        .select("document.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and decode it again as a round-trip check.

    Null and empty texts have no tokens, and texts are never truncated. Other columns are ignored.
    """
    return jobs.tokens_with_round_trip(docs)


def run_stages(
    spark: SparkSession, data_dir: str, stages: Iterable[Stage]
) -> DataFrame:
    """Run the stages in order on `documents`, materializing each output as Parquet.

    A stage's output is deleted once the next is written, so at most two copies of the corpus exist.
    """
    docs = tables.spread(spark, data_dir, "documents")
    previous_outputs = []
    for stage in stages:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, data_dir))
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select `text` and the full row as a struct, so operators cannot overwrite input columns."""
    return docs.select(struct("*").alias("document"), "text")
