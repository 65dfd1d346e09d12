"""Build a clean, tokenized training corpus from raw documents; see `seepwatch.llm.stages`."""

from pyspark.sql import DataFrame, SparkSession

from seepwatch.llm.stages import (
    drop_contaminated,
    drop_toxic,
    keep_one_per_group,
    redact_secrets,
    run_stages,
    tokenize,
)

STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`; each stage reads the previous stage's Parquet output."""
    return run_stages(spark, sf_dir, [stage for _, stage in STAGES])
