"""Command-line entry point for the corpus jobs: `python -m seepwatch.llm JOB DATA_DIR`."""

from collections.abc import Sequence

from seepwatch import cli
from seepwatch.llm import jobs

COMMANDS = (
    jobs.toxicity_scores,
    jobs.benchmark_overlap,
    jobs.document_secrets,
    jobs.shard_assignment,
    jobs.page_verdicts,
    jobs.nearest_embeddings,
    jobs.document_tokens,
    jobs.repeated_passages,
    jobs.near_copies,
    jobs.document_licenses,
    jobs.similar_documents,
    jobs.conversation_prefixes,
    jobs.frequent_phrases,
)
OPTION_HELP = {
    "k": "the number of neighbours",
    "min_count": "the fewest occurrences of a phrase",
    "min_percent": "the least similarity of a link",
    "model_path": "a SentencePiece model file",
    "output_dir": "where the slot map is kept from run to run",
    "per_language": "the number of phrases for each language",
    "query_every": "the vectors whose id this divides are the queries",
    "rules_path": "a Parquet table of rules, with verdict, host and path",
    "shards": "the number of shards",
    "shingle_length": "the words of an n-gram",
    "split_oversized": "spread equal texts that alone exceed a shard",
    "window": "the bytes from which a repeated string is removed",
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one corpus job."""
    parser = cli.build_parser({job.__name__: job for job in COMMANDS}, OPTION_HELP)
    parser.description = "Prepare a text corpus for training language models."
    cli.main(arguments, parser)


if __name__ == "__main__":
    main()
