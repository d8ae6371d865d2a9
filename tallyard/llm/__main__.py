"""Apply a corpus operator to the tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyard.cli import run_jobs_cli
from tallyard.llm import queries

QUERIES = (
    queries.personal_data,
    queries.license_mentions,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.benchmark_contamination,
    queries.quality_verdicts,
    queries.document_shards,
    queries.token_digests,
    queries.url_verdicts,
    queries.near_duplicates,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command using the given SparkSession or a new one."""
    run_jobs_cli(QUERIES, "tallyard.llm", __doc__, argv, spark)


if __name__ == "__main__":
    main()
