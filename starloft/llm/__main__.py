"""Command-line entry point. Run `python -m starloft.llm --help`, or pass this file to spark-submit."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starloft.llm import queries
from starloft.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.document_languages,
        queries.document_quality_scores,
        queries.document_toxicity_scores,
        queries.document_rule_verdicts,
        queries.near_duplicate_groups,
        queries.documents_without_repeats,
        queries.contaminated_documents,
        queries.packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="starloft.llm",
        description="Apply one operator to a corpus folder and write its report as Parquet.",
        epilog="\n".join(
            f"{name:28}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("--data", required=True, help="the corpus folder")
    parser.add_argument("--out", required=True, help="a folder that doesn't exist yet")
    args = parser.parse_args(argv)
    JOBS[args.job](spark or build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
