"""CLI entry point: `python -m fondsmith.llm <query> --input <folder> --result <path>`."""

import argparse
from collections.abc import Sequence

from fondsmith.llm import queries
from fondsmith.session import build_session

_QUERIES = (
    queries.page_texts,
    queries.document_languages,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.exact_copies,
    queries.near_copies,
    queries.embedding_clusters,
    queries.token_round_trips,
    queries.packed_pieces,
    queries.stored_tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="fondsmith.llm", description="Prepare training data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--input", dest="corpus_dir", required=True, help="corpus folder"
        )
        subparser.add_argument(
            "--result", required=True, help="where to save the result as Parquet"
        )
        if query is queries.stored_tokens:
            subparser.add_argument(
                "--output", dest="output_dir", required=True, help="token folder"
            )
    args = vars(parser.parse_args(argv))
    query = args.pop("query")
    result_path = args.pop("result")
    query(build_session(), **args).write.parquet(result_path)


if __name__ == "__main__":
    main()
