"""Run a corpus operator on a Parquet table and write the result to a new table."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lakegate.llm.decontamination import drop_leaks, find_leaks
from lakegate.llm.exact_dedup import drop_copies, find_copies
from lakegate.llm.jaccard_join import drop_near_copies, similar_groups
from lakegate.llm.licences import scan_licences
from lakegate.llm.packing import assemble_sequences, pack_documents
from lakegate.llm.pii import sanitise
from lakegate.llm.quality import drop_low_quality, score_quality
from lakegate.llm.substring_dedup import remove_repeated_words
from lakegate.llm.suffix_dedup import remove_repeated_bytes
from lakegate.llm.token_counts import count_tokens
from lakegate.session import build_session

OPERATORS = {
    "count-tokens": count_tokens,
    "scan-licences": scan_licences,
    "sanitise": sanitise,
    "score-quality": score_quality,
    "drop-low-quality": drop_low_quality,
    "find-copies": find_copies,
    "drop-copies": drop_copies,
    "similar-groups": similar_groups,
    "drop-near-copies": drop_near_copies,
    "remove-repeated-words": remove_repeated_words,
    "remove-repeated-bytes": remove_repeated_bytes,
    "find-leaks": find_leaks,
    "drop-leaks": drop_leaks,
    "pack-documents": pack_documents,
    "assemble-sequences": assemble_sequences,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the operator with its default parameters, reusing the active Spark session if there is one."""
    parser = argparse.ArgumentParser(prog="python -m lakegate.llm", description=__doc__)
    parser.add_argument("operator", choices=OPERATORS)
    parser.add_argument(
        "input", help="table of documents, or of pieces for assemble-sequences"
    )
    parser.add_argument("output", help="folder to create")
    parser.add_argument(
        "--benchmark", help="table of item_id and text, for find-leaks and drop-leaks"
    )
    args = parser.parse_args(argv)
    operator = OPERATORS[args.operator]
    if bool(args.benchmark) != (operator in (find_leaks, drop_leaks)):
        parser.error(
            "--benchmark goes with find-leaks and drop-leaks, and only with them"
        )
    spark = SparkSession.getActiveSession() or build_session(
        f"lakegate {args.operator}"
    )
    input_dfs = [
        spark.read.parquet(path) for path in (args.input, args.benchmark) if path
    ]
    operator(*input_dfs).write.parquet(args.output)


if __name__ == "__main__":
    main()
