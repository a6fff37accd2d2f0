"""Run one corpus query on a folder of tables, and write its result as Parquet."""

import argparse

from contactloom.llm import queries
from contactloom.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.language_id,
        queries.quality_scores,
        queries.license_scan,
        queries.line_dedup,
        queries.substring_dedup,
        queries.suffix_array_dedup,
        queries.simhash_groups,
        queries.benchmark_contamination,
        queries.sentencepiece_round_trip,
    )
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser(prog="contactloom.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data", help="a folder with documents, labels and benchmark")
    parser.add_argument("out", help="a folder that does not exist yet")
    args = parser.parse_args()
    QUERIES[args.query](build_session(), args.data).write.parquet(args.out)
