"""Apply one corpus operator to a Parquet table and write its result as another."""

from __future__ import annotations

import argparse
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from watchmill import files
from watchmill.errors import ConfigurationError, WatchmillError
from watchmill.llm.chats import render_participant_views
from watchmill.llm.decontamination import find_contamination, remove_contaminated
from watchmill.llm.fingerprints import Fingerprinter
from watchmill.llm.languages import (
    identify_languages,
    filter_by_language,
    train_language_profiles,
)
from watchmill.llm.licenses import scan_licenses
from watchmill.llm.main_text import extract_main_text
from watchmill.llm.near_duplicates import (
    WeightedMinHash,
    drop_near_duplicates,
    near_duplicate_classes,
)
from watchmill.llm.packing import SEQUENCE_TOKENS, pack_documents
from watchmill.llm.passages import PassageRules
from watchmill.llm.substrings import find_repeated_passages, remove_repeated_passages
from watchmill.llm.token_counts import (
    compute_length_histogram,
    compute_truncation_totals,
)
from watchmill.session import build_session

Job = Callable[[DataFrame, Namespace], DataFrame]


def token_counts(documents: DataFrame, args: Namespace) -> DataFrame:
    """Count the documents by their number of tokens, or the tokens that context limits cut off."""
    histogram = compute_length_histogram(documents, args.vocabulary)
    return (
        compute_truncation_totals(histogram, args.limits) if args.limits else histogram
    )


def licenses(documents: DataFrame, args: Namespace) -> DataFrame:
    """Find the common licenses that each document names or quotes."""
    return scan_licenses(documents)


def languages(documents: DataFrame, args: Namespace) -> DataFrame:
    """Label each text and its spans with a language, or keep only the texts in some languages."""
    labelled = (
        documents.sparkSession.read.parquet(args.labelled)
        if args.labelled
        else documents
    )
    profiles = train_language_profiles(labelled)
    if not args.keep:
        return identify_languages(documents, profiles)
    if unknown := sorted(set(args.keep) - set(profiles.languages)):
        raise ConfigurationError(f"No labelled text is in {', '.join(unknown)}")
    return filter_by_language(documents, profiles, languages=args.keep)


def pack(documents: DataFrame, args: Namespace) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    return pack_documents(documents, args.capacity, args.vocabulary, args.end_id)


def fingerprints(documents: DataFrame, args: Namespace) -> DataFrame:
    """Give each document a fingerprint of 128 bytes."""
    return documents.select(
        "doc_id", Fingerprinter().fingerprint("text").alias("fingerprint")
    )


def main_text(pages: DataFrame, args: Namespace) -> DataFrame:
    """Extract each web page's article, without its site's template."""
    return extract_main_text(pages)


def passages(documents: DataFrame, args: Namespace) -> DataFrame:
    """Find the passages that repeat earlier documents."""
    operator = remove_repeated_passages if args.remove else find_repeated_passages
    return operator(documents, PassageRules(args.min_words))


def near_duplicates(documents: DataFrame, args: Namespace) -> DataFrame:
    """Sort the documents into classes of exact and near copies."""
    operator = drop_near_duplicates if args.remove else near_duplicate_classes
    return operator(documents, WeightedMinHash(args.threshold))


def contamination(documents: DataFrame, args: Namespace) -> DataFrame:
    """Find the documents that overlap an item of a benchmark."""
    operator = remove_contaminated if args.remove else find_contamination
    return operator(documents, documents.sparkSession.read.parquet(args.benchmark))


def chats(conversations: DataFrame, args: Namespace) -> DataFrame:
    """Render each conversation once for every participant, with loss masks."""
    return render_participant_views(conversations, args.speaker)


_OPTIONS = {
    "--input": dict(required=True, help="the Parquet table to read"),
    "--output": dict(required=True, help="a new folder for the result"),
    "--conf": dict(
        action="append", default=[], metavar="KEY=VALUE", help="a Spark setting"
    ),
    "--remove": dict(
        action="store_true", help="write the documents without what was found"
    ),
    "--vocabulary": dict(
        help="a tokenizers file; by default the byte-level one in TOKENIZER_DIR"
    ),
    "--limits": dict(type=int, nargs="+", help="context limits, in tokens"),
    "--labelled": dict(
        help="a table with text and lang to learn from; by default the input"
    ),
    "--keep": dict(nargs="+", metavar="LANG", help="the languages to keep"),
    "--capacity": dict(type=int, default=SEQUENCE_TOKENS, help="tokens in a sequence"),
    "--end-id": dict(type=int, default=0, help="the token id that ends each document"),
    "--min-words": dict(
        type=int, default=PassageRules.min_words, help="the shortest passage"
    ),
    "--threshold": dict(
        type=float, default=WeightedMinHash.threshold, help="least similarity"
    ),
    "--benchmark": dict(required=True, help="a Parquet table with item_id and text"),
    "--speaker": dict(default="role", help="the column that names a turn's speaker"),
}
_JOBS: dict[Job, Sequence[str]] = {
    token_counts: ["--vocabulary", "--limits"],
    licenses: [],
    languages: ["--labelled", "--keep"],
    pack: ["--vocabulary", "--capacity", "--end-id"],
    fingerprints: [],
    main_text: [],
    passages: ["--min-words", "--remove"],
    near_duplicates: ["--threshold", "--remove"],
    contamination: ["--benchmark", "--remove"],
    chats: ["--speaker"],
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m watchmill.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, options in _JOBS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in ("--input", "--output", *options, "--conf"):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = build_session(dict(setting.split("=", 1) for setting in args.conf))
    try:
        # Fail fast: most operators run eagerly, so the write would only fail after the work is done.
        if files.exists(spark, args.output):
            raise ConfigurationError(f"{args.output} exists already")
        args.job(spark.read.parquet(args.input), args).write.parquet(args.output)
    except WatchmillError as error:
        print(error, file=sys.stderr)
        return 1
    return 0
