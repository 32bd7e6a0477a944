"""CLI for the corpus operators: ``python -m shelfcast.llm COMMAND --input TABLE --output PATH``.

Each command is a function taking the input DataFrame and the output location. Its other parameters become options.
Tables are stored as Parquet, and existing output is replaced only after the new result has been written.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from shelfcast.errors import ConfigurationError, MissingInputError, ShelfcastError
from shelfcast.llm import jaccard, language_model, tokenization, tool_calls, toxicity
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.embedding_dedup import find_near_duplicate_vectors
from shelfcast.llm.licenses import find_licenses
from shelfcast.llm.line_dedup import (
    BOILERPLATE_MIN_DOCS,
    RunLength,
    remove_repeated_runs,
)
from shelfcast.llm.secret_scan import find_secrets
from shelfcast.session import create_session_builder
from shelfcast.sources.folders import Location
from shelfcast.sources.tables import StoredTable

log = logging.getLogger(__name__)


def train_language_model(rows: DataFrame, output: Location) -> None:
    """Train a trigram model on the texts and save it to the output directory."""
    language_model.train(rows, model_dir=output.path)


def score_language(rows: DataFrame, output: Location, model: str) -> None:
    """Compute each text's log probability and perplexity using the trigram model in directory MODEL."""
    StoredTable(output).replace(
        language_model.score(rows, language_model.load(output.spark, model))
    )


def train_toxicity(rows: DataFrame, output: Location, labels: str) -> None:
    """Train a weighted toxicity lexicon on table LABELS and write it to a new JSON file."""
    if output.exists():
        raise ConfigurationError(
            f"{output.path} exists and may have been amended by hand; name a new file"
        )
    output.write_bytes(toxicity.train(rows, _table(output, labels)).to_json().encode())


def score_toxicity(rows: DataFrame, output: Location, model: str) -> None:
    """Add each text's toxicity score and matched terms using the model in JSON file MODEL."""
    toxicity_model = toxicity.ToxicityModel.from_json(
        _require_input(output, model).read_bytes()
    )
    StoredTable(output).replace(toxicity.score(rows, toxicity_model))


def dedup_lines(
    rows: DataFrame,
    output: Location,
    lines: int = RunLength.lines,
    words: int = RunLength.words,
    documents: int = BOILERPLATE_MIN_DOCS,
) -> None:
    """Remove repeats of line runs that span at least LINES lines or WORDS words, or appear in DOCUMENTS documents."""
    StoredTable(output).replace(
        remove_repeated_runs(rows, RunLength(lines, words), documents)
    )


def dedup_documents(
    rows: DataFrame, output: Location, words: int = 5, percent: int = 75
) -> None:
    """Keep one document per near-duplicate cluster, using Jaccard threshold PERCENT on shingles of WORDS words."""
    StoredTable(output).replace(jaccard.keep_one_per_group(rows, words, percent))


def dedup_embeddings(rows: DataFrame, output: Location, cosine: float = 0.95) -> None:
    """Cluster vectors linked by a cosine similarity of at least COSINE and flag the one to keep in each cluster."""
    StoredTable(output).replace(find_near_duplicate_vectors(rows, cosine))


def scan_benchmark(
    rows: DataFrame,
    output: Location,
    benchmark: str,
    window: int = 13,
    percent: int = 5,
) -> None:
    """Find n-grams of WINDOW words from table BENCHMARK and flag texts with at least PERCENT percent overlap."""
    StoredTable(output).replace(
        find_contamination(rows, _table(output, benchmark), window, percent)
    )


def scan_licenses(rows: DataFrame, output: Location, coverage: float = 0.8) -> None:
    """Detect license notices that match at least the fraction COVERAGE of a template's words."""
    StoredTable(output).replace(find_licenses(rows, least_coverage=coverage))


def scan_secrets(rows: DataFrame, output: Location) -> None:
    """Add the type and position of each detected credential."""
    StoredTable(output).replace(find_secrets(rows))


def format_chats(rows: DataFrame, output: Location, tools: str) -> None:
    """Write conversations as canonical JSON. The JSON file TOOLS maps each tool to its argument schema."""
    events_df = tool_calls.link_tool_calls(
        rows, json.loads(_require_input(output, tools).read_bytes())
    )
    StoredTable(output).replace(tool_calls.build_transcripts(events_df))


def encode(rows: DataFrame, output: Location, model: str) -> None:
    """Replace each text with its token IDs using the SentencePiece model file MODEL."""
    StoredTable(output).replace(
        tokenization.encode(rows, tokenization.load_model(output.spark, model)).drop(
            "text"
        )
    )


def decode(rows: DataFrame, output: Location, model: str) -> None:
    """Replace each row's token IDs with the decoded text using the SentencePiece model file MODEL."""
    StoredTable(output).replace(
        tokenization.decode(rows, tokenization.load_model(output.spark, model)).drop(
            "ids"
        )
    )


COMMANDS = {
    command.__name__: command
    for command in (
        *(train_language_model, score_language, train_toxicity, score_toxicity),
        *(dedup_lines, dedup_documents, dedup_embeddings),
        *(scan_benchmark, scan_licenses, scan_secrets),
        *(format_chats, encode, decode),
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a single command. Return exit code 1 on an input or configuration error."""
    args = vars(_build_parser().parse_args(argv))
    command_name = args.pop("command")
    output = Location(
        create_session_builder(f"shelfcast {command_name}").getOrCreate(),
        args.pop("output"),
    )
    try:
        COMMANDS[command_name](_table(output, args.pop("input")), output, **args)
    except ShelfcastError as error:
        log.error("%s stopped: %s", command_name, error)
        return 1
    return 0


def _require_input(output: Location, path: str) -> Location:
    """Resolve an input path, raising if it does not exist or would be overwritten by writing to ``output``."""
    source = Location(output.spark, path)
    if not source.exists():
        raise MissingInputError(f"there is nothing at {path}")
    if f"{source.uri()}/".startswith(f"{output.uri()}/"):
        raise ConfigurationError(
            f"writing to {output.path} would replace the input {path}"
        )
    return source


def _table(output: Location, path: str) -> DataFrame:
    return output.spark.read.parquet(_require_input(output, path).path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfcast.llm", description="Preparing text corpora for language models."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, command in COMMANDS.items():
        _add_options(
            subparsers.add_parser(
                name, help=command.__doc__, description=command.__doc__
            ),
            command,
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.add_argument(
        "--input", required=True, metavar="TABLE", help="Parquet file or folder to read"
    )
    parser.add_argument(
        "--output", required=True, metavar="PATH", help="where the result goes"
    )
    _rows, _output, *extra_params = inspect.signature(command).parameters.values()
    for param in extra_params:
        if param.default is param.empty:
            parser.add_argument(f"--{param.name}", required=True)
        else:
            help_text = f"default: {param.default}"
            parser.add_argument(
                f"--{param.name}",
                type=param.annotation,
                default=param.default,
                help=help_text,
            )
