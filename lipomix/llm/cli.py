"""Apply one corpus operator to a Parquet table: ``python -m lipomix.llm COMMAND INPUT OUTPUT``."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from lipomix.llm import (
    alignment,
    bpe,
    extraction,
    fingerprints,
    jaccard,
    packing,
    quantization,
    sharding,
    substrings,
    toxicity,
    warc,
)
from lipomix.llm.hamming_search import TARGET_RECALL, HammingIndex
from lipomix.llm.secret_examples import load_dictionary_words, train_baseline_filter
from lipomix.llm.secret_scan import (
    NAMED_SECRET_PATTERN,
    SecretFilter,
    find_candidates,
    redact_secrets,
)
from lipomix.llm.vocabularies import read_vocabulary
from lipomix.session import get_session
from lipomix.sources import files
from lipomix.sources.scratch import scratch_scope

# A job returns the DataFrame to write, or None if it writes its own output.
Job = Callable[[DataFrame, Namespace], DataFrame | None]

COMMANDS: dict[str, tuple[Job, dict[str, dict]]] = {}


def command(**options: dict) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        COMMANDS[job.__name__.replace("_", "-")] = job, options
        return job

    return register


def required(help_text: str, arg_type: type = str) -> dict:
    return {"required": True, "type": arg_type, "help": help_text}


def optional(help_text: str, default: object) -> dict:
    return {
        "default": default,
        "type": type(default),
        "help": f"{help_text} (default: {default})",
    }


PATH_COLUMN = optional("column that says where a text came from", "source")
RANKS = required("file with the ranks of a byte-level vocabulary")


@command(labels=required("table of doc_id and toxic"))
def train_toxicity(docs: DataFrame, args: Namespace) -> None:
    """Train a toxicity classifier on labelled documents and save it."""
    spark = docs.sparkSession
    toxicity.fit_toxicity(docs, spark.read.parquet(args.labels)).save(
        spark, args.output
    )


@command(
    model=required("output of train-toxicity"),
    threshold=optional("least score of a toxic text", toxicity.THRESHOLD),
)
def drop_toxic(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop documents that a saved classifier flags as toxic."""
    model = toxicity.ToxicityModel.load(docs.sparkSession, args.model)
    return toxicity.drop_toxic(docs, model, args.threshold)


@command(
    shingle_words=optional("words in a shingle", jaccard.SHINGLE_WORDS),
    threshold=optional("least Jaccard similarity of near copies", jaccard.THRESHOLD),
)
def drop_near_copies(docs: DataFrame, args: Namespace) -> DataFrame:
    """Deduplicate documents, keeping one per near-duplicate cluster."""
    return jaccard.drop_near_duplicates(docs, args.shingle_words, args.threshold)


@command(
    max_share=optional(
        "most edits per character of the longer text", fingerprints.MAX_SHARE
    ),
    max_edits={
        "type": int,
        "help": "most edits at any length (default: no such limit)",
    },
    exact={"action": "store_true", "help": "miss no link; slow for many long texts"},
)
def group_by_edits(docs: DataFrame, args: Namespace) -> DataFrame:
    """Fingerprint documents and cluster them by edit distance."""
    return fingerprints.edit_components(
        docs, args.max_edits, args.max_share, exact=args.exact
    )


@command(window=optional("fewest words of a repeated passage", substrings.WINDOW_WORDS))
def remove_repeats(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove all duplicated substrings, but never a credential's name without its value."""
    return substrings.remove_duplicate_substrings(
        docs, args.window, keep_whole=NAMED_SECRET_PATTERN
    )


@command(path_column=PATH_COLUMN)
def find_secrets(docs: DataFrame, args: Namespace) -> DataFrame:
    """List candidate credentials for labelling. The output contains them in plain text."""
    return find_candidates(docs, args.path_column)


@command(tokenizer=required("tokenizers file whose whole words are the dictionary"))
def train_secrets(findings: DataFrame, args: Namespace) -> None:
    """Learn from the output of find-secrets with a column is_secret added, and save the filter."""
    model = SecretFilter.fit(findings, load_dictionary_words(args.tokenizer))
    model.save(findings.sparkSession, args.output)


@command(
    model={"help": "output of train-secrets"},
    tokenizer={
        "help": "without a model: tokenizers file for a filter from made-up examples"
    },
    path_column=PATH_COLUMN,
)
def redact(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace credentials with a redaction marker."""
    spark = docs.sparkSession
    if args.model:
        return redact_secrets(
            docs, SecretFilter.load(spark, args.model), args.path_column
        )
    if args.tokenizer:
        return redact_secrets(
            docs, train_baseline_filter(spark, args.tokenizer), args.path_column
        )
    raise ValueError("Give --model or --tokenizer.")


@command(ranks=RANKS)
def encode(docs: DataFrame, args: Namespace) -> DataFrame:
    """Encode text as token ids."""
    return bpe.encode(docs, bpe.read_ranks(args.ranks))


@command(ranks=RANKS)
def decode(encoded: DataFrame, args: Namespace) -> DataFrame:
    """Decode token ids to text."""
    return bpe.decode(encoded, bpe.read_ranks(args.ranks)).drop("ids")


@command(
    tokenizer=required("tokenizers file"),
    end_id=required("id that ends a document", int),
    pad_id=optional("id that fills up a sequence", 0),
    window=optional("tokens in a sequence", packing.WINDOW_TOKENS),
)
def pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Pack related documents into training sequences."""
    chunks = packing.pack_documents(docs, args.tokenizer, args.end_id, args.window)
    return packing.assemble_sequences(chunks, args.pad_id, args.window)


@command(shards=required("number of shards", int))
def shard(docs: DataFrame, args: Namespace) -> None:
    """Write contiguous shards of roughly equal byte size."""
    sharding.write_shards(docs, args.output, args.shards)


@command()
def archive(pages: DataFrame, args: Namespace) -> None:
    """Write pages as WARC archives, and their index to OUTPUT/index."""
    warc.write_archives(pages, args.output)


@command(archives=required("output of archive"))
def extract(index: DataFrame, args: Namespace) -> DataFrame:
    """Read the pages referenced by the rows of an archive index."""
    return warc.read_pages(index, args.archives)


@command(
    queries=required("table of vec_id and embedding to search for"),
    neighbours=optional("results for each query", 20),
    recall=optional("share of the true neighbours to aim for", TARGET_RECALL),
)
def nearest(embeddings: DataFrame, args: Namespace) -> DataFrame:
    """Find the embeddings with the largest inner product for each query."""
    index = HammingIndex.build(embeddings, args.neighbours, args.recall)
    return index.search(
        embeddings.sparkSession.read.parquet(args.queries), args.neighbours
    )


@command()
def vote_on_layouts(pages: DataFrame, args: Namespace) -> DataFrame:
    """Infer the article location and page boilerplate for each host."""
    return extraction.host_consensus(pages)


@command(layouts={"help": "output of vote-on-layouts (default: these pages vote)"})
def main_text(pages: DataFrame, args: Namespace) -> DataFrame:
    """Extract the main article content from web pages as plain text."""
    consensus = pages.sparkSession.read.parquet(args.layouts) if args.layouts else None
    return extraction.extract_main_text(pages, consensus)


@command(
    parts=optional("bytes in a code", quantization.N_PARTS),
    entries=optional(
        "entries in the codebook of a part, at most 256", quantization.N_ENTRIES
    ),
    rounds=optional("passes that improve the codebooks", quantization.N_ROUNDS),
)
def compress(embeddings: DataFrame, args: Namespace) -> None:
    """Train and save codebooks, and write each embedding's code to OUTPUT/codes."""
    quantizer, codes = quantization.compress(
        embeddings, args.parts, args.entries, args.rounds
    )
    codes.write.parquet(f"{args.output}/codes")
    quantizer.save(embeddings.sparkSession, args.output)


@command(
    a=required("byte-level tokenizers file or SentencePiece model"),
    b=required("another such file"),
)
def align(docs: DataFrame, args: Namespace) -> None:
    """Align two tokenizers; write alignments to OUTPUT/documents and pair counts to OUTPUT/links."""
    aligned = alignment.align_tokens(
        docs, read_vocabulary(args.a), read_vocabulary(args.b)
    )
    aligned.write.parquet(f"{args.output}/documents")
    alignment.link_counts(aligned).write.parquet(f"{args.output}/links")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m lipomix.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (job, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("input", help="Parquet table to read")
        subparser.add_argument(
            "output", help="folder to write, which must not exist yet"
        )
        subparser.add_argument(
            "--where", default="true", help="SQL condition on the input rows"
        )
        for option, settings in options.items():
            subparser.add_argument(f"--{option.replace('_', '-')}", **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark, (job, _) = get_session(), COMMANDS[args.command]
    try:
        if files.exists(spark, args.output):
            raise FileExistsError(f"{args.output} exists already.")
        with scratch_scope():
            if (
                result := job(spark.read.parquet(args.input).filter(args.where), args)
            ) is not None:
                result.write.parquet(args.output)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"{args.command}: {error}") from error
