"""A CLI builder that maps subcommands to jobs, and the shared vocabulary options."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tuneprep.defaults import EOS_TOKEN
from tuneprep.models.vocabulary import BYTE_LEVEL_PATTERN, Vocabulary
from tuneprep.session import create_session

Job = Callable[[SparkSession, Namespace], None]

VOCABULARY_OPTIONS = {
    "vocabulary": {
        "required": True,
        "help": "tokenizer.json, .tiktoken or SentencePiece file",
    },
    "eos-token": {"default": EOS_TOKEN, "help": "the vocabulary's end marker"},
    "special-token": {
        "action": "append",
        "default": [],
        "help": "another one; repeatable",
    },
    "split-pattern": {
        "default": BYTE_LEVEL_PATTERN,
        "help": "how a .tiktoken file divides text",
    },
}


@dataclass(frozen=True)
class CommandLine:
    """A command-line interface with one subcommand per job.

    ``commands`` maps each subcommand name to its job and the ``options`` it accepts in addition to
    ``--input`` and ``--output``. A job's docstring is used as its help text.
    """

    program: str
    description: str
    commands: Mapping[str, tuple[Job, Sequence[str]]]
    options: Mapping[str, Mapping]

    def run(self, spark: SparkSession, argv: Sequence[str]) -> None:
        """Run a command in an existing Spark session, such as a notebook's."""
        args = self._parse(argv)
        args.job(spark, args)

    def main(self, argv: Sequence[str] | None = None) -> None:
        """Create a Spark session and run a command with progress logging enabled."""
        args = self._parse(argv)
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("tuneprep").setLevel(logging.INFO)
        args.job(create_session(f"{self.program} {args.command}"), args)

    def _parse(self, argv: Sequence[str] | None) -> Namespace:
        parser = ArgumentParser(prog=self.program, description=self.description)
        subparsers = parser.add_subparsers(
            dest="command", required=True, metavar="COMMAND"
        )
        for name, (job, options) in self.commands.items():
            subparser = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            subparser.set_defaults(job=job)
            subparser.add_argument(
                "--input", required=True, help="file or folder to read"
            )
            subparser.add_argument("--output", required=True, help="where to write")
            for option in options:
                subparser.add_argument(f"--{option}", **self.options[option])
        return parser.parse_args(argv)


def load_vocabulary_from_args(spark: SparkSession, args: Namespace) -> Vocabulary:
    """Load the vocabulary specified by the ``VOCABULARY_OPTIONS`` arguments."""
    special_token_args = args.eos_token, args.special_token
    return Vocabulary.load(
        spark, args.vocabulary, *special_token_args, args.split_pattern
    )
