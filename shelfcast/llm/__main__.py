"""Command-line interface: ``python -m shelfcast.llm <query> <input_dir> <out_dir> [options]``."""

from collections.abc import Sequence

from shelfcast import cli
from shelfcast.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run a corpus query and write its output to ``<out_dir>/result``."""
    cli.main(
        argv,
        {name: getattr(queries, name) for name in queries.__all__},
        "shelfcast.llm",
    )


if __name__ == "__main__":
    main()
