"""CLI entry point for ``python -m pairstats`` and ``spark-submit``."""

from pairstats.cli import main

if __name__ == "__main__":
    main()
