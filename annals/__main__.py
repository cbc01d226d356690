"""CLI entry point for ``python -m annals`` and ``spark-submit``."""

from annals.cli import main

if __name__ == "__main__":
    main()
