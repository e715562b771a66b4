"""CLI entry point for ``python -m placard`` and ``spark-submit``."""

from placard.cli import main

if __name__ == "__main__":
    main()
