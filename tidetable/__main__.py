"""CLI entry point for ``python -m tidetable`` and ``spark-submit``."""

from tidetable.cli import main

if __name__ == "__main__":
    main()
