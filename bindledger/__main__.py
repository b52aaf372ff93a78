"""CLI entry point for ``python -m bindledger`` and ``spark-submit``."""

from bindledger.cli import main

if __name__ == "__main__":
    main()
