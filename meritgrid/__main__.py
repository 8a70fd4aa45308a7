"""CLI entry point. Run with ``python -m meritgrid``, or pass this file to ``spark-submit``."""

from meritgrid.cli import main

if __name__ == "__main__":
    main()
