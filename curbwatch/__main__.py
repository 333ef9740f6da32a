"""CLI entry point. Run with ``python -m curbwatch``, or pass this file to ``spark-submit``."""

from curbwatch.cli import main

if __name__ == "__main__":
    main()
