"""CLI entry point for ``python -m quaywatch`` and ``spark-submit``."""

from quaywatch.cli import main

if __name__ == "__main__":
    main()
