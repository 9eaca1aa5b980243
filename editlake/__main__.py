"""CLI entry point for ``python -m editlake`` and ``spark-submit``."""

from editlake.cli import main

if __name__ == "__main__":
    main()
