"""CLI entry point for ``python -m statmarts`` and ``spark-submit``."""

from statmarts.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
