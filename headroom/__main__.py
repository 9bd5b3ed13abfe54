"""CLI entry point for ``python -m headroom`` and ``spark-submit``."""

from headroom.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
