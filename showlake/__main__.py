"""CLI entry point for ``python -m showlake`` and ``spark-submit``."""

from showlake.cli import main

if __name__ == "__main__":
    main()
