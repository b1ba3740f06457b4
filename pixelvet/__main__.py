"""CLI entry point for ``python -m pixelvet`` and ``spark-submit``."""

from pixelvet.cli import main

if __name__ == "__main__":
    main()
