"""CLI entry point for ``python -m ticketrail`` and ``spark-submit ticketrail/__main__.py``."""

from ticketrail.cli import main

if __name__ == "__main__":
    main()
