"""CLI entry point for ``python -m ovenlog`` and ``spark-submit ovenlog/__main__.py``."""

from ovenlog.cli import main

if __name__ == "__main__":
    main()
