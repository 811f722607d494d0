"""CLI entry point for ``python -m thermogate`` and ``spark-submit``."""

from thermogate.cli import main

if __name__ == "__main__":
    main()
