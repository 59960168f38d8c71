"""CLI entry point for ``python -m desktriage`` and ``spark-submit desktriage/__main__.py``."""

from desktriage.cli import main

if __name__ == "__main__":
    main()
