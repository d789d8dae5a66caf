"""CLI entry point for `python -m memberflow` and spark-submit."""

from memberflow.cli import main

if __name__ == "__main__":
    main()
