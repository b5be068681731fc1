"""CLI entry point for `python -m panhouse` and spark-submit."""

from panhouse.cli import main

if __name__ == "__main__":
    main()
