"""CLI entry point for ``python -m flightlag`` and ``spark-submit``."""

from flightlag.cli import main

if __name__ == "__main__":
    main()
