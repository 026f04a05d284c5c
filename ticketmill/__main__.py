"""CLI entry point for ``python -m ticketmill`` and ``spark-submit``."""

from ticketmill.cli import main

if __name__ == "__main__":
    main()
