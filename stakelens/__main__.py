"""Command-line entry point."""

from stakelens.cli import main

if __name__ == "__main__":
    main()
