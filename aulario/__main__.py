"""CLI entry point for ``python -m aulario``."""

from aulario.cli import main

if __name__ == "__main__":
    main()
