"""Entry point for ``python -m barweave``."""

from barweave.cli import main

if __name__ == "__main__":
    main()
