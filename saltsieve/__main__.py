"""Entry point for ``python -m saltsieve`` and for ``spark-submit``."""

from saltsieve.cli import main

if __name__ == "__main__":
    main()
