"""Entry point for ``python -m gridweek`` and for ``spark-submit``."""

from gridweek.cli import main

if __name__ == "__main__":
    main()
