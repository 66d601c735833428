"""Entry point for ``python -m postflow`` and ``spark-submit``."""

from postflow.cli import main

if __name__ == "__main__":
    main()
