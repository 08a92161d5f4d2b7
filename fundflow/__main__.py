"""Entry point for ``python -m fundflow`` and ``spark-submit``."""

from fundflow.cli import main

if __name__ == "__main__":
    main()
