"""Entry point for ``python -m capweave`` and ``spark-submit``."""

from capweave.cli import main

if __name__ == "__main__":
    main()
