"""Entry point for ``python -m capweave.llm``."""

from capweave.llm.cli import main

if __name__ == "__main__":
    main()
