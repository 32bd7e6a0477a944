"""CLI entry point for ``python -m shelfcast.llm`` and ``spark-submit``."""

from shelfcast.llm.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
