"""CLI entry point. Run with ``python -m marketloop`` or pass this file to spark-submit."""

from marketloop.cli import main

if __name__ == "__main__":
    main()
