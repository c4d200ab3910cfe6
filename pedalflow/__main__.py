"""CLI entry point. Run ``python -m pedalflow``, or pass this file to ``spark-submit``."""

from pedalflow.cli import main

if __name__ == "__main__":
    main()
