"""Entry point for ``python -m emberlake`` and for ``spark-submit``."""

from emberlake.cli import main

if __name__ == "__main__":
    main()
