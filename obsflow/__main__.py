"""Entry point for ``python -m obsflow`` and application file for ``spark-submit``."""

from obsflow.cli import main

if __name__ == "__main__":
    main()
