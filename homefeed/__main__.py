"""Entry point: run with ``python -m homefeed`` or pass this file to ``spark-submit``."""

from homefeed.cli import main

if __name__ == "__main__":
    main()
