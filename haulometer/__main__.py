"""Entry point for ``python -m haulometer`` and ``spark-submit``."""

from haulometer.cli import main

if __name__ == "__main__":
    main()
