"""Entry point for ``python -m lapsewise`` and ``spark-submit``."""

from lapsewise.cli import main

if __name__ == "__main__":
    main()
