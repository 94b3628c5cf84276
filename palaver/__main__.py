"""Entry point for ``python -m palaver`` and ``spark-submit``."""

from palaver.cli import main

if __name__ == "__main__":
    main()
