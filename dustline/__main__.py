"""Entry point for ``python -m dustline`` and ``spark-submit``."""

from dustline.cli import main

if __name__ == "__main__":
    main()
