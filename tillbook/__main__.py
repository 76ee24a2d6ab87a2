"""Entry point for ``python -m tillbook`` and ``spark-submit tillbook/__main__.py``."""

from tillbook.cli import main

if __name__ == "__main__":
    main()
