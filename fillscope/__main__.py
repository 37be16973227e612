"""Entry point for ``python -m fillscope`` and ``spark-submit``."""

from fillscope.cli import main

if __name__ == "__main__":
    main()
