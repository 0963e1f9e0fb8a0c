"""Entry point for ``python -m loginlens`` and ``spark-submit``."""

from loginlens.cli import main

if __name__ == "__main__":
    main()
