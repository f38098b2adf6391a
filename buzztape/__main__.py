"""Entry point for `python -m buzztape` and `spark-submit buzztape/__main__.py`."""

from buzztape.cli import main

if __name__ == "__main__":
    main()
