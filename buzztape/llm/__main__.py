"""Entry point for running corpus jobs with `python -m buzztape.llm`."""

from buzztape.cli import main
from buzztape.llm import jobs

if __name__ == "__main__":
    main(areas=[jobs], tables=jobs.TABLES)
