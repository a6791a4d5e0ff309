"""Entry point for `python -m hoptime.llm`: one command per corpus job."""

from hoptime.cli import main, named_jobs
from hoptime.llm import queries

if __name__ == "__main__":
    main(offered=named_jobs([queries]).values())
