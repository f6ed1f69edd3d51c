"""CLI entry point for the text processing jobs: ``python -m tillroll.llm JOB DATA_DIR``."""

from tillroll.cli import main
from tillroll.llm import jobs

if __name__ == "__main__":
    raise SystemExit(
        main(modules=[jobs], about="Preparing text for training language models.")
    )
