"""Run a text processing job: ``python -m forecourt.llm JOB``."""

from forecourt.cli import main, discover_package_jobs

if __name__ == "__main__":
    main(offered=discover_package_jobs("forecourt.llm"))
