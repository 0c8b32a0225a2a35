"""Entry point for `python -m threadmill.llm` and `spark-submit`."""

from threadmill.llm.cli import main

if __name__ == "__main__":
    main()
