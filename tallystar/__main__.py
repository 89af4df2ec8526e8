"""Entry point for `python -m tallystar` and spark-submit."""

from tallystar.cli import main

if __name__ == "__main__":
    main()
