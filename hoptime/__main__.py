"""Entry point for `python -m hoptime` and for spark-submit."""

from hoptime.cli import main

if __name__ == "__main__":
    main()
