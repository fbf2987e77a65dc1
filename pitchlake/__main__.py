"""Entry point for `python -m pitchlake` and `spark-submit`."""

from pitchlake.cli import main

if __name__ == "__main__":
    main()
