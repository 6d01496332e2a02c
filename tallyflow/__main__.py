"""Entry point for `python -m tallyflow` and for `spark-submit`."""

from tallyflow.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
