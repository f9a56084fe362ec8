"""CLI entry point for `python -m storemart` and `spark-submit storemart/__main__.py`."""

from storemart.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
