"""Entry point for ``python -m rosterline`` and ``spark-submit``."""

from rosterline.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
