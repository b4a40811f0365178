"""Entry point for ``python -m recadero`` and for ``spark-submit``."""

from recadero.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
