"""CLI entry point for ``python -m riskloom`` and ``spark-submit``."""

from riskloom.cli import main

raise SystemExit(main())
