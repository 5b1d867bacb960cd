"""CLI entry point for ``python -m tallygrid`` and ``spark-submit tallygrid/__main__.py``."""

from tallygrid.cli import main

if __name__ == "__main__":
    main()
