"""Entry point for ``python -m shelfstar`` and ``spark-submit``."""

from shelfstar.cli import main

if __name__ == "__main__":
    main()
