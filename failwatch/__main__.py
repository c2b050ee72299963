"""CLI entry point for ``python -m failwatch``, also usable as the ``spark-submit`` application file."""

from failwatch.cli import main

if __name__ == "__main__":
    main()
