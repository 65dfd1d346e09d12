"""Entry point for `python -m seepwatch` and for spark-submit."""

from seepwatch.cli import main

if __name__ == "__main__":
    main()
