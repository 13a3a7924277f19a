"""CLI entry point. Run ``python -m isopleth``, or pass this file to ``spark-submit``."""

from isopleth.cli import main

if __name__ == "__main__":
    main()
