"""Entry point for `python -m pitchworks` and spark-submit."""

from pitchworks.cli import main

if __name__ == "__main__":
    main()
