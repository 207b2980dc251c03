"""CLI entry point. Run ``python -m curbpulse --help``, or pass this file to ``spark-submit``."""

from curbpulse.commands.main import main

if __name__ == "__main__":
    main()
