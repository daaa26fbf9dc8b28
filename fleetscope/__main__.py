"""Entry point for ``python -m fleetscope JOB --input FOLDER --output FOLDER``."""

from fleetscope.cli import main

if __name__ == "__main__":
    main()
