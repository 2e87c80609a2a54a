"""Entry point for ``python -m segmentry JOB ...`` and application file for ``spark-submit``."""

from segmentry.cli import main

if __name__ == "__main__":
    main()
