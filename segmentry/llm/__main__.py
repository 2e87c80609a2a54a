"""``python -m segmentry.llm JOB`` runs a corpus job."""

from segmentry.cli import main
from segmentry.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
