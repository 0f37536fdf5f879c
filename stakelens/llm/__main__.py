"""``python -m stakelens.llm JOB DATA_DIR [options]`` runs a corpus job."""

from stakelens.cli import main

if __name__ == "__main__":
    main(packages=["llm"])
