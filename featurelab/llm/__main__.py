"""Command-line entry point for the corpus jobs: `python -m featurelab.llm JOB --input FOLDER --output FOLDER`."""

from featurelab.cli import main
from featurelab.llm import jobs

main(modules=[jobs])
