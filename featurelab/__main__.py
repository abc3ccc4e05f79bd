"""Entry point for `python -m featurelab` and `spark-submit`."""

from featurelab.cli import main

main()
