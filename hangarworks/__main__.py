"""Run with `python -m hangarworks`, or pass this file to `spark-submit`."""

from hangarworks.cli import main

main()
