"""Run the CLI with ``python -m clicksieve``."""

from clicksieve.cli import main

main()
