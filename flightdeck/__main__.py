"""Runs the command-line jobs: `python -m flightdeck --help`."""

from flightdeck.cli import main

main()
