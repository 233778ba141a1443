"""Entry point for the command-line interface."""

from monthwise.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
