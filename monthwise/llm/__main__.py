"""Entry point for the corpus command-line interface."""

from monthwise.llm.cli import main

if __name__ == "__main__":
    main()
